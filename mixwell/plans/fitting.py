"""Jobs that fit a mixture from a saved initial model and write it to the ``model`` table.

These jobs report the EM result for a given initialisation, so they allow covariance collapse.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from mixwell.functions.vectors import entries, trace
from mixwell.operators.coreset import coreset
from mixwell.operators.em import (
    CONVERGED,
    Em,
    WeightedEm,
    compute_cluster_sizes,
    fit_blocks,
    fit_mixture,
)
from mixwell.operators.em_variants import NoiseEm, NoisyMixture, SemiSupervisedEm
from mixwell.operators.joins import LookupTable
from mixwell.operators.missing import MissingFeaturesEm, count_missing_features
from mixwell.operators.moments import reestimate
from mixwell.operators.sampling import sample_exactly
from mixwell.operators.scoring import log_likelihood, score
from mixwell.sources.fit_states import ResumableFit
from mixwell.sources.models import (
    CELL_COLUMNS,
    models_to_cells,
    save_fit,
    save_model,
    load_saved_model,
    load_initial_model,
    to_components,
)
from mixwell.sources.tables import (
    POINT_DIM,
    WIDE_DIM,
    read_table,
    create_small_df,
    overwrite_table,
    read_valid_points,
    read_valid_wide_points,
)
from mixwell.workspace import resolve_output_folder, pin

FIT_SAMPLE_SIZE = 10_000
NOISE_COMPONENT = -1


def em_step(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run one EM iteration on the current model and report the log-likelihood before and after."""
    points = read_valid_points(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    updated_model, stats = reestimate(points, model)
    metrics = {
        "log_likelihood_before": stats.log_likelihood,
        "log_likelihood_after": log_likelihood(points, updated_model),
    }
    model_df = save_model(
        spark, updated_model, resolve_output_folder(spark, output), **metrics
    )
    return models_to_cells(model_df).select(*CELL_COLUMNS, *metrics)


def fit_from_saved_start(
    spark: SparkSession, data_dir: str, output: str | None = None, start: str = "start"
) -> DataFrame:
    """Run EM on ``points`` until convergence and return the model parameters."""
    points = read_valid_points(spark, data_dir)
    fit = fit_mixture(
        points, load_initial_model(spark, data_dir, start), Em(allow_collapse=True)
    )
    model_df = save_fit(spark, fit, resolve_output_folder(spark, output))
    return models_to_cells(model_df).select(
        *CELL_COLUMNS, "iterations", "log_likelihood"
    )


def fit_and_label_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit with a loose tolerance and label each point from both the last E-step and final model."""
    folder = resolve_output_folder(spark, output)
    points = read_valid_points(spark, data_dir)
    initial_model = load_initial_model(spark, data_dir, "start")
    fit = fit_mixture(points, initial_model, Em(order=2, allow_collapse=True))
    save_fit(spark, fit, folder)
    labelled = score(
        score(points, fit.previous, "cluster"), fit.model, "cluster", prefix="final_"
    )
    return overwrite_table(
        labelled.select("point_id", "cluster", "final_cluster"), folder, "assignments"
    )


def fit_convergence_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the log-likelihood and its gain at each iteration of a poorly initialised fit."""
    folder = resolve_output_folder(spark, output)
    initial_model = load_initial_model(spark, data_dir, "start_c")
    fit = fit_mixture(
        read_valid_points(spark, data_dir),
        initial_model,
        Em(max_iter=1000, allow_collapse=True),
    )
    save_fit(spark, fit, folder)
    gains = [None, *np.diff(fit.log_likelihoods).tolist()]
    rows = [
        {
            "iteration": iteration,
            "n_points": fit.n_points,
            "log_likelihood": total_log_likelihood,
            "gain": gain,
            "converged": fit.status == CONVERGED and iteration == fit.iterations,
        }
        for iteration, (total_log_likelihood, gain) in enumerate(
            zip(fit.log_likelihoods, gains)
        )
    ]
    schema = "iteration int, n_points bigint, log_likelihood double, gain double, converged boolean"
    return overwrite_table(create_small_df(spark, rows, schema), folder, "trace")


def fit_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None, halt_after: int = 2
) -> DataFrame:
    """Stop a fit, resume it from saved state alone, and return the model after each iteration."""
    folder = resolve_output_folder(spark, output)
    points = read_valid_points(spark, data_dir)
    initial_model = load_initial_model(spark, data_dir, "start")
    em = Em(allow_collapse=True)
    ResumableFit(spark, f"{folder}/state").run(points, initial_model, em, halt_after)
    resumed = ResumableFit(spark, f"{folder}/state")
    save_fit(spark, resumed.run(points, initial_model, em), folder)
    return models_to_cells(resumed.updates()).select("iteration", *CELL_COLUMNS, "run")


def fit_wide_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit ``wide_points`` and return the model with the ranks of its singular covariances."""
    initial_model = load_initial_model(spark, data_dir, "wide_start", WIDE_DIM)
    em = Em(max_iter=100, allow_collapse=True)
    fit = fit_mixture(read_valid_wide_points(spark, data_dir), initial_model, em)
    ranks = fit.model.factors.rank.tolist()
    model_df = save_fit(spark, fit, resolve_output_folder(spark, output), ranks=ranks)
    rank = col("ranks")[col("component")].alias("rank")
    return models_to_cells(model_df).select(
        *CELL_COLUMNS, rank, "iterations", "log_likelihood"
    )


def fit_on_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = FIT_SAMPLE_SIZE,
) -> DataFrame:
    """Fit on a uniform sample to avoid a full table scan per iteration, then label every point."""
    points = read_valid_points(spark, data_dir).select("point_id", "features")
    sample = pin(sample_exactly(points, size, "point_id"))
    fit = fit_mixture(
        sample, load_initial_model(spark, data_dir, "start"), Em(allow_collapse=True)
    )
    save_fit(spark, fit, resolve_output_folder(spark, output))
    sample_lookup = LookupTable(sample.select("point_id", "draw"), ["point_id"])
    labelled = score(
        sample_lookup.attach_to(points, "point_id", "left"), fit.model, "cluster"
    )
    return labelled.select("point_id", isnotnull("draw").alias("in_sample"), "cluster")


def fit_on_coreset(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = 5000
) -> DataFrame:
    """Fit on a weighted coreset and return the model with coreset and full-data log-likelihoods.

    Unlike a uniform sample, a coreset retains the rare outliers that influence the covariances.
    """
    points = read_valid_points(spark, data_dir)
    coreset_points = pin(coreset(points, POINT_DIM, size, "point_id"))
    initial_model = load_initial_model(spark, data_dir, "start")
    fit = fit_mixture(coreset_points, initial_model, WeightedEm(allow_collapse=True))
    metrics = {
        "iterations": fit.iterations,
        "coreset_log_likelihood": fit.log_likelihood,
        "log_likelihood": log_likelihood(points, fit.model),
    }
    model_df = save_model(
        spark, fit.model, resolve_output_folder(spark, output), **metrics
    )
    return models_to_cells(model_df).select(*CELL_COLUMNS, *metrics)


def fit_with_missing_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit on all points with at least one observed feature and return the model parameters."""
    points = read_table(spark, data_dir, "points").filter(
        count_missing_features(POINT_DIM) < POINT_DIM
    )
    initial_model = load_initial_model(spark, data_dir, "start")
    fit = fit_mixture(
        points, initial_model, MissingFeaturesEm(max_iter=100, allow_collapse=True)
    )
    model_df = save_fit(spark, fit, resolve_output_folder(spark, output))
    return models_to_cells(model_df).select(
        *CELL_COLUMNS, "n_points", "iterations", "log_likelihood"
    )


def fit_with_noise_component(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a mixture with a uniform noise component for outliers, reported as component -1.

    The saved weights are normalised without the noise component, so standard scoring still works.
    """
    points = read_valid_points(spark, data_dir)
    initial_model = NoisyMixture.covering(
        points, load_initial_model(spark, data_dir, "start"), noise_weight=0.01
    )
    em = NoiseEm(max_iter=100, allow_collapse=True)
    with em.blocks(points, POINT_DIM).cached() as blocks:
        fit = fit_blocks(blocks, initial_model, em)
        sizes = lit(compute_cluster_sizes(blocks, fit.model)).cast("array<bigint>")
    model_df = save_fit(
        spark,
        replace(fit, model=fit.model.without_noise()),
        resolve_output_folder(spark, output),
        noise_weight=fit.model.noise_weight,
        noise_log_density=fit.model.noise_log_density,
    )
    noise_weight = col("noise_weight")
    noise = model_df.withColumns(
        {"component": lit(NOISE_COMPONENT), "weight": noise_weight}
    )
    clusters = to_components(model_df).withColumn(
        "weight", col("weight") * (1 - noise_weight)
    )
    return noise.unionByName(clusters, allowMissingColumns=True).select(
        "component",
        "weight",
        *entries("mean", POINT_DIM, "mean_"),
        trace("cov").alias("cov_trace"),
        sizes[col("component") - NOISE_COMPONENT].alias("n_assigned"),
        "iterations",
        "log_likelihood",
    )


def fit_semi_supervised(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label all points with semi-supervised EM. Points with a valid manual label keep it."""
    points = read_valid_points(spark, data_dir)
    initial_model = load_initial_model(spark, data_dir, "start")
    fit = fit_mixture(
        points, initial_model, SemiSupervisedEm(max_iter=100, allow_collapse=True)
    )
    save_fit(spark, fit, resolve_output_folder(spark, output))
    has_valid_label = coalesce(col("label").between(0, fit.model.k - 1), lit(False))
    return score(points, fit.model, "cluster", "confidence").select(
        "point_id",
        has_valid_label.alias("pinned"),
        when(has_valid_label, col("label")).otherwise(col("cluster")).alias("cluster"),
        when(has_valid_label, 1.0).otherwise(col("confidence")).alias("confidence"),
    )
