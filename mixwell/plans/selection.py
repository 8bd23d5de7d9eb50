"""Model selection and refinement: restarts, component count, covariance shape, initialisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod

from mixwell.functions.vectors import entries, literal, trace
from mixwell.model import PARAMETER_SCHEMA, Mixture
from mixwell.operators import model_search
from mixwell.operators.blocks import Blocks
from mixwell.operators.em import FIT_SCHEMA, Em, Fit, fit_blocks, fit_each
from mixwell.operators.preparation import filter_valid_rows
from mixwell.operators.sampling import sample_initial_models
from mixwell.operators.scoring import log_likelihoods
from mixwell.sources.models import (
    CELL_COLUMNS,
    models_to_cells,
    save_fit,
    load_saved_models,
    load_initial_model,
    to_components,
)
from mixwell.sources.tables import (
    POINT_DIM,
    WIDE_DIM,
    read_table,
    create_small_df,
    read_valid_points,
)
from mixwell.workspace import resolve_output_folder

_FIT_METRICS_SCHEMA = "iterations int, log_likelihood double"


def _get_fit_metrics(fit: Fit) -> dict:
    return {"iterations": fit.iterations, "log_likelihood": fit.log_likelihood}


def _mean_or_none(total: float, count: int) -> float | None:
    return total / count if count else None


def model_log_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data log-likelihood under every saved model, in one pass per dimension."""
    models = load_saved_models(spark, data_dir)
    rows = []
    for dim in sorted({model.dim for model in models.values()}):
        models_for_dim = {
            name: model for name, model in models.items() if model.dim == dim
        }
        points = read_table(
            spark, data_dir, "wide_points" if dim == WIDE_DIM else "points"
        )
        totals = log_likelihoods(
            filter_valid_rows(points, dim), list(models_for_dim.values())
        )
        rows += [
            {
                "model_name": name,
                "k": model.k,
                "dim": dim,
                "n_points": n_points,
                "log_likelihood": total,
                "mean_log_density": _mean_or_none(total, n_points),
            }
            for (name, model), (n_points, total) in zip(models_for_dim.items(), totals)
        ]
    schema = (
        "model_name string, k int, dim int, n_points bigint, log_likelihood double, "
        "mean_log_density double"
    )
    return create_small_df(spark, rows, schema)


def fit_best_of_restarts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit three saved initial models together and save the fit with the highest log-likelihood."""
    initial_models = load_saved_models(spark, data_dir, "start", "start_b", "start_c")
    em = Em(max_iter=100, allow_collapse=True)
    return _compare_restarts(
        read_valid_points(spark, data_dir), initial_models, em, output
    ).drop("status")


def fit_seeded_restarts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    seeds: Sequence[int] = (1, 2, 3, 4, 5),
    em: Em = Em(reg=1e-6),
) -> DataFrame:
    """Sample an initial model per seed, fit them together and save the best fit.

    No saved model is required. Each fit runs to convergence unless ``em`` sets a limit, and
    ``status`` records why it stopped.
    """
    points = read_valid_points(spark, data_dir)
    samples_by_seed = sample_initial_models(points, POINT_DIM, k, seeds, "point_id")
    initial_models = {
        f"seed_{seed}": sample.model for seed, sample in samples_by_seed.items()
    }
    return _compare_restarts(points, initial_models, em, output)


def _compare_restarts(
    points: DataFrame, initial_models: dict[str, Mixture], em: Em, output: str | None
) -> DataFrame:
    spark = points.sparkSession
    with Blocks(points, POINT_DIM).cached() as blocks:
        fits = fit_each(blocks, [(model, em) for model in initial_models.values()])
    best = model_search.select_best_fit(fits)
    save_fit(spark, best, resolve_output_folder(spark, output))
    rows = [
        {"start_name": name, "is_best": fit is best}
        | fit.as_row()
        | _get_fit_metrics(fit)
        for name, fit in zip(initial_models, fits)
    ]
    schema = f"start_name string, is_best boolean, {FIT_SCHEMA}, {_FIT_METRICS_SCHEMA}"
    return to_components(create_small_df(spark, rows, schema)).select(
        "start_name",
        "component",
        "weight",
        *entries("mean", POINT_DIM, "mean_"),
        "iterations",
        "log_likelihood",
        "is_best",
        "status",
    )


def select_k_by_bic(
    spark: SparkSession, data_dir: str, output: str | None = None, max_k: int = 5
) -> DataFrame:
    """Fit models with 1 to ``max_k`` components together and save the one with the lowest BIC."""
    initial_means = load_initial_model(spark, data_dir, "start_pool").means[:max_k]
    em = Em(order=4, max_iter=50, reg=1e-6)
    with Blocks(read_valid_points(spark, data_dir), POINT_DIM).cached() as blocks:
        fits = fit_each(
            blocks,
            [
                (Mixture.around(initial_means[: j + 1]), em)
                for j in range(len(initial_means))
            ],
        )
    best = min((fit.or_raise() for fit in fits), key=model_search.bic)
    save_fit(spark, best, resolve_output_folder(spark, output))
    rows = [
        _get_fit_metrics(fit)
        | {
            "k": fit.model.k,
            "n_parameters": fit.model.n_parameters,
            "bic": model_search.bic(fit),
            "aic": model_search.aic(fit),
            "is_best": fit is best,
        }
        for fit in fits
    ]
    schema = f"k int, {_FIT_METRICS_SCHEMA}, n_parameters int, bic double, aic double, is_best boolean"
    return create_small_df(spark, rows, schema)


def cross_validate_covariance_shapes(
    spark: SparkSession, data_dir: str, n_folds: int = 3
) -> DataFrame:
    """Cross-validate full, diagonal and scalar covariances by mean held-out log density.

    Each point is held out in one fold, determined by its ID, and used for training in the others.
    """
    points = read_valid_points(spark, data_dir).withColumn(
        "fold", pmod("point_id", lit(n_folds))
    )
    initial_model = load_initial_model(spark, data_dir, "start")
    rows = [
        {
            "shape": result.shape,
            "fold": result.fold,
            "n_train": result.fit.n_points,
            "n_test": result.n_test,
            "iterations": result.fit.iterations,
            "train_log_density": _mean_or_none(
                result.fit.log_likelihood, result.fit.n_points
            ),
            "test_log_density": _mean_or_none(
                result.test_log_likelihood, result.n_test
            ),
        }
        for result in model_search.cross_validate_shapes(
            points,
            initial_model,
            Em(order=4, max_iter=50, allow_collapse=True),
            n_folds,
        )
    ]
    schema = (
        "shape string, fold int, n_train bigint, n_test bigint, iterations int, "
        "train_log_density double, test_log_density double"
    )
    return create_small_df(spark, rows, schema)


def fit_kmeans_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refine a poor initialisation with five k-means iterations, then run EM.

    Returns the fitted model and the k-means centres.
    """
    initial_model = load_initial_model(spark, data_dir, "start_c")
    with Blocks(read_valid_points(spark, data_dir), POINT_DIM).cached() as blocks:
        centres = model_search.k_means(blocks, initial_model.means, sweeps=5)
        fit = fit_blocks(blocks, Mixture.around(centres), Em(allow_collapse=True))
    saved_df = save_fit(
        spark, fit, resolve_output_folder(spark, output), centres=literal(centres)
    )
    centre = expr("centres[component][i]").alias("centre_i")
    return models_to_cells(saved_df).select(
        *CELL_COLUMNS, centre, "iterations", "log_likelihood"
    )


def split_merge_refit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: str = "start_b",
) -> DataFrame:
    """Escape a local optimum with split-and-merge EM and return the components after each step.

    Step 0 is the standard EM fit. Each later step merges component ``freed`` into ``kept``, splits
    component ``split`` in two, and refits to a higher log-likelihood. The final model is saved once
    no move improves on it after refitting to convergence.
    """
    em = Em(allow_collapse=True)
    with Blocks(read_valid_points(spark, data_dir), POINT_DIM).cached(
        many_passes=True
    ) as blocks:
        baseline_fit = fit_blocks(
            blocks, load_initial_model(spark, data_dir, start), em
        )
        refinements = model_search.split_and_merge(blocks, baseline_fit, em)
    steps = [({}, baseline_fit), *((move._asdict(), fit) for move, fit in refinements)]
    final = steps[-1][1]
    save_fit(spark, final, resolve_output_folder(spark, output))
    rows = [
        {"step": step, "is_final": fit is final}
        | move
        | fit.model.as_row()
        | _get_fit_metrics(fit)
        for step, (move, fit) in enumerate(steps)
    ]
    schema = (
        "step int, is_final boolean, kept int, freed int, split int, "
        f"{PARAMETER_SCHEMA}, {_FIT_METRICS_SCHEMA}"
    )
    return to_components(create_small_df(spark, rows, schema)).select(
        "step",
        "component",
        *model_search.SplitMergeMove._fields,
        "weight",
        *entries("mean", POINT_DIM, "mean_"),
        trace("cov").alias("cov_trace"),
        "iterations",
        "log_likelihood",
        "is_final",
    )
