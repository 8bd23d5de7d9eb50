"""Estimate the uncertainty of a fit, and retrain and promote models."""

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, unix_date

from mixwell.functions.vectors import entries
from mixwell.model import Mixture
from mixwell.operators.blocks import Blocks
from mixwell.operators.bootstrap import bootstrap
from mixwell.operators.em import NO_POINTS, Em, fit_each
from mixwell.operators.scoring import score
from mixwell.sources.models import (
    MODEL_SCHEMA,
    load_saved_model,
    load_initial_model,
    to_components,
)
from mixwell.sources.releases import ReleaseStore
from mixwell.sources.tables import (
    POINT_DIM,
    create_small_df,
    overwrite_table,
    read_valid_points,
)
from mixwell.workspace import fingerprint, resolve_output_folder, ensure_parallelism

RELEASE_SCHEMA = (
    f"{MODEL_SCHEMA}, sizes array<bigint>, n_train bigint, n_test bigint, "
    "test_log_density double, is_live boolean"
)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None, test_days: int = 7
) -> DataFrame:
    """Retrain the current model, holding out the last ``test_days``, and release the better model.

    The candidate is promoted only if it scores strictly higher on the holdout set. The release in
    ``output`` contains both models with their scores, and each valid point's cluster under the live
    model. Rerunning on the same input writes nothing.
    """
    current = load_saved_model(spark, data_dir)
    points = read_valid_points(spark, data_dir).select(
        "point_id", "observed_at", "features"
    )
    releases = ReleaseStore(spark, resolve_output_folder(spark, output), RELEASE_SCHEMA)
    signature = repr((fingerprint(points), current.as_row(), test_days))
    if not releases.is_current(
        input_hash := hashlib.sha256(signature.encode()).hexdigest()
    ):
        day = unix_date(col("observed_at").cast("date"))
        (last_day,) = points.agg(F.max(day)).first()
        split_df = points.withColumn(
            "is_test", (day > lit(last_day) - test_days).eqNullSafe(True)
        )
        with Blocks(split_df.filter("NOT is_test"), POINT_DIM).cached() as blocks:
            (fit,) = fit_each(blocks, [(current, Em(allow_collapse=True))])
        baseline = _evaluate_model(split_df, current)
        candidate = (
            baseline
            if fit.status == NO_POINTS
            else _evaluate_model(split_df, fit.or_raise().model)
        )
        promoted = (
            candidate["n_test"] > 0
            and candidate["test_log_density"] > baseline["test_log_density"]
        )
        rows = [
            baseline | {"model_name": "current", "is_live": not promoted},
            candidate | {"model_name": "candidate", "is_live": promoted},
        ]
        labels = score(points, fit.model if promoted else current, "cluster")
        models = create_small_df(spark, rows, RELEASE_SCHEMA)
        releases.publish(models, labels.select("point_id", "cluster"), input_hash)
    return to_components(releases.latest()[0]).select(
        "model_name",
        "component",
        "weight",
        *entries("mean", POINT_DIM, "mean_"),
        expr("sizes[component]").alias("n_assigned"),
        "n_train",
        "n_test",
        "test_log_density",
        "is_live",
    )


def _evaluate_model(split_df: DataFrame, model: Mixture) -> dict:
    """Return a model row with cluster sizes over all points and the mean test log density."""
    scored = score(split_df, model, "cluster", "log_density")
    counts = np.zeros((2, model.k), int)
    test_log_likelihood = 0.0
    cluster_stats = scored.groupBy("is_test", "cluster").agg(
        count("*"), F.sum("log_density")
    )
    for row in cluster_stats.collect():
        is_test, cluster, size, log_likelihood = row
        counts[int(is_test), cluster] = size
        test_log_likelihood += log_likelihood if is_test else 0.0
    n_train, n_test = counts.sum(axis=1).tolist()
    return model.as_row() | {
        "sizes": counts.sum(axis=0).tolist(),
        "n_train": n_train,
        "n_test": n_test,
        "test_log_density": test_log_likelihood / n_test if n_test else None,
    }


def bootstrap_fit_intervals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    resamples: int = 100,
    seed: int = 1,
) -> DataFrame:
    """Compute 90% bootstrap percentile intervals for a fitted mixture's weights and means.

    Writes the ``fitted`` model and each resample's model to the ``models`` table in ``output``.
    """
    points = ensure_parallelism(
        read_valid_points(spark, data_dir).select("point_id", "features"), "point_id"
    )
    initial_model = load_initial_model(spark, data_dir, "start")
    fit, refits = bootstrap(
        points, initial_model, Em(reg=1e-6), resamples, "point_id", seed
    )
    fits = {"fitted": fit} | {
        f"resample_{n}": refit for n, refit in enumerate(refits, 1)
    }
    model_rows = [
        result.model.as_row() | {"model_name": name} for name, result in fits.items()
    ]
    overwrite_table(
        create_small_df(spark, model_rows, MODEL_SCHEMA),
        resolve_output_folder(spark, output),
        "models",
    )
    estimate, *replicates = (
        np.column_stack([f.model.weights, f.model.means]) for f in fits.values()
    )
    tail_size = max(1, resamples // 20)
    low, high = np.sort(replicates, axis=0)[[tail_size - 1, -tail_size]]
    parameter_names = ["weight", *(f"mean_{i}" for i in range(POINT_DIM))]
    rows = [
        {
            "component": idx[0],
            "parameter": parameter_names[idx[1]],
            "n_points": fit.n_points,
        }
        | {"estimate": estimate[idx], "low": low[idx], "high": high[idx]}
        for idx in np.ndindex(estimate.shape)
    ]
    schema = "component int, parameter string, n_points bigint, estimate double, low double, high double"
    return create_small_df(spark, rows, schema)
