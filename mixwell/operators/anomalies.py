"""Anomaly and drift metrics based on log density, aggregated by key, cluster or period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
)

from mixwell.model import Mixture
from mixwell.operators.scoring import score


def anomaly_rates(scored: DataFrame, key: str, threshold: float | None) -> DataFrame:
    """Return the count and rate of points with ``log_density <= threshold`` per non-null key."""
    threshold_col = lit(threshold).cast("double")
    is_anomalous = col("log_density") <= threshold_col
    return (
        scored.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            count("*").alias("n_points"),
            count_if(is_anomalous).alias("n_anomalous"),
            (count_if(is_anomalous) / count("*")).alias("rate"),
            F.min("log_density").alias("lowest_score"),
        )
        .withColumn("threshold", threshold_col)
    )


def log_density_quantiles(
    points: DataFrame, model: Mixture, per_mille: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return log density quantiles per cluster, with relative rank error up to ``1 / accuracy``."""
    probabilities = [level / 1000 for level in per_mille]
    cluster_stats = (
        score(points, model, "cluster", "log_density")
        .groupBy("cluster")
        .agg(
            count("*").alias("n_points"),
            percentile_approx("log_density", probabilities, accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantile_entries = explode(map_from_arrays(lit(list(per_mille)), "quantiles"))
    exploded = cluster_stats.select(
        "*", quantile_entries.alias("per_mille", "log_density")
    )
    return exploded.select("cluster", "per_mille", "n_points", "log_density")


def compute_drift(
    df: DataFrame, model: Mixture, period: str, anomaly_threshold: float
) -> DataFrame:
    """Compute fit metrics for each period with valid points, and the ``change`` between periods.

    ``weight_shift`` is the total variation distance between the model's component weights and
    the period's mean responsibilities.
    """
    weight_diffs = (
        F.abs(avg(col("responsibilities")[j]) - weight)
        for j, weight in enumerate(model.weights.tolist())
    )
    period_stats = (
        score(df, model, "log_density", "responsibilities")
        .groupBy(period)
        .agg(
            count("log_density").alias("n_points"),
            count_if(isnull("log_density")).alias("n_invalid"),
            avg("log_density").alias("mean_log_density"),
            count_if(col("log_density") < anomaly_threshold).alias("n_anomalous"),
            (sum(weight_diffs) / 2).alias("weight_shift"),
        )
        .filter(col("n_points") > 0)
    )
    # An unpartitioned window is safe here because there is only one row per period.
    change = col("mean_log_density") - lag("mean_log_density").over(
        Window.orderBy(period)
    )
    return period_stats.select(
        period,
        "n_points",
        "n_invalid",
        "mean_log_density",
        change.alias("change"),
        "n_anomalous",
        "weight_shift",
    )
