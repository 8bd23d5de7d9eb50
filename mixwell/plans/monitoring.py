"""Monitoring jobs for the current model: anomalies, drift and cluster quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, posexplode

from mixwell.operators import anomalies, quality
from mixwell.operators.preparation import with_observation_day
from mixwell.operators.ranking import compute_exact_percentile, get_top_n
from mixwell.operators.scoring import score
from mixwell.sources.models import load_saved_model, load_saved_models
from mixwell.sources.tables import (
    read_table,
    overwrite_table,
    read_valid_points,
    read_valid_wide_points,
)
from mixwell.workspace import cached, resolve_output_folder

ANOMALOUS_LOG_DENSITY = -12.0

# Squared Mahalanobis distances enclosing 50%, 90% and 99% of a 3-dimensional Gaussian's mass.
ELLIPSOID_LIMITS = {50: 2.366, 90: 6.251, 99: 11.345}

QUANTILES_PER_MILLE = (1, 10, 50, 500)


def _score_valid_points(
    spark: SparkSession, data_dir: str, *score_columns: str
) -> DataFrame:
    return score(
        read_valid_points(spark, data_dir),
        load_saved_model(spark, data_dir),
        *score_columns
    )


def top_anomalies(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the ``n`` points with the lowest log density, in ascending order."""
    columns = ("point_id", "source_id", "cluster", "log_density")
    scored = _score_valid_points(spark, data_dir, "cluster", "log_density").select(
        *columns
    )
    return get_top_n(scored, ["log_density", "point_id"], n).select("rank", *columns)


def anomaly_rates_by_source(
    spark: SparkSession, data_dir: str, output: str | None = None, percent: float = 1
) -> DataFrame:
    """Flag the bottom ``percent`` of all points by log density and count them by source.

    The threshold is an exact percentile, and ties are included. Writes the counts to ``rates`` and
    the anomalous points to ``flagged``.
    """
    folder = resolve_output_folder(spark, output)
    scores = _score_valid_points(spark, data_dir, "log_density")
    with cached(scores.select("point_id", "source_id", "log_density")) as scored:
        threshold = compute_exact_percentile(scored, "log_density", percent)
        overwrite_table(
            scored.filter(col("log_density") <= lit(threshold)), folder, "flagged"
        )
        return overwrite_table(
            anomalies.anomaly_rates(scored, "source_id", threshold), folder, "rates"
        )


def density_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower quantiles of each cluster's log density, for use as anomaly thresholds."""
    points = read_valid_points(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    return anomalies.log_density_quantiles(points, model, QUANTILES_PER_MILLE)


def daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift metrics for incoming points against the current model."""
    points = with_observation_day(read_table(spark, data_dir, "points"))
    return anomalies.compute_drift(
        points, load_saved_model(spark, data_dir), "day", ANOMALOUS_LOG_DENSITY
    )


def cluster_exemplars(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most typical distinct vectors of each cluster."""
    points = read_valid_points(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    return quality.find_exemplars(points, model, n, "point_id").select(
        "cluster", "rank", "point_id", "n_copies", "distance_sq"
    )


def cluster_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overlap between clusters and count points assigned with less than 90% confidence."""
    return quality.compute_overlap(
        read_valid_points(spark, data_dir), load_saved_model(spark, data_dir), sure=0.9
    )


def cluster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each cluster's shape by the fraction of points in its 50%, 90% and 99% ellipsoids."""
    points = read_valid_points(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    return quality.coverage(points, model, ELLIPSOID_LIMITS)


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the current and previous models' clusters agree with the manual labels."""
    models = load_saved_models(spark, data_dir, "current", "previous")
    return quality.compute_label_agreement(
        read_valid_points(spark, data_dir), models, "label"
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cluster's separation using the silhouette scores of all its points."""
    points = quality.with_silhouette(
        read_valid_points(spark, data_dir), load_saved_model(spark, data_dir)
    )
    return points.groupBy("cluster").agg(
        count("*").alias("n_points"),
        avg("silhouette").alias("mean_silhouette"),
        count_if(col("silhouette") < 0).alias("n_negative"),
    )


def cluster_principal_axes(
    spark: SparkSession, data_dir: str, n_axes: int = 3
) -> DataFrame:
    """Return the principal axes and explained variance of each cluster in ``wide_points``."""
    points = read_valid_wide_points(spark, data_dir)
    model = load_saved_model(spark, data_dir, "wide")
    axes = quality.compute_principal_axes(points, model, n_axes)
    loadings = axes.select("*", posexplode("loadings").alias("i", "loading"))
    return loadings.select("cluster", "axis", "i", "variance", "explained", "loading")


def model_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how cluster assignments change from the previous model to the current one."""
    previous, current = load_saved_models(
        spark, data_dir, "previous", "current"
    ).values()
    return quality.compute_cluster_transitions(
        read_valid_points(spark, data_dir), previous, current
    )
