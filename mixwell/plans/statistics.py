"""Vector table profiling and weighted sufficient statistics for re-estimating models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, sqrt

from mixwell.functions.vectors import dot, entries, subtract
from mixwell.model import Mixture
from mixwell.operators.moments import (
    compute_centred_sums,
    estimate_components,
    compute_component_sums,
    compute_rolling_sums,
    with_estimates,
)
from mixwell.operators.preparation import with_observation_day, profile_vectors
from mixwell.sources.models import explode_matrix, load_saved_model, gaussians_to_cells
from mixwell.sources.tables import (
    POINT_DIM,
    read_table,
    read_valid_points,
    read_valid_wide_points,
)
from mixwell.workspace import resolve_output_folder

VECTOR_COLUMNS = {
    "points": "features",
    "wide_points": "features",
    "embeddings": "embedding",
}


def vector_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, invalid, valid and distinct vectors by table and vector length."""
    tables = (
        read_table(spark, data_dir, name).select(
            lit(name).alias("table_name"),
            col(column).cast("array<double>").alias("features"),
        )
        for name, column in VECTOR_COLUMNS.items()
    )
    return profile_vectors(reduce(DataFrame.unionByName, tables), ["table_name"])


def component_weights_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's component weights under the current model."""
    points = read_valid_points(spark, data_dir).filter(isnotnull("source_id"))
    sums = compute_component_sums(
        points, load_saved_model(spark, data_dir), ["source_id"]
    )
    weight = (col("soft_count") / col("n_points")).alias("weight")
    return sums.select("source_id", "component", "n_points", "soft_count", weight)


def component_means_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily component means and their Euclidean distances from the saved means."""
    points = with_observation_day(read_valid_points(spark, data_dir))
    sums = compute_component_sums(points, load_saved_model(spark, data_dir), ["day"])
    drift_df = with_estimates(sums).withColumn("move", subtract("mean", "centre"))
    return drift_df.select(
        "day",
        "component",
        "soft_count",
        *entries("mean", POINT_DIM, "mean_"),
        sqrt(dot("move", "move")).alias("shift"),
    )


def component_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current component's weighted first and second moments about the origin."""
    estimates = estimate_components(
        read_valid_points(spark, data_dir), load_saved_model(spark, data_dir)
    )
    return explode_matrix(estimates, "cov").selectExpr(
        "component",
        "i",
        "j",
        "soft_count",
        "mean[i] AS moment_i",
        "cov_ij + mean[i] * mean[j] AS moment_ij",
    )


def component_covariances_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wide component's weighted covariance about its re-estimated mean."""
    points = read_valid_wide_points(spark, data_dir)
    model = load_saved_model(spark, data_dir, "wide")
    cells = explode_matrix(estimate_components(points, model), "cov")
    return cells.select("component", "i", "j", "cov_ij")


def write_daily_statistics(points: DataFrame, model: Mixture, folder: str) -> DataFrame:
    """Write daily sums for valid ``points``, overwriting only the day partitions they cover.

    Returns the full ``folder/daily_statistics`` table.
    """
    path = f"{folder}/daily_statistics"
    sums = compute_centred_sums(with_observation_day(points), model, ["day"])
    writer = sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)
    return points.sparkSession.read.schema(sums.schema).parquet(path)


def merge_daily_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None, days: int = 7
) -> DataFrame:
    """Compute one EM update per day from the stored sums over a trailing window of ``days``."""
    points = read_valid_points(spark, data_dir)
    model = load_saved_model(spark, data_dir)
    daily_sums = write_daily_statistics(
        points, model, resolve_output_folder(spark, output)
    )
    return gaussians_to_cells(
        with_estimates(compute_rolling_sums(daily_sums, days))
    ).select("day", "component", "i", "j", "n_points", "weight", "mean_i", "cov_ij")
