"""Seeded point sampling and synthetic vector generation from saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from mixwell.functions.vectors import OK, entries
from mixwell.operators.coreset import coreset
from mixwell.operators.generation import sample_from_gaussians, sample_from_mixture
from mixwell.operators.sampling import (
    sample_initial_models,
    sample_each_group,
    sample_exactly,
)
from mixwell.operators.scoring import score
from mixwell.operators.specs import expand_specs
from mixwell.sources.models import (
    CELL_COLUMNS,
    MODEL_SCHEMA,
    models_to_cells,
    load_saved_model,
)
from mixwell.sources.tables import (
    POINT_DIM,
    read_table,
    create_small_df,
    overwrite_table,
    read_valid_points,
)
from mixwell.workspace import resolve_output_folder


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 1
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` valid points."""
    points = read_valid_points(spark, data_dir).select("point_id", "features")
    sample = sample_exactly(points, size, "point_id", seed)
    return sample.select("draw", "point_id", *entries("features", POINT_DIM, "x"))


def sample_per_cluster(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1
) -> DataFrame:
    """Sample ``size`` points uniformly from each current cluster and include the cluster size."""
    labelled = score(
        read_valid_points(spark, data_dir), load_saved_model(spark, data_dir), "cluster"
    )
    sample = sample_each_group(labelled, ["cluster"], size, "point_id", seed)
    return sample.select(
        "cluster", "draw", "point_id", col("group_size").alias("cluster_size")
    )


def init_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 3,
    seeds: Sequence[int] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Initialise a model per seed from sampled points, saved in ``models`` as ``seed_<seed>``."""
    initial_models = sample_initial_models(
        read_valid_points(spark, data_dir), POINT_DIM, k, seeds, "point_id"
    )
    rows = [
        {"model_name": f"seed_{seed}", "seed": seed, "point_ids": ids} | model.as_row()
        for seed, (model, ids) in initial_models.items()
    ]
    models = create_small_df(
        spark, rows, f"{MODEL_SCHEMA}, seed int, point_ids array<bigint>"
    )
    saved_df = overwrite_table(models, resolve_output_folder(spark, output), "models")
    point_id = col("point_ids")[col("component")].alias("point_id")
    return models_to_cells(saved_df).select("seed", *CELL_COLUMNS, point_id)


def weighted_coreset(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = 5000
) -> DataFrame:
    """Build a weighted coreset of at most ``size`` valid points and write it to ``coreset``."""
    coreset_df = coreset(
        read_valid_points(spark, data_dir), POINT_DIM, size, "point_id"
    )
    saved_df = overwrite_table(
        coreset_df, resolve_output_folder(spark, output), "coreset"
    )
    return saved_df.select("point_id", "weight", *entries("features", POINT_DIM, "x"))


def sample_gaussian(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 1
) -> DataFrame:
    """Sample the requested vectors from each valid Gaussian spec and write them to ``draws``."""
    specs = expand_specs(read_table(spark, data_dir, "gaussian_specs"), "colouring")
    valid_specs = specs.filter(col("status") == OK).fillna({"draws": 1})
    samples = sample_from_gaussians(valid_specs, "source_id", seed)
    saved_df = overwrite_table(samples, resolve_output_folder(spark, output), "draws")
    values = posexplode("features").alias("i", "value")
    return saved_df.select("source_id", col("draw").cast("int").alias("draw"), values)


def sample_mixture(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 1
) -> DataFrame:
    """Sample one vector per ``points`` row from the current mixture and write them to ``draws``."""
    size = read_table(spark, data_dir, "points").count()
    samples = sample_from_mixture(spark, load_saved_model(spark, data_dir), size, seed)
    saved_df = overwrite_table(samples, resolve_output_folder(spark, output), "draws")
    return saved_df.select("draw", "component", *entries("features", POINT_DIM, "x"))
