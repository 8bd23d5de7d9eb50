"""Seeded sampling and model initialisation, independent of row order and partitioning."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
)

from mixwell.functions.density import can_unroll
from mixwell.functions.draws import random_sort_key, uniform
from mixwell.functions.vectors import literal, with_features
from mixwell.model import Mixture
from mixwell.operators import ranking
from mixwell.operators.em import FitError
from mixwell.workspace import pin


class InitialModel(NamedTuple):
    """An initial model and the ids of the points used as its means."""

    model: Mixture
    point_ids: list


def sample_exactly(df: DataFrame, size: int, row_id: str, seed: int = 1) -> DataFrame:
    """Sample ``size`` rows uniformly, or all if fewer, with a zero-based index in ``draw``.

    Selects the rows with the lowest random sort keys. When the per-partition top-k results would
    be too large to merge, rows are first filtered by a key threshold estimated from the row count.
    """
    candidates = df.withColumn("_ticket", uniform(seed, row_id))
    if size * df.rdd.getNumPartitions() > ranking.MAX_MERGED_ROWS:
        threshold = 2 * size / max(df.count(), 1)
        while threshold < 1:
            filtered = pin(candidates.filter(col("_ticket") < threshold))
            if filtered.count() >= size:
                candidates = filtered
                break
            threshold *= 2
    return _with_sample_index(ranking.get_top_n(candidates, ["_ticket", row_id], size))


def sample_each_group(
    df: DataFrame, group_cols: Sequence[str], size: int, row_id: str, seed: int = 1
) -> DataFrame:
    """Sample each group with a non-null key as in ``sample_exactly``, adding ``group_size``."""
    candidates = df.withColumn("_ticket", uniform(seed, row_id))
    filtered = ranking.prefilter_bottom_n(
        candidates, group_cols, "_ticket", row_id, size
    )
    return _with_sample_index(
        ranking.get_top_n_per_group(filtered, group_cols, ["_ticket", row_id], size)
    )


def _with_sample_index(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("draw", col("rank") - 1).drop("_ticket", "rank")


def sample_one_per_bucket(
    df: DataFrame, dim: int, group_col: str, n_buckets: Column, row_id: str
) -> DataFrame:
    """Bucket each group by the random key ``ticket`` and keep the lowest-keyed row per bucket.

    ``lot_size`` is the bucket's row count. This is a plain aggregation, so each task shuffles only
    one row per bucket.
    """
    # Aggregating an array forces a sort aggregate; aggregating per element allows a hash aggregate.
    if can_unroll(1, dim):
        vector = array(*(expr(f"min_by(features[{i}], ticket)") for i in range(dim)))
    else:
        vector = min_by("features", "ticket")
    return df.groupBy(group_col, pmod("ticket", n_buckets).alias("lot")).agg(
        F.min("ticket").alias("ticket"),
        min_by(row_id, "ticket").alias(row_id),
        vector.alias("features"),
        count("*").alias("lot_size"),
    )


def sample_initial_models(
    points: DataFrame,
    dim: int,
    k: int,
    seeds: Sequence[int],
    row_id: str | None = None,
    features: str = "features",
) -> dict[int, InitialModel]:
    """Initialise one model per seed from ``k`` random valid points with distinct vectors.

    All seeds share one pass. If duplicates leave a seed with fewer than ``k`` vectors, another pass
    runs, excluding those already selected. With ``row_id``, sampling is uniform over rows; without
    it, over distinct vectors. ``features`` names an array column or a numeric scalar column.
    """
    if k < 1:
        raise ValueError("a mixture needs at least one component")
    point_id = col(row_id) if row_id else lit(None).cast("bigint")
    points_with_id = with_features(points, features).select(
        "features", point_id.alias("id")
    )
    sort_key = random_sort_key(col("seed"), "id" if row_id else "features")
    selected: dict[int, dict[tuple, object]] = {seed: {} for seed in seeds}
    while pending_seeds := [
        seed for seed, vector_ids in selected.items() if len(vector_ids) < k
    ]:
        candidates = points_with_id.withColumn("seed", explode(lit(pending_seeds)))
        candidates = candidates.withColumn("ticket", sort_key)
        for seed in filter(selected.get, pending_seeds):
            is_duplicate = array_contains(
                literal(list(selected[seed])), col("features")
            )
            candidates = candidates.filter((col("seed") != seed) | ~is_duplicate)
        sampled = sample_one_per_bucket(candidates, dim, "seed", lit(4 * k), "id")
        sampled_rows = sorted(sampled.collect(), key=lambda row: row["ticket"])
        if {row["seed"] for row in sampled_rows} != set(pending_seeds):
            raise FitError(f"{k} components need at least {k} distinct vectors")
        for row in sampled_rows:
            if len(selected[row["seed"]]) < k:
                selected[row["seed"]].setdefault(tuple(row["features"]), row["id"])
    return {
        seed: InitialModel(Mixture.around(list(vector_ids)), list(vector_ids.values()))
        for seed, vector_ids in selected.items()
    }


def sample_initial_model(
    points: DataFrame,
    dim: int,
    k: int,
    seed: int = 1,
    row_id: str | None = None,
    features: str = "features",
) -> InitialModel:
    """Run ``sample_initial_models`` for a single seed."""
    return sample_initial_models(points, dim, k, [seed], row_id, features)[seed]


def sample_initial_models_by_key(
    points: DataFrame,
    key: str,
    k: int,
    row_id: str,
    seed: int = 1,
    features: str = "features",
) -> DataFrame:
    """Initialise one model per key by sampling ``k`` of its distinct valid vectors.

    Keys with fewer than ``k`` are omitted. Alongside the model parameters, ``start_ids`` holds the
    lowest row id of each selected vector.
    """
    candidates = with_features(points, features).withColumn(
        "_ticket", uniform(seed, "features")
    )
    filtered = ranking.prefilter_bottom_n(candidates, [key], "_ticket", "features", k)
    deduplicated = filtered.groupBy(key, "features", "_ticket").agg(
        F.min(row_id).alias(row_id)
    )
    sampled = (
        ranking.get_top_n_per_group(deduplicated, [key], ["_ticket", row_id], k)
        .groupBy(key)
        .agg(
            sort_array(collect_list(struct("rank", "features", row_id))).alias("picks")
        )
        .filter(F.size("picks") == k)
    )
    identity_sql = "transform(mean, (a, i) -> transform(mean, (b, j) -> double(i = j)))"
    return sampled.select(
        key,
        array_repeat(lit(1 / k), k).alias("weights"),
        col("picks.features").alias("means"),
        expr(f"transform(picks.features, mean -> {identity_sql})").alias("covs"),
        col("picks")[row_id].alias("start_ids"),
    )
