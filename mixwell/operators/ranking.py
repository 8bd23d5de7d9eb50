"""Top-N and exact order statistics that avoid sorting a table or a skewed group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    get,
    isnull,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from mixwell.operators.joins import LookupTable
from mixwell.workspace import task_count

# Maximum number of rows that a top-k may merge across all tasks.
MAX_MERGED_ROWS = 1_000_000
_SKETCH_ACCURACY = 10_000


def get_top_n(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a one-based ``rank``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn("rank", row_number().over(Window.orderBy(*order)))


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based ``rank``.

    For ``n`` up to ``windowGroupLimitThreshold``, Spark limits every group to ``n`` rows in each
    task before the shuffle. Above that, groups are salted and limited in an extra step.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return input_df.withColumn("rank", rank).filter(col("rank") <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df, *group_cols, pmod(xxhash64(*df.columns), lit(task_count(spark)))
        )
    return limit_per_group(df, *group_cols)


def prefilter_bottom_n(
    df: DataFrame, group_cols: Sequence[str], value: str, item_col: str, n: int
) -> DataFrame:
    """Filter each group to a small superset of its ``n`` distinct items with the lowest ``value``.

    A first pass hashes items into buckets. The minima of ``n`` buckets belong to ``n`` distinct
    items, so rows above the ``n``-th smallest minimum can be dropped. This avoids sorting or
    shuffling the full table, and also adds ``group_size`` to each row.
    """
    buckets = df.groupBy(*group_cols, pmod(xxhash64(item_col), lit(4 * n + 64))).agg(
        F.min(value).alias("lowest"), F.count("*").alias("size")
    )
    bounds = buckets.groupBy(*group_cols).agg(
        get(sort_array(collect_list("lowest")), n - 1).alias("_bound"),
        F.sum("size").alias("group_size"),
    )
    # The tolerance allows for floating-point rounding differences when the value is recomputed.
    exceeds_bound = col(value) > col("_bound") + 1e-12 * F.abs("_bound")
    joined = LookupTable(bounds, group_cols).attach_to(df, item_col)
    return joined.filter(isnull("_bound") | ~exceeds_bound).drop("_bound")


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], *recency_cols: str
) -> DataFrame:
    """Return the latest row for each key, ordering by ``recency_cols`` descending."""
    return get_top_n_per_group(df, key, list(map(desc, recency_cols)), 1).drop("rank")


def find_nth_smallest(df: DataFrame, column: str, rank: int, n_rows: int) -> float:
    """Return the exact ``rank``-th smallest (one-based) of a column's ``n_rows`` values.

    The column must not contain nulls. A quantile sketch bounds the result and exact counts verify
    the range, which narrows until a top-k can finish the search. Cache ``df``, as it is scanned
    several times.
    """
    value = col(column)
    values = df.select(column)
    n_partitions = max(1, values.rdd.getNumPartitions())
    while min(rank * n_partitions, n_rows) > MAX_MERGED_ROWS:
        margin = 2 / _SKETCH_ACCURACY
        quantiles = [max(0.0, rank / n_rows - margin), min(1.0, rank / n_rows + margin)]
        low, high = values.agg(
            percentile_approx(value, quantiles, _SKETCH_ACCURACY)
        ).first()[0]
        ranges = [
            (value < low, None),
            (value == low, low),
            ((value > low) & (value < high), None),
            ((value > low) & (value == high), high),
            (value > high, None),
        ]
        counts = values.agg(*(count_if(in_range) for in_range, _ in ranges)).first()
        for (in_range, exact_value), count in zip(ranges, counts):
            if rank <= count:
                break
            rank -= count
        if exact_value is not None:
            return exact_value
        values, n_rows = values.filter(in_range), count
    return values.orderBy(value).limit(rank).agg(F.max(value)).first()[0]


def compute_exact_percentile(
    df: DataFrame, column: str, percent: float
) -> float | None:
    """Return the exact nearest-rank percentile (0-100) of ``column``, or None if ``df`` is empty."""
    n_rows = df.count()
    rank = max(1, math.ceil(n_rows * percent / 100))
    return find_nth_smallest(df, column, rank, n_rows) if n_rows else None
