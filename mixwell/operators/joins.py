"""Skew-tolerant joins between a large table and per-key data."""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asc_nulls_first,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from mixwell.workspace import (
    pin,
    checkpoint_with_metrics,
    estimate_sort_partitions,
    task_count,
)

# Default broadcast threshold for lookup tables, and the session config key that overrides it.
MAX_BROADCAST_BYTES = 64 * 2**20
BROADCAST_SETTING = "spark.mixwell.maxBroadcastBytes"

# Salt at most MAX_HOT_KEYS keys, with roughly one salt value per MIN_SALT_ROWS rows.
MAX_HOT_KEYS = 100_000
MIN_SALT_ROWS = 20_000


def _bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value within a row, in bytes."""
    if isinstance(kind, StructType):
        return reduce(
            add, (_bytes(value[field.name], field.dataType) for field in kind), lit(16)
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        size = 8 * array_size(value).cast("bigint")
    elif isinstance(kind, ArrayType):
        size = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda acc, item: acc + _bytes(item, kind.elementType),
        )
    elif isinstance(kind, (StringType, BinaryType)):
        size = octet_length(value)
    else:
        return lit(8)
    return coalesce(size, lit(0)) + 24


class LookupTable:
    """A lookup table with one or a few rows per key, checkpointed and sized once.

    Small tables use a broadcast join. Larger ones use a sort-merge join, with hot keys salted to
    distribute their rows across tasks.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]) -> None:
        self.key = list(key)
        self.table, metrics = checkpoint_with_metrics(
            table, size=F.sum(_bytes(struct(*table.columns), table.schema))
        )
        self.size = metrics["size"] or 0

    def attach_to(self, df: DataFrame, salt_by: str, how: str = "inner") -> DataFrame:
        """Inner- or left-join ``df`` to this table. ``salt_by`` should vary within each key."""
        broadcast_threshold = df.sparkSession.conf.get(
            BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)
        )
        if self.size <= int(broadcast_threshold):
            return df.join(broadcast(self.table), self.key, how)
        hot_keys_df = broadcast(pin(_find_hot_keys(df, self.key)))
        n_salts = coalesce("_salts", lit(1))
        salt_hash = xxhash64(salt_by)
        has_null_key = reduce(or_, map(isnull, self.key))
        salted_df = df.join(hot_keys_df, self.key, "left").withColumn(
            "_salt", when(has_null_key, salt_hash).otherwise(pmod(salt_hash, n_salts))
        )
        replicated_df = self.table.join(hot_keys_df, self.key, "left").withColumn(
            "_salt", explode(sequence(lit(0).cast("bigint"), n_salts - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.key, "_salt"], how
        ).drop("_salt", "_salts")


def _find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the hot keys and the number of salt values for each.

    Each holds more than ``1 / MAX_HOT_KEYS`` of the rows, which bounds the size of the result.
    """
    counts_df = df.groupBy(*key).agg(count("*").alias("_rows"))
    skew_threshold = counts_df.agg(F.sum("_rows") / MAX_HOT_KEYS).scalar()
    max_salts = lit(4 * task_count(df.sparkSession))
    n_salts = least(ceil(col("_rows") / MIN_SALT_ROWS), max_salts)
    hot_keys_df = counts_df.filter(
        col("_rows") > greatest(skew_threshold, lit(MIN_SALT_ROWS))
    )
    return hot_keys_df.select(*key, n_salts.alias("_salts"))


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    at: str,
    row_id: str,
    version_id: str,
) -> DataFrame:
    """Left-join each row to its key's latest version with ``valid_from`` at or before ``at``.

    Ties go to the highest ``version_id``, which must be unique. Rows and versions are unioned and
    range-partitioned evenly, regardless of key or time skew. Versions are forward-filled within
    each partition, starting from the last version in the preceding partitions. This avoids joining
    each row to every version of its key.
    """
    changes_df = versions.filter(isnotnull(key) & isnotnull("valid_from")).select(
        key, col("valid_from").alias(at), col(version_id).alias("_version")
    )
    union_df = df.unionByName(changes_df, allowMissingColumns=True)
    time_order = [asc_nulls_first(at), asc_nulls_last("_version")]
    partitioned_df = union_df.repartitionByRange(
        estimate_sort_partitions(union_df), key, *time_order, row_id
    )
    # Range boundaries are sampled, so both passes must read the same materialised result.
    timeline_df = pin(partitioned_df.withColumn("_range", spark_partition_id()))
    is_version = isnotnull("_version")
    last_version = F.max(when(is_version, struct(key, at, "_version")))
    # One narrow row per partition, so this is small enough for a global window and a broadcast.
    last_versions_df = timeline_df.groupBy("_range").agg(last_version.alias("last"))
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_versions_df = last_versions_df.select(
        "_range", F.max("last").over(preceding_window).alias("_opening")
    )
    key_window = Window.partitionBy("_range", key).orderBy(*time_order)
    fill_window = key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_version = last("_version", ignorenulls=True).over(fill_window)
    initial_version = when(col("_opening")[key] == col(key), col("_opening._version"))
    matched_df = (
        timeline_df.withColumn("_carried", filled_version)
        .filter(~is_version)
        .join(broadcast(initial_versions_df), "_range")
        .select(*df.columns, coalesce("_carried", initial_version).alias(version_id))
    )
    payload_df = versions.drop(key)
    joined_df = LookupTable(payload_df, [version_id]).attach_to(
        matched_df, row_id, "left"
    )
    return joined_df.select(*df.columns, *payload_df.columns)
