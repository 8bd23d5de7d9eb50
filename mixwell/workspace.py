"""Helpers for checkpointing, caching and partitioning intermediate data."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from mixwell.folders import OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Target number of input file bytes per sort task.
SORT_TASK_BYTES = 64 * 2**20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="mixwell-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared directory."""
    return (
        output or f"{get_shared_folder(spark).rstrip('/')}/mixwell-{uuid.uuid4().hex}"
    )


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    path = checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    checkpointed._pinned_in = OwnFolder(rows.sparkSession, path)
    return checkpointed


def release(*pinned: DataFrame) -> None:
    """Delete the checkpoint files of ``pin`` results no longer needed; ignore other DataFrames."""
    for df in pinned:
        if folder := vars(df).pop("_pinned_in", None):
            folder.remove()


def checkpoint_with_metrics(
    rows: DataFrame, predicate: Column | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the rows matching ``predicate``, computing metrics over all rows in the same pass.

    A retried task may be counted twice, so use the metrics only for planning, never for results.
    """
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        pin(observed if predicate is None else observed.filter(predicate)),
        observation.get,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from their lineage."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply the Spark settings that are not already set on the session."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, missing_settings)


def ensure_parallelism(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition by ``row_id`` if there are fewer partitions than cores, for CPU-heavy work."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, row_id)
        if rows.rdd.getNumPartitions() < n_cores
        else rows
    )


def task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, for when input size understates the work."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for sorting ``rows`` from the size of their source files."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    relations = (
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    file_relations = (
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    total_bytes = sum(rel.sizeInBytes() for rel in file_relations)
    return max(task_count(rows.sparkSession), -(-total_bytes // SORT_TASK_BYTES))


def with_fixed_splits(rows: DataFrame) -> DataFrame:
    """Freeze a scan's input splits so that every pass over it sees the same partitions.

    Spark otherwise recomputes file splits for each query, based on the cores available at the time.
    """
    spark = rows.sparkSession
    jdf = spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema())
    return DataFrame(jdf, spark)


def fingerprint(rows: DataFrame) -> str:
    """Return the row count and sum of row hashes, independent of row order and partitioning."""
    count, hash_sum = rows.agg(
        F.count("*"), F.sum(xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{count}:{hash_sum}"
