"""Vectors packed into dense blocks, for iterative algorithms that aggregate a table repeatedly.

Rows are converted to blocks once. Each later pass runs NumPy on whole blocks inside the tasks and
transfers only fixed-size sums, so a new model needs no query planning or code generation.
The cache is an RDD of arrays, whose bytes reach the tasks without conversion. A cached DataFrame
would be converted to rows and then to Arrow batches on every pass, which costs more than the sums.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, raise_error, when

from mixwell.functions import arrow
from mixwell.functions.vectors import is_valid_vector
from mixwell.workspace import (
    default_settings,
    fingerprint,
    checkpoint_with_metrics,
    release,
)

# A kernel maps a block of points ``(d, n)`` and their tags ``(n,)`` to arrays of fixed shape.
Kernel = Callable[[np.ndarray, np.ndarray | None], Sequence[np.ndarray]]
_Adder = Callable[[Iterable[np.ndarray]], np.ndarray]

# Partial sums are collected directly up to this many values; above it, a shuffle merges them first.
MAX_FETCHED_VALUES = 2**20

# A partition with fewer blocks than this is faster to process than to repartition.
MIN_BLOCKS_TO_SPREAD = 64

# Repartitioning creates one partition per core, or more if each would exceed 256 MB.
MAX_BLOCKS_PER_TASK = 2048

# Longer arrays amortise the overhead of each NumPy call over more points.
BLOCKS_PER_LONG_ARRAY = 16

# Return blocks to the JVM in bursts of at most 128 MB. It does not read while it has rows to send,
# so continuous streaming would keep the socket full in both directions and could stall the task.
BLOCKS_PER_BURST = 1024

# Small batches let Python process one batch while the JVM sends the next.
_SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "512k"}


class Blocks:
    """A table of vectors, each with an optional numeric tag such as a weight or a label.

    A pass fails if any vector is not ``dim`` finite numbers. With ``gaps``, missing values are
    allowed, and nulls are passed to kernels as NaN.
    """

    def __init__(
        self, points: DataFrame, dim: int, tag: str | None = None, gaps: bool = False
    ) -> None:
        is_valid = (
            array_size("features") == dim if gaps else is_valid_vector("features", dim)
        )
        error = raise_error(f"found a vector that is not {dim} finite numbers")
        columns = [
            when(is_valid, col("features")).otherwise(error).cast("array<double>")
        ]
        if tag is not None:
            columns.append(col(tag).cast("double"))
        self._rows = points.select(columns)
        self._width = dim + (tag is not None)
        self.dim = dim

    @contextmanager
    def cached(self, many_passes: bool = False) -> Iterator["Blocks"]:
        """Cache the packed blocks on the executors, repartitioning them if they are skewed.

        With ``many_passes``, blocks are always repartitioned evenly across all cores and
        concatenated into longer arrays. This costs one shuffle.
        """
        spark = self._rows.sparkSession
        dim = self.dim
        width = self._width

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = _batches_to_blocks(batches, dim)
            return _convert_in_bursts(
                lambda block: pa.record_batch({"block": [block.tobytes()]}), blocks
            )

        def unpack(rows: Iterator[Row]) -> Iterator[np.ndarray]:
            blocks = _convert_in_bursts(
                lambda row: np.frombuffer(row.block).reshape(width, -1), rows
            )
            while group := list(
                islice(blocks, BLOCKS_PER_LONG_ARRAY if many_passes else 1)
            ):
                yield np.hstack(group)

        def cache(packed: DataFrame) -> RDD:
            arrays = packed.rdd.mapPartitions(unpack).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
            cleanup.callback(arrays.unpersist)
            return arrays

        def rebalance(packed: DataFrame) -> DataFrame:
            # Checkpoint before the shuffle, because a retry may pack the rows differently.
            checkpointed, metrics = checkpoint_with_metrics(packed, blocks=count("*"))
            cleanup.callback(release, checkpointed)
            cores = spark.sparkContext.defaultParallelism
            tasks_per_core = 1 + metrics["blocks"] // (cores * MAX_BLOCKS_PER_TASK)
            return checkpointed.repartition(tasks_per_core * cores)

        with ExitStack() as cleanup:
            packed = self._rows.mapInArrow(pack, "block binary")
            arrays = cache(rebalance(packed) if many_passes else packed)
            if not many_passes and _is_skewed(arrays):
                rows = arrays.mapPartitions(
                    partial(_convert_in_bursts, lambda block: (block.tobytes(),))
                )
                rebalanced = rebalance(spark.createDataFrame(rows, packed.schema))
                arrays.unpersist()
                arrays = cache(rebalanced)
            yield _CachedBlocks(self, arrays)

    def fingerprint(self) -> str:
        """Return a fingerprint of the vectors and tags that is independent of row order."""
        return fingerprint(self._rows)

    def sum(self, kernel: Kernel, k: int = 1) -> list[np.ndarray]:
        """Sum the kernel's output over all blocks, in chunks sized for ``k`` components."""
        return self.sum_each([kernel], k)[0]

    def sum_each(self, kernels: Sequence[Kernel], k: int = 1) -> list[list[np.ndarray]]:
        """Compute ``sum`` for several kernels in a single pass over the data."""
        dim, is_tagged = self.dim, self._width > self.dim

        def apply_kernels(block: np.ndarray) -> list[Sequence[np.ndarray]]:
            return [
                kernel(block[:dim], block[dim] if is_tagged else None)
                for kernel in kernels
            ]

        layout = apply_kernels(np.empty((self._width, 0)))
        size = len(_flatten(layout))

        def sum_blocks(blocks: Iterable[np.ndarray]) -> np.ndarray:
            sums = np.zeros(size)
            for block in blocks:
                for rows in arrow.chunks(block.shape[1], k * dim, arrow.OFFSET_VALUES):
                    sums += _flatten(apply_kernels(block[:, rows]))
            return sums

        return _unflatten(layout, self._total(sum_blocks, size))

    def _total(self, sum_blocks: _Adder, size: int) -> np.ndarray:
        """Apply ``sum_blocks`` to each partition and sum the results, each of length ``size``."""
        dim = self.dim

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum_blocks(_batches_to_blocks(batches, dim))
            yield pa.record_batch({"position": np.arange(size), "value": sums})

        partial_sums = self._rows.mapInArrow(
            sum_partition, "position bigint, value double"
        )
        with default_settings(partial_sums.sparkSession, _SMALL_BATCH_CONFIG):
            totals = (
                partial_sums.groupBy("position")
                .agg(F.sum("value").alias("value"))
                .toArrow()
            )
        return np.bincount(
            totals["position"].to_numpy(), totals["value"].to_numpy(), size
        )


class _CachedBlocks(Blocks):
    """Blocks backed by a cached RDD of arrays."""

    def __init__(self, source: Blocks, arrays: RDD) -> None:
        self._rows = source._rows
        self._width = source._width
        self.dim = source.dim
        self._arrays = arrays

    def _total(self, sum_blocks: _Adder, size: int) -> np.ndarray:
        partial_sums = self._arrays.mapPartitions(lambda blocks: [sum_blocks(blocks)])
        n_slices = -(
            -self._arrays.getNumPartitions() * size // max(MAX_FETCHED_VALUES, size)
        )
        if n_slices <= 1:
            return sum(partial_sums.collect(), np.zeros(size))
        slices = partial_sums.flatMap(
            lambda sums: enumerate(np.array_split(sums, n_slices))
        )
        merged = slices.reduceByKey(np.add, n_slices, partitionFunc=int).collectAsMap()
        return np.concatenate([merged[i] for i in range(n_slices)])


def _is_skewed(arrays: RDD) -> bool:
    cores = arrays.context.defaultParallelism
    if arrays.getNumPartitions() > cores:
        return False
    block_counts = arrays.mapPartitions(
        lambda blocks: [sum(1 for _ in blocks)]
    ).collect()
    return max(block_counts, default=0) > max(
        MIN_BLOCKS_TO_SPREAD, 2 * sum(block_counts) / cores
    )


def _batches_to_blocks(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        matrix = np.column_stack(
            [
                arrow.to_dense(batch.column(0), dim),
                *map(arrow.flat_values, batch.columns[1:]),
            ]
        )
        yield from (
            np.ascontiguousarray(matrix[rows].T) for rows in arrow.chunks(*matrix.shape)
        )


def _convert_in_bursts(convert: Callable, blocks: Iterable) -> Iterator:
    converted = map(convert, blocks)
    while burst := list(islice(converted, BLOCKS_PER_BURST)):
        yield from burst
        burst.clear()


def _flatten(results: list[Sequence[np.ndarray]]) -> np.ndarray:
    return np.concatenate([np.ravel(part) for result in results for part in result])


def _unflatten(
    layout: list[Sequence[np.ndarray]], values: np.ndarray
) -> list[list[np.ndarray]]:
    sizes = [np.size(part) for result in layout for part in result]
    segments = iter(np.split(values, np.cumsum(sizes)))
    return [
        [next(segments).reshape(np.shape(part)) for part in result] for result in layout
    ]
