"""Generate random vectors. Values depend only on the seed and position, not on partitioning."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence

from mixwell.functions import arrow
from mixwell.functions.draws import random_sort_key
from mixwell.model import Mixture
from mixwell.workspace import task_count

# Samples are generated in chunks of this size, each with its own seeded generator.
SAMPLES_PER_CHUNK = 4096
SAMPLES_PER_BATCH = 4 * SAMPLES_PER_CHUNK
SAMPLES_PER_TASK = 1000 * SAMPLES_PER_CHUNK


def _create_rng(seed: int) -> np.random.Generator:
    return np.random.default_rng(seed % 2**64)


def sample_from_mixture(
    spark: SparkSession, model: Mixture, size: int, seed: int = 1
) -> DataFrame:
    """Sample ``size`` independent rows of ``draw`` (0-based), ``component`` and ``features``."""
    probabilities = model.weights / model.weights.sum()
    colouring = model.factors.colouring

    def sample_chunk(first: int, ticket: int) -> pa.RecordBatch:
        rng = _create_rng(ticket)
        sample_ids = np.arange(first, min(first + SAMPLES_PER_CHUNK, size))
        components = rng.choice(model.k, len(sample_ids), p=probabilities).astype(
            np.int32
        )
        x = rng.standard_normal((len(sample_ids), model.dim))
        for (j,), rows in arrow.group_row_indices(components):
            x[rows] = model.means[j] + x[rows] @ colouring[j].T
        features = arrow.from_dense(x)
        return pa.record_batch(
            {"draw": sample_ids, "component": components, "features": features}
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            sample_chunk(**chunk) for batch in batches for chunk in batch.to_pylist()
        )

    n_partitions = max(spark.sparkContext.defaultParallelism, size // SAMPLES_PER_TASK)
    chunks = spark.range(0, size, SAMPLES_PER_CHUNK, n_partitions).toDF("first")
    return chunks.withColumn("ticket", random_sort_key(seed, "first")).mapInArrow(
        sample_partition, "draw bigint, component int, features array<double>"
    )


def sample_from_gaussians(gaussians: DataFrame, key: str, seed: int = 1) -> DataFrame:
    """Sample ``draws`` vectors from the Gaussian given by each row's ``mean`` and ``colouring``.

    Requests are split into chunks and repartitioned first, so a large one runs across many tasks.
    """

    def sample_chunk(
        mean: list, colouring: list, count: int, ticket: int
    ) -> np.ndarray:
        noise = _create_rng(ticket).standard_normal((count, len(mean)))
        return (noise @ np.transpose(colouring) + mean).ravel()

    def sample_batch(chunks: pa.RecordBatch) -> pa.RecordBatch:
        requests = chunks.select(["mean", "colouring", "count", "ticket"]).to_pylist()
        values = pa.array(
            np.concatenate([sample_chunk(**request) for request in requests])
        )
        counts = chunks["count"].to_numpy()
        chunk_indices = np.repeat(np.arange(len(chunks)), counts)
        offset_in_chunk = (
            np.arange(counts.sum()) - (np.cumsum(counts) - counts)[chunk_indices]
        )
        return pa.record_batch(
            {
                key: chunks[key].take(chunk_indices),
                "draw": chunks["first"].to_numpy()[chunk_indices] + offset_in_chunk,
                "features": arrow.to_list_array(
                    values, arrow.lengths(chunks["mean"])[chunk_indices]
                ),
            }
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_batch_ids = np.cumsum(batch["count"].to_numpy()) // SAMPLES_PER_BATCH
            for _, rows in arrow.group_row_indices(output_batch_ids):
                yield sample_batch(batch.take(rows))

    n_samples = col("draws").cast("bigint")
    chunks = (
        gaussians.filter(n_samples > 0)
        .withColumn(
            "first", explode(sequence(lit(0), n_samples - 1, lit(SAMPLES_PER_CHUNK)))
        )
        .select(
            key,
            "mean",
            "colouring",
            "first",
            least(n_samples - col("first"), lit(SAMPLES_PER_CHUNK)).alias("count"),
            random_sort_key(seed, key, "first").alias("ticket"),
        )
        .repartition(task_count(gaussians.sparkSession), "ticket")
    )
    schema = (
        f"{gaussians.select(key).schema.toDDL()}, draw bigint, features array<double>"
    )
    return chunks.mapInArrow(sample_partition, schema)
