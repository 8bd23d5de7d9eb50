"""Shared sources, lifecycle management and exactly-once table sinks for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from mixwell.sources.tables import SCHEMAS
from mixwell.sources.text import extract_file_name
from mixwell.sources.versioned import VersionedTable
from mixwell.workspace import default_settings, session_settings, task_count

FILES_PER_BATCH = 10_000

# Number of state partitions for a new query, unless the caller or the session sets one.
STATE_PARTITIONS = 32
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# State holds every event ID, so keep it on disk in RocksDB and checkpoint only per-batch changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default Spark skips new files with a timestamp over a week older than the newest file's.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_event_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream events from a Parquet file or a directory of incoming Parquet files."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    pattern = f"{parent}{slash}{{{name}}}"
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["point_feed"])
        .parquet(pattern)
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream ``file_path``, ``file_name`` and ``line_text`` from new files in a directory."""
    lines = _create_stream_reader(spark, files_per_batch).text(folder, lineSep="\n")
    file_name = extract_file_name("_metadata.file_path").alias("file_name")
    return lines.select(
        "_metadata.file_path", file_name, col("value").alias("line_text")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate on ``event_id``, with no watermark since duplicates can arrive arbitrarily late.

    Streaming deduplication has no map-side partial aggregation. Duplicates within each Arrow batch
    are therefore dropped before the shuffle, so that a hot key cannot overload a single task.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), dtype=bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    locally_deduplicated = events.filter(
        is_first_in_batch.asNondeterministic()("event_id")
    )
    return locally_deduplicated.dropDuplicates(["event_id"])


def make_idempotent_writer(
    table: VersionedTable, write_batch: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Return an idempotent ``foreachBatch`` function that uses batch IDs as table versions."""

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = table.latest_version()
        if batch_id < latest_version:
            raise ValueError(
                "the table is ahead of the stream; it belongs to another checkpoint"
            )
        if batch_id > latest_version:
            write_batch(batch_df, batch_id)
        else:
            # A replayed batch must still be computed, so that its state gets committed.
            batch_df.write.format("noop").mode("append").save()

    return write_if_uncommitted


class StreamJob(ABC):
    """A resumable streaming query that keeps its checkpoint and tables in one directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the query and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result as of the last completed batch."""

    def _settings(self) -> dict[str, str]:
        """Return the query's default Spark settings. Session settings take precedence."""
        n_tasks = str(task_count(self.spark))
        return _STATE_SETTINGS | {
            _PARTITIONS_SETTING: str(STATE_PARTITIONS),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks,
        }

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``.

        ``state_partitions`` cannot change after the first start. Allow about one partition per
        100 million events expected over the lifetime of the stream.
        """
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        overrides = (
            {_PARTITIONS_SETTING: str(state_partitions)} if state_partitions else {}
        )
        with default_settings(self.spark, self._settings()), session_settings(
            self.spark, overrides
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available data, stop the query, and return the result of ``read``."""
        # A file source plans its splits with the caller's session, not the query's cloned session.
        with default_settings(self.spark, self._settings()):
            self.start(stream, state_partitions, availableNow=True).awaitTermination()
        return self.read()
