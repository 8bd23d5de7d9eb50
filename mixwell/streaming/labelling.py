"""Label incoming vectors with a fixed model.

Both jobs append to Spark's file sink, whose metadata log guarantees exactly-once writes. The output
is partitioned by ``status``: ``ok`` holds the labelled points, and the rest hold quarantined rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from mixwell.functions.vectors import OK, vector_status
from mixwell.model import Mixture
from mixwell.operators.scoring import score
from mixwell.sources.tables import SCHEMAS
from mixwell.sources.text import parse_vectors
from mixwell.streaming.runner import StreamJob, deduplicate_events

UNLABELLED = -1


class _Labeller(StreamJob):
    schema: str

    def __init__(self, spark: SparkSession, folder: str, model: Mixture) -> None:
        super().__init__(spark, folder)
        self.model = model

    def _append(self, labelled: DataFrame) -> DataStreamWriter:
        writer = labelled.writeStream.format("parquet").partitionBy("status")
        return writer.option("path", f"{self.folder}/labelled")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/labelled")

    def labelled(self) -> DataFrame:
        """Return the valid points with their labels."""
        return self._stored().filter(col("status") == OK).drop("status")

    def quarantined(self) -> DataFrame:
        """Return the rows that could not be labelled, with the reason in ``status``."""
        return self._stored().filter(col("status") != OK)


class EventLabeller(_Labeller):
    """Deduplicate a stream of events and store each with its ``cluster`` and ``log_density``."""

    schema = f"{SCHEMAS['point_feed']}, cluster int, log_density double, status string"

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        scored = score(deduplicate_events(stream), self.model, "cluster", "log_density")
        return self._append(
            scored.withColumn("status", vector_status("features", self.model.dim))
        )

    def read(self) -> DataFrame:
        return self.labelled()


class LineLabeller(_Labeller):
    """Parse and label a stream of ``file_name`` and ``line_text``."""

    schema = "file_name string, line_text string, features array<double>, cluster int, status string"

    def _settings(self) -> dict[str, str]:
        # Opening a file costs about as much as parsing this much text. Spark's much higher default
        # would skew tasks: most would get a few small files, and one would get all the large ones.
        return super()._settings() | {"spark.sql.files.openCostInBytes": "32k"}

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed = parse_vectors(stream.select("file_name", "line_text"), self.model.dim)
        return self._append(score(parsed.drop("n_fields"), self.model, "cluster"))

    def read(self) -> DataFrame:
        """Return ``n_lines`` per file and cluster, counting invalid lines as ``UNLABELLED``."""
        cluster = coalesce("cluster", lit(UNLABELLED)).alias("cluster")
        return (
            self._stored()
            .groupBy("file_name", cluster)
            .agg(count("*").alias("n_lines"))
        )
