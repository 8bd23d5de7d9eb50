"""Publish a model and its labels atomically, so readers always see a consistent release."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mixwell.sources.versioned import VersionedTable


class ReleaseStore:
    """A folder of releases, each with a few model rows matching ``schema`` and a labels table.

    Labels are written to a new folder first. The release is committed once the model rows that
    reference that folder are fully written.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._models = VersionedTable(
            spark,
            f"{folder}/releases",
            f"{schema}, made_from string, labels string",
            retain=None,
        )

    def is_current(self, input_hash: str) -> bool:
        """Return whether the latest release was built from input with this hash."""
        return not self._models.read().filter(col("made_from") == input_hash).isEmpty()

    def publish(self, models: DataFrame, labels: DataFrame, input_hash: str) -> None:
        """Publish ``models`` and ``labels`` as the latest release."""
        labels_path = f"labels/{uuid.uuid4().hex}"
        labels.write.parquet(f"{self._folder}/{labels_path}")
        metadata = {"made_from": lit(input_hash), "labels": lit(labels_path)}
        self._models.replace(models.withColumns(metadata))

    def latest(self) -> tuple[DataFrame, DataFrame]:
        """Return the models and labels of the latest release."""
        models = self._models.read()
        if (row := models.select("labels").first()) is None:
            raise LookupError(f"{self._folder} holds no release")
        labels = self._spark.read.parquet(f"{self._folder}/{row['labels']}")
        return models.drop("made_from", "labels"), labels
