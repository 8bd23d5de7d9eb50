"""A persisted table of cluster assignments, updated incrementally from point edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from mixwell.model import Mixture
from mixwell.operators.preparation import filter_valid_rows
from mixwell.operators.ranking import get_latest_per_key
from mixwell.operators.scoring import score
from mixwell.sources.versioned import VersionedTable

_SCHEMA = "point_id bigint, cluster int, log_density double, edit_id bigint, edited_at timestamp_ntz"


class AssignmentTable:
    """The cluster and log density of each point under one model.

    Each row records the last edit applied to it, and a deleted point remains as a tombstone with a
    null cluster. This makes out-of-order and duplicate edits safe to apply.
    """

    def __init__(self, spark: SparkSession, path: str, model: Mixture) -> None:
        self._table = VersionedTable(spark, path, _SCHEMA, ["point_id"])
        self._model = model

    def load(self, points: DataFrame) -> None:
        """Overwrite the table with assignments for the valid rows of ``points``."""
        scored = score(
            filter_valid_rows(points, self._model.dim),
            self._model,
            "cluster",
            "log_density",
        )
        null_edit_columns = {
            "edit_id": lit(None).cast("bigint"),
            "edited_at": lit(None).cast("timestamp_ntz"),
        }
        self._table.replace(scored.withColumns(null_edit_columns))

    def apply_edits(self, edits: DataFrame) -> None:
        """Upsert the latest edit per point by ``edited_at``, breaking ties by highest ``edit_id``.

        If that edit is marked ``deleted`` or has invalid ``features``, the point is soft-deleted.
        """
        edit_version = struct("edited_at", "edit_id")
        applied_versions = (
            self._table.read()
            .filter(isnotnull("edit_id"))
            .select("point_id", edit_version.alias("applied"))
        )
        latest_edits = (
            get_latest_per_key(edits, ["point_id"], "edited_at", "edit_id")
            .join(applied_versions, "point_id", "left")
            .filter(isnull("applied") | (edit_version > col("applied")))
            .withColumn("features", when(~col("deleted"), col("features")))
        )
        self._table.upsert(score(latest_edits, self._model, "cluster", "log_density"))

    def read(self) -> DataFrame:
        """Return assignments, excluding tombstones. ``edit_id`` is null for unedited points."""
        return self._table.read().filter(isnotnull("cluster")).drop("edited_at")
