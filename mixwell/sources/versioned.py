"""A versioned Parquet table with atomic commits, for jobs that upsert or publish snapshots.

Each version is written to a new directory and is committed only once Spark writes its ``_SUCCESS``
marker, so an interrupted job leaves the table unchanged. Existing files are never rewritten.
"""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from mixwell.folders import Folder, OwnFolder
from mixwell.operators.ranking import get_latest_per_key
from mixwell.sources.tables import create_small_df

DELETED = "_deleted"

_VERSION_NAME = re.compile(r"(\d{10})-(full|changes)-[0-9a-f]+")


class _Version(NamedTuple):
    number: int
    is_full: bool
    path: str


class VersionedTable:
    """A single-writer, merge-on-read table. Upserts match on the non-null ``key`` columns.

    An upsert writes a delta of the changed rows. After ``compact_after`` deltas, the next upsert
    writes a full snapshot, which bounds what a reader has to merge. The ``partition_by`` columns
    must be part of the key, and filtering on them prunes partitions.

    A writer deletes a version that it wrote once ``retain`` newer full snapshots exist; None keeps
    all versions. Versions from earlier writers are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        compact_after: int = 16,
        retain: int | None = 8,
        partition_by: Sequence[str] = (),
    ) -> None:
        if retain is not None and retain < 1:
            raise ValueError("a table must retain at least one full copy")
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = list(key)
        self._compact_after = compact_after
        self._retain = retain
        self._partition_by = list(partition_by)
        self._written: list[_Version] = []

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self._versions()), default=-1)

    def read(self) -> DataFrame:
        """Read the latest committed version, which stays readable while it is retained."""
        return self._current(self._versions())

    def history(self) -> DataFrame:
        """Return the rows written by every retained version, with its number in ``version``."""
        all_rows = self._stored(self._versions(since_full=False))
        return all_rows.select(col("_version").alias("version"), *self._schema.names)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``. ``version`` must exceed ``latest_version``."""
        self._write(df, "full", self._next_number(self._versions(), version))

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Insert or update one row per key, or delete it where the ``DELETED`` column is true."""
        versions = self._versions()
        version_number = self._next_number(versions, version)
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, lit(False))
        if not versions:
            self._write(changes.filter(~col(DELETED)), "full", version_number)
        elif len(versions) > self._compact_after:
            self._write(
                self._apply(self._current(versions), changes), "full", version_number
            )
        else:
            self._write(changes, "changes", version_number)

    def _next_number(self, versions: list[_Version], requested: int | None) -> int:
        next_version = versions[-1].number + 1 if versions else 0
        if requested is not None and requested < next_version:
            raise ValueError(f"{self._path} is already past version {requested}")
        return next_version if requested is None else requested

    def _current(self, versions: list[_Version]) -> DataFrame:
        base = self._stored(versions[:1]).select(*self._schema.names)
        changes = self._stored(versions[1:]) if versions[1:] else None
        if len(versions) > 2:
            changes = get_latest_per_key(changes, self._key, "_version")
        return base if changes is None else self._apply(base, changes)

    def _apply(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = base.join(changes.select(*self._key), self._key, "left_anti")
        return (
            changes.filter(~col(DELETED))
            .select(*self._schema.names)
            .unionByName(unchanged)
        )

    def _stored(self, versions: Sequence[_Version]) -> DataFrame:
        schema = (
            f"{self._schema.toNullable().toDDL()}, _version bigint, {DELETED} boolean"
        )
        if not versions:
            return create_small_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema)
        paths = [version.path for version in versions]
        if self._partition_by:
            return reduce(DataFrame.unionByName, map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _write(self, df: DataFrame, kind: str, version_number: int) -> None:
        is_deleted = col(DELETED) if kind == "changes" else lit(False)
        version_col = lit(version_number).cast("bigint").alias("_version")
        with_metadata = df.select(
            *self._schema.names, version_col, is_deleted.alias(DELETED)
        )
        if self._partition_by:
            with_metadata = with_metadata.hint("rebalance", *self._partition_by)
        writer = with_metadata.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        path = f"{self._path}/{version_number:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        writer.partitionBy(*self._partition_by).parquet(path)
        self._written.append(_Version(version_number, kind == "full", path))
        self._remove_superseded()

    def _remove_superseded(self) -> None:
        snapshots = [version for version in self._written if version.is_full]
        if self._retain is not None and len(snapshots) >= self._retain:
            while self._written[0] != snapshots[-self._retain]:
                OwnFolder(self._spark, self._written.pop(0).path).remove()

    def _versions(self, since_full: bool = True) -> list[_Version]:
        """List committed versions in order, from the latest full snapshot if ``since_full``."""
        folder = Folder(self._spark, self._path)
        versions = []
        for name in sorted(folder.names(), reverse=True):
            if (match := _VERSION_NAME.fullmatch(name)) and folder.has(
                f"{name}/_SUCCESS"
            ):
                versions.append(
                    _Version(int(match[1]), match[2] == "full", f"{self._path}/{name}")
                )
                if since_full and versions[-1].is_full:
                    break
        return versions[::-1]
