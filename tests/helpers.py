"""Test helpers for reading tables without Spark and comparing results."""

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mixwell.sources.models import load_model
from mixwell.sources.tables import create_small_df
from mixwell.workspace import get_shared_folder
from tests import brute_force


@cache
def _read(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


class Tables:
    """Reader that loads the Parquet tables in a folder as lists of dicts."""

    def __init__(self, folder: str) -> None:
        self.folder = folder

    def __getitem__(self, name: str) -> list[dict]:
        return _read(f"{self.folder}/{name}.parquet")

    def valid(
        self, name: str = "points", dim: int = 3
    ) -> tuple[list[dict], np.ndarray]:
        """Deduplicate and sort by id, then return the rows with valid vectors and those vectors."""
        rows_by_id = {next(iter(row.values())): row for row in self[name]}
        rows = [
            rows_by_id[i]
            for i in sorted(rows_by_id)
            if brute_force.is_valid(rows_by_id[i]["features"], dim)
        ]
        return rows, vectors(rows)

    def model(self, name: str = "current") -> brute_force.Model:
        (row,) = (row for row in self["mixture_models"] if row["model_name"] == name)
        return brute_force.Model.of(row)


def vectors(rows: Iterable[dict]) -> np.ndarray:
    return np.array([row["features"] for row in rows], dtype=float)


def group_by_key(rows: Iterable[dict], key: str) -> dict[object, list[dict]]:
    """Group rows by the ``key`` column, skipping null keys."""
    groups: dict[object, list[dict]] = {}
    for row in rows:
        if row[key] is not None:
            groups.setdefault(row[key], []).append(row)
    return groups


def create_points_df(spark: SparkSession, features: Iterable) -> DataFrame:
    rows = [{"id": i, "features": vector} for i, vector in enumerate(features)]
    return create_small_df(spark, rows, "id bigint, features array<double>")


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_part_lines(folder: Path) -> list[str]:
    """Read all lines from a folder's part files in filename order."""
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def list_checkpoints(spark: SparkSession) -> set[Path]:
    """Return the paths of the RDD checkpoints currently in the shared folder."""
    return set(Path(get_shared_folder(spark).removeprefix("file:")).rglob("rdd-*"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_saved_model(
    spark: SparkSession, folder: Path, expected: brute_force.Model
) -> None:
    """Assert that the ``model`` table written by a job matches the expected model."""
    actual = brute_force.Model.of(load_model(spark, f"{folder}/model").as_row())
    assert all(map(np.allclose, actual, expected))


def assert_rows(
    df: DataFrame,
    expected: Iterable[Sequence],
    key: int,
    rel: float = 1e-8,
    abs: float = 1e-9,
) -> None:
    """Assert that all rows and columns match, using the first ``key`` columns as the row key."""
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_records(df)), key=lambda row: row[:key]
    )
    expected_rows = sorted(map(tuple, expected), key=lambda row: row[:key])
    assert [row[:key] for row in actual_rows] == [row[:key] for row in expected_rows]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for column, a, b in zip(df.columns, actual_row, expected_row, strict=True):
            if isinstance(a, float) and b is not None:
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs), (
                    column,
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (column, actual_row, expected_row)
