"""Covariances must stay accurate when the data is shifted far from the saved model."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mixwell import Mixture
from mixwell.operators.quality import with_silhouette
from mixwell.plans import feeds, fitting, monitoring, statistics
from tests.brute_force import is_valid, mean_and_cov, truncated_eigh
from tests.helpers import (
    Tables,
    assert_rows,
    group_by_key,
    create_points_df,
    collect_records,
)
from tests.jobs.test_feeds import run_in_three_batches

LARGE_OFFSET = 2.5e7
DIMS = {"points": 3, "point_feed": 3, "wide_points": 32}


def _transform_tables(tables, folder, transform) -> Tables:
    shutil.copy(f"{tables.folder}/mixture_models.parquet", folder)
    for name, dim in DIMS.items():
        valid_rows = (row for row in tables[name] if is_valid(row["features"], dim))
        rows = [row | {"features": transform(row["features"])} for row in valid_rows]
        schema = pq.read_schema(f"{tables.folder}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return Tables(str(folder))


@pytest.fixture(scope="module")
def moved(tables, tmp_path_factory) -> Tables:
    return _transform_tables(
        tables,
        tmp_path_factory.mktemp("moved"),
        lambda x: [x[0] + LARGE_OFFSET, *x[1:]],
    )


def test_em_step(spark, moved):
    result = fitting.em_step(spark, moved.folder)
    expected = moved.model().update(moved.valid()[1]).cells()
    assert_rows(result.select(result.columns[:6]), expected, key=3)


def test_component_covariances_wide(spark, moved):
    updated = moved.model("wide").update(moved.valid("wide_points", 32)[1])
    expected = [
        (c, i, j, cov if weight else None)
        for c, i, j, weight, _, cov in updated.cells()
    ]
    assert_rows(
        statistics.component_covariances_wide(spark, moved.folder), expected, key=3
    )


def test_merge_daily_statistics(spark, moved):
    rows, x = moved.valid()
    days = np.array([row["observed_at"] for row in rows], "datetime64[D]")
    expected = []
    for day in np.unique(days[~np.isnat(days)]):
        cells = moved.model().update(x[(days <= day) & (days > day - 7)]).cells()
        expected += [
            (day.item(), c, i, j, cov if w else None) for c, i, j, w, _, cov in cells
        ]
    result = statistics.merge_daily_statistics(spark, moved.folder)
    assert_rows(result.select("day", "component", "i", "j", "cov_ij"), expected, key=4)


def test_stream_em_statistics(spark, moved, tmp_path):
    result = run_in_three_batches(
        spark, moved, feeds.stream_em_statistics, tmp_path, crash=False
    )
    expected = moved.model().update(moved.valid("point_feed")[1]).cells()
    assert_rows(result.drop("n_events"), expected, key=3)


def test_cluster_principal_axes(spark, moved):
    _, x = moved.valid("wide_points", 32)
    rows = collect_records(monitoring.cluster_principal_axes(spark, moved.folder))
    variances = sorted({row["variance"] for row in rows})
    assert variances == pytest.approx(
        truncated_eigh(mean_and_cov(x)[1])[0][-3:], rel=1e-9
    )


def test_silhouettes(spark):
    labels = np.repeat([0, 1], 20)
    x = (
        np.random.default_rng(1).normal(size=(40, 2))
        + [LARGE_OFFSET, 0]
        + np.outer(labels, [0, 12])
    )
    sq_distances = ((x[:, None] - x) ** 2).sum(axis=2)
    same_cluster = labels[:, None] == labels
    intra_dist = (sq_distances * same_cluster).sum(axis=1) / 19
    inter_dist = (sq_distances * ~same_cluster).sum(axis=1) / 20
    result = with_silhouette(
        create_points_df(spark, x), Mixture.around([[0, 0], [0, 12]])
    )
    assert_rows(
        result.select("id", "silhouette"), enumerate(1 - intra_dist / inter_dist), key=1
    )


def test_identical_vectors_have_exactly_zero_covariance(spark, tables, tmp_path):
    constant_tables = _transform_tables(
        tables, tmp_path, lambda x: [LARGE_OFFSET + 0.1] + [0.7] * (len(x) - 1)
    )
    results = [
        fitting.em_step(spark, constant_tables.folder),
        statistics.merge_daily_statistics(spark, constant_tables.folder),
        run_in_three_batches(
            spark,
            constant_tables,
            feeds.stream_em_statistics,
            tmp_path / "feed",
            crash=False,
        ),
    ]
    for result in results:
        assert group_by_key(
            collect_records(result.filter("weight > 0")), "cov_ij"
        ).keys() == {0}
    wide_df = statistics.component_covariances_wide(spark, constant_tables.folder)
    assert group_by_key(collect_records(wide_df), "cov_ij").keys() == {0}
