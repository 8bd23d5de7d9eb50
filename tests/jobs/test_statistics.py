import math
from datetime import timedelta

import numpy as np
from pyspark.sql.functions import col

from mixwell.plans import statistics
from mixwell.sources.models import load_saved_model
from mixwell.sources.tables import read_valid_points
from tests import brute_force
from tests.helpers import assert_rows, group_by_key, get_physical_plan, vectors


def _group_vectors_by_day(tables) -> dict:
    dated = (
        r | {"day": r["observed_at"] and r["observed_at"].date()}
        for r in tables.valid()[0]
    )
    return {day: vectors(rows) for day, rows in group_by_key(dated, "day").items()}


def test_vector_profile(spark, tables):
    expected = []
    for name, column in statistics.VECTOR_COLUMNS.items():
        raw_vectors = [row[column] for row in tables[name]]
        records = (
            {"dim": -1 if v is None else len(v), "entries": v or []}
            for v in raw_vectors
        )
        for dim, rows in group_by_key(records, "dim").items():
            group_vectors = [row["entries"] for row in rows]
            n_with_null = sum(None in v for v in group_vectors)
            n_non_finite = sum(
                any(e is not None and not math.isfinite(e) for e in v)
                for v in group_vectors
            )
            valid = [
                tuple(v) for v in group_vectors if v and brute_force.is_valid(v, dim)
            ]
            expected.append(
                (
                    name,
                    dim,
                    len(rows),
                    n_with_null,
                    n_non_finite,
                    len(valid),
                    len(set(valid)),
                )
            )
    assert_rows(statistics.vector_profile(spark, tables.folder), expected, key=2)


def test_component_weights_by_source_sums_only_weights(spark, tables):
    expected = [
        (source, j, len(rows), count, count / len(rows))
        for source, rows in group_by_key(tables.valid()[0], "source_id").items()
        for j, count in enumerate(
            tables.model().responsibilities(vectors(rows)).sum(axis=0)
        )
    ]
    result = statistics.component_weights_by_source(spark, tables.folder)
    assert get_physical_plan(result).count("partial_sum") == 3
    assert_rows(result, expected, key=2)


def test_component_means_by_day(spark, tables):
    old, expected = tables.model(), []
    for day, x in _group_vectors_by_day(tables).items():
        for j, (weight, mean, _) in enumerate(zip(*old.update(x))):
            expected.append(
                (day, j, weight * len(x), *mean, np.linalg.norm(mean - old.means[j]))
            )
    assert_rows(
        statistics.component_means_by_day(spark, tables.folder), expected, key=2
    )


def test_component_moments(spark, tables):
    _, x = tables.valid()
    expected = [
        (
            c,
            i,
            j,
            r.sum(),
            np.average(x[:, i], weights=r),
            np.average(x[:, i] * x[:, j], weights=r),
        )
        for c, r in enumerate(tables.model().responsibilities(x).T)
        for i, j in np.ndindex(3, 3)
    ]
    assert_rows(statistics.component_moments(spark, tables.folder), expected, key=3)


def test_component_covariances_wide(spark, tables):
    updated = tables.model("wide").update(tables.valid("wide_points", 32)[1])
    expected = [(c, i, j, cov) for c, i, j, _, _, cov in updated.cells()]
    assert_rows(
        statistics.component_covariances_wide(spark, tables.folder), expected, key=3
    )


def test_merge_daily_statistics(spark, tables):
    vectors_by_day = _group_vectors_by_day(tables)
    expected = []
    for day in vectors_by_day:
        x = np.vstack(
            [
                x
                for other, x in vectors_by_day.items()
                if day - timedelta(6) <= other <= day
            ]
        )
        expected += [
            (day, *cell[:3], len(x), *cell[3:])
            for cell in tables.model().update(x).cells()
        ]
    assert_rows(
        statistics.merge_daily_statistics(spark, tables.folder), expected, key=4
    )


def test_write_daily_statistics_overwrites_only_reloaded_day(spark, tables, tmp_path):
    points_df = read_valid_points(spark, tables.folder)
    model = load_saved_model(spark, tables.folder)
    counts = {day: len(x) for day, x in _group_vectors_by_day(tables).items()}
    statistics.write_daily_statistics(points_df, model, str(tmp_path))
    corrected_df = points_df.filter(
        col("observed_at").cast("date") == min(counts)
    ).limit(2)
    stored_df = statistics.write_daily_statistics(corrected_df, model, str(tmp_path))
    assert_rows(
        stored_df.select("day", "n_points").distinct(),
        (counts | {min(counts): 2}).items(),
        key=1,
    )
