"""Every streaming job must give the same result regardless of batching, ordering or replay."""

import shutil
from collections.abc import Callable
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from mixwell.plans import feeds
from tests import brute_force
from tests.brute_force import Model
from tests.helpers import assert_rows, group_by_key, collect_records, vectors


def run_in_three_batches(
    spark, tables, job: Callable, folder: Path, crash: bool
) -> DataFrame:
    """Split the shuffled feed into three files and run the job after writing each one.

    With ``crash``, simulate the second run failing after writing its output but before committing.
    """
    feed = pq.read_table(f"{tables.folder}/point_feed.parquet")
    (folder / "point_feed.parquet").mkdir(parents=True)
    shutil.copy(f"{tables.folder}/mixture_models.parquet", folder)
    for batch_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(3).permutation(len(feed)), 3)
    ):
        pq.write_table(
            feed.take(row_indices),
            folder / "point_feed.parquet" / f"{batch_id}.parquet",
        )
        result = job(spark, str(folder), f"{folder}/out")
        if crash and batch_id == 1:
            for commit_file in ("1", ".1.crc"):
                (folder / "out/checkpoint/commits" / commit_file).unlink()
    return result


@pytest.fixture(params=["at_once", "in_pieces_with_a_crash"])
def deliver(request, spark, tables, tmp_path) -> Callable[[Callable], DataFrame]:
    if request.param == "at_once":
        return lambda job: job(spark, tables.folder, f"{tmp_path}/out")
    return lambda job: run_in_three_batches(spark, tables, job, tmp_path, crash=True)


def _score_events(tables) -> list[dict]:
    (rows, x), model = tables.valid("point_feed"), tables.model()
    scored = zip(rows, model.clusters(x), model.log_density(x))
    return [
        row | {"cluster": cluster, "score": score} for row, cluster, score in scored
    ]


def test_stream_label_points(spark, tables, deliver, tmp_path):
    columns = ("event_id", "source_id", "observed_at", "cluster", "score")
    expected = [[row[column] for column in columns] for row in _score_events(tables)]
    assert_rows(deliver(feeds.stream_label_points), expected, key=1)
    labelled_df = spark.read.parquet(f"{tmp_path}/out/labelled")
    assert labelled_df.count() == len({row["event_id"] for row in tables["point_feed"]})


def test_stream_cluster_windows(tables, deliver):
    start_of_hour = {"minute": 0, "second": 0, "microsecond": 0}
    windowed_events = [
        row | {"cell": (row["observed_at"].replace(**start_of_hour), row["cluster"])}
        for row in _score_events(tables)
        if row["observed_at"]
    ]
    expected = []
    for group_key, rows in group_by_key(windowed_events, "cell").items():
        n_late = sum(
            row["sent_at"] - row["observed_at"] > timedelta(hours=1) for row in rows
        )
        expected.append(
            (*group_key, len(rows), n_late, np.mean([row["score"] for row in rows]))
        )
    assert_rows(deliver(feeds.stream_cluster_windows), expected, key=2)


def test_stream_em_statistics(tables, deliver):
    _, x = tables.valid("point_feed")
    expected = [(*cell, len(x)) for cell in tables.model().update(x).cells()]
    assert_rows(deliver(feeds.stream_em_statistics), expected, key=3)


def test_stream_source_gaussians(tables, deliver):
    actual_by_source = group_by_key(
        collect_records(deliver(feeds.stream_source_gaussians)), "source_id"
    )
    events_by_source = group_by_key(tables.valid("point_feed")[0], "source_id")
    assert actual_by_source.keys() == events_by_source.keys()
    for source, rows in events_by_source.items():
        mean, cov = brute_force.mean_and_cov(vectors(rows))
        last_observed_at = max(
            (row["observed_at"] for row in rows if row["observed_at"]), default=None
        )
        assert sorted(
            (cell["i"], cell["j"]) for cell in actual_by_source[source]
        ) == list(np.ndindex(3, 3))
        for cell in actual_by_source[source]:
            assert (cell["n_events"], cell["last_observed_at"]) == (
                len(rows),
                last_observed_at,
            )
            assert cell["mean_i"] == pytest.approx(mean[cell["i"]], abs=1e-10)
            assert (
                abs(cell["cov_ij"] - cov[cell["i"], cell["j"]])
                <= 1e-20 + 1e-7 * cov.max()
            )


def test_stream_anomaly_bursts(tables, deliver):
    anomalies = [
        row
        for row in _score_events(tables)
        if row["score"] < -12 and row["observed_at"]
    ]
    expected = []
    for source, rows in group_by_key(anomalies, "source_id").items():
        times, scores = zip(*sorted((row["observed_at"], row["score"]) for row in rows))
        session_boundaries = [
            i
            for i in range(1, len(rows))
            if times[i] - times[i - 1] > timedelta(minutes=10)
        ]
        for start, end in pairwise([0, *session_boundaries, len(rows)]):
            if end - start >= 3:
                expected.append(
                    (
                        source,
                        times[start],
                        times[end - 1],
                        end - start,
                        min(scores[start:end]),
                    )
                )
    assert_rows(deliver(feeds.stream_anomaly_bursts), expected, key=2)


def test_stream_online_em_approximates_five_batch_em_iterations(tables, deliver):
    _, x = tables.valid("point_feed")
    rows = sorted(
        tuple(row.values()) for row in collect_records(deliver(feeds.stream_online_em))
    )
    *_, weights, means, covs, n_events = np.array(rows).T.reshape(-1, 3, 3, 3)
    online_model = Model(weights[:, 0, 0], means[:, :, 0], covs)
    assert (n_events == len(x)).all()
    assert (
        online_model.weights.min() > 0
        and online_model.weights.sum() == pytest.approx(1)
    )
    assert np.array_equal(covs, covs.mT) and np.linalg.eigvalsh(covs).min() > 0
    baseline_model = brute_force.run_em(
        x, tables.model("start"), order=99, limit=5
    ).final
    assert (
        online_model.log_density(x).mean() > baseline_model.log_density(x).mean() - 0.3
    )


def test_stream_online_em_is_idempotent_on_batch_replay(spark, tables, tmp_path):
    baseline_df = run_in_three_batches(
        spark, tables, feeds.stream_online_em, tmp_path / "calm", crash=False
    )
    recovered_df = run_in_three_batches(
        spark, tables, feeds.stream_online_em, tmp_path / "crashed", crash=True
    )
    assert_rows(recovered_df, baseline_df.collect(), key=3)
    assert len(list((tmp_path / "crashed/out/model").iterdir())) == 3
