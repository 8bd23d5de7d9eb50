from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from mixwell import Mixture
from mixwell.sources.tables import SCHEMAS, create_small_df
from mixwell.streaming import online_em
from mixwell.streaming.bursts import BurstAlerts
from mixwell.streaming.runner import read_event_stream
from tests import brute_force
from tests.brute_force import Model
from tests.helpers import assert_rows, get_physical_plan


def _append_to_feed(spark, folder: Path, events: list[dict]):
    create_small_df(spark, events, SCHEMAS["point_feed"]).write.mode("append").parquet(
        f"{folder}/feed"
    )
    return read_event_stream(spark, f"{folder}/feed")


@pytest.mark.parametrize(
    "batches", [[300], [3, 60_000]], ids=["small", "large after tiny"]
)
def test_online_em_processes_each_event_once_for_any_batch_size(
    spark, tmp_path, monkeypatch, batches
):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0, 0], [5, 1, 0], [1, 6, 3]])
    x = centres[rng.integers(3, size=sum(batches))] + rng.normal(
        size=(sum(batches), 3)
    ) * [2, 1, 1]
    recorded_sums = []
    original_sum = online_em.Blocks.sum
    monkeypatch.setattr(
        online_em.Blocks,
        "sum",
        lambda *args: recorded_sums.append(original_sum(*args)) or recorded_sums[-1],
    )
    job = online_em.OnlineMixture(
        spark, f"{tmp_path}/job", Mixture.around(centres + 1.0)
    )
    for event_ids in np.split(np.arange(len(x)), np.cumsum(batches)[:-1]):
        events = [{"event_id": i, "features": x[i]} for i in event_ids]
        model_row = job.catch_up(
            _append_to_feed(spark, tmp_path, events), state_partitions=3
        ).first()
    assert sum(sums[0] for sums in recorded_sums) == model_row["n_events"] == len(x)
    assert len(recorded_sums) == 4 * len(batches)
    reference = brute_force.run_em(x, Model.at(centres + 1.0), order=99, limit=5).final
    assert (
        Model.of(model_row).log_density(x).mean()
        > reference.log_density(x).mean() - 0.3
    )
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 3


def test_late_event_merges_bursts_across_midnight_with_partition_pruning(
    spark, tmp_path
):
    midnight = datetime(2025, 3, 9)
    gap = timedelta(minutes=10)

    def at_minute(minutes: int) -> datetime:
        return midnight + timedelta(minutes=minutes)

    def make_events(*minutes: int) -> list[dict]:
        anomaly = {"source_id": 1, "features": [9]}
        return [
            anomaly | {"event_id": minute, "observed_at": at_minute(minute)}
            for minute in minutes
        ]

    job = BurstAlerts(
        spark, f"{tmp_path}/job", Mixture.gaussian(), below=-9, gap=gap, min_events=2
    )
    job.catch_up(
        _append_to_feed(
            spark, tmp_path, make_events(-9001, -9000, -300, -15, -8, 9, 12)
        )
    )
    late_rows = [{"source_id": 1, "started_at": at_minute(1), "ended_at": at_minute(1)}]
    schema = "source_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz"
    adjacent_sessions_df = job.chains_near(create_small_df(spark, late_rows, schema))
    assert_rows(
        adjacent_sessions_df.select("started_at"),
        [(at_minute(-15),), (at_minute(9),)],
        key=1,
    )
    assert "PartitionFilters: [day#" in get_physical_plan(adjacent_sessions_df)
    job.catch_up(_append_to_feed(spark, tmp_path, make_events(1)))
    alerts_df = job.catch_up(_append_to_feed(spark, tmp_path, make_events(22)))
    expected = [
        (at_minute(-9001), at_minute(-9000), 2),
        (at_minute(-15), at_minute(22), 6),
    ]
    assert_rows(alerts_df.select("started_at", "ended_at", "n_events"), expected, key=1)
