from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, expr, spark_partition_id

from mixwell.operators import joins
from mixwell.operators.joins import LookupTable, as_of_join
from mixwell.sources.tables import create_small_df
from tests.helpers import assert_rows, get_physical_plan


def _names(spark):
    return spark.range(900).selectExpr("id AS key", "concat('name ', id) AS name")


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    df = spark.range(10).withColumn("key", col("id"))
    lookup = LookupTable(_names(spark), ["key"])
    assert "_salt" not in get_physical_plan(lookup.attach_to(df, "id"))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", lookup.size - 1)
    assert "_salt" in get_physical_plan(lookup.attach_to(df, "id"))


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_distributes_hot_and_null_keys_without_dropping_rows(spark):
    key_expr = (
        "CASE WHEN id < 300000 THEN 7 WHEN id >= 600000 THEN id % 1000 END AS key"
    )
    joined_df = LookupTable(_names(spark), ["key"]).attach_to(
        spark.range(900_000).selectExpr("id", key_expr), "id", "left"
    )
    counts_df = joined_df.withColumn("task", spark_partition_id()).selectExpr(
        "count(*)",
        "count_if(name <=> IF(key < 900, concat('name ', key), NULL))",
        "count(DISTINCT IF(key = 7, task, NULL))",
        "count(DISTINCT IF(key IS NULL, task, NULL))",
    )
    n_rows, n_correct, n_hot_key_partitions, n_null_key_partitions = counts_df.first()
    assert n_rows == n_correct == 900_000
    assert min(n_hot_key_partitions, n_null_key_partitions) > 3


@pytest.mark.usefixtures("without_broadcasts")
def test_as_of_join_matches_brute_force_search(spark):
    rng = np.random.default_rng(2)

    def sample_timestamp(low: int, high: int) -> datetime:
        return datetime(2025, 3, 9) + timedelta(minutes=int(rng.integers(low, high)))

    time_ranges = (
        [(1, 0, 200)] * 300
        + [(1, 900, 1000)] * 50
        + [(2, 400, 403)] * 5
        + [(3, 500, 501)] * 60
    )
    time_ranges += [(1, -(10**8), -(10**8) + 9), (1, 10**9, 10**9 + 9)]
    versions = [
        {"key": key, "version": -i, "valid_from": sample_timestamp(low, high)}
        for i, (key, low, high) in enumerate(time_ranges)
    ]
    keys = [1, 1, 2, 3, 4, None]
    rows = [
        {
            "id": i,
            "key": keys[i % 6],
            "at": sample_timestamp(-50, 1100) if i > 11 else None,
        }
        for i in range(2000)
    ]
    joined_df = as_of_join(
        create_small_df(spark, rows, "id bigint, key bigint, at timestamp_ntz"),
        create_small_df(
            spark, versions, "key bigint, version bigint, valid_from timestamp_ntz"
        ),
        key="key",
        at="at",
        row_id="id",
        version_id="version",
    )
    expected = []
    for row in rows:
        key_versions = [
            (v["valid_from"], v["version"]) for v in versions if v["key"] == row["key"]
        ]
        candidates = [
            pair for pair in key_versions if row["at"] and pair[0] <= row["at"]
        ]
        expected.append((row["id"], max(candidates)[1] if candidates else None))
    assert_rows(joined_df.select("id", "version"), expected, key=1)


@pytest.mark.usefixtures("without_broadcasts")
def test_as_of_join_avoids_row_explosion_on_backfilled_history(spark, monkeypatch):
    n_rows = 100_000
    n_versions = 20_000
    n_backfilled = 16_000
    timestamp_template = "TIMESTAMP_NTZ '2025-01-01' + ({}) * INTERVAL 1 SECOND"
    valid_from_expr = timestamp_template.format(
        f"IF(id < {n_backfilled}, id - 900000000, 10 * (id - {n_backfilled}))"
    )
    versions_df = spark.range(n_versions).selectExpr(
        "1 AS key", "id version", f"{valid_from_expr} valid_from"
    )
    df = spark.range(n_rows).selectExpr(
        "id", "1 AS key", "IF(id % 3 = 0, 77, id % 40000) second"
    )
    df = df.withColumn("at", expr(timestamp_template.format("second")))
    timelines, original_pin = [], joins.pin
    monkeypatch.setattr(
        joins,
        "pin",
        lambda timeline_df: timelines.append(original_pin(timeline_df))
        or timelines[-1],
    )

    joined_df = as_of_join(
        df, versions_df, key="key", at="at", row_id="id", version_id="version"
    )

    correct_count = count_if(expr(f"version = {n_backfilled} + second DIV 10"))
    assert tuple(joined_df.agg(count("*"), correct_count).first()) == (n_rows, n_rows)
    range_sizes = [size for _, size in timelines[0].groupBy("_range").count().collect()]
    assert sum(range_sizes) == n_rows + n_versions
    assert max(range_sizes) < sum(range_sizes) / 4
    plan = get_physical_plan(joined_df)
    assert all("key#" not in line for line in plan.splitlines() if "Join" in line)
