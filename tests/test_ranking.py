import pytest
from pyspark.sql.functions import col, desc

from mixwell.operators import ranking
from tests.helpers import assert_rows, get_physical_plan


@pytest.mark.parametrize("rank", [1, 600, 20_000, 20_001, 45_678, 60_000])
def test_nth_smallest_is_exact_with_many_ties(spark, monkeypatch, rank):
    monkeypatch.setattr(ranking, "MAX_MERGED_ROWS", 10)
    df = spark.range(60_000).selectExpr(
        "double(IF(id BETWEEN 20000 AND 39999, 20000, id)) AS v"
    )
    expected = 20_000 if 20_000 < rank <= 40_000 else rank - 1
    assert ranking.find_nth_smallest(df, "v", rank, 60_000) == expected


@pytest.mark.parametrize(
    ("n_rows", "expected"), [(0, None), (1, 0), (100, 0), (101, 1)]
)
def test_exact_percentile_rounds_rank_up(spark, n_rows, expected):
    assert ranking.compute_exact_percentile(spark.range(n_rows), "id", 1) == expected


@pytest.mark.parametrize("n", [3, 1200])
def test_returns_top_n_per_group(spark, n):
    df = spark.range(5002).withColumn("big", col("id") >= 2)
    top_df = ranking.get_top_n_per_group(df, ["big"], [desc("id")], n).select(
        "big", "rank", "id"
    )
    expected = [
        (False, 1, 1),
        (False, 2, 0),
        *((True, r, 5002 - r) for r in range(1, n + 1)),
    ]
    assert_rows(top_df, expected, key=2)


def test_latest_per_key_applies_partial_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") < 50)
    plan = get_physical_plan(ranking.get_latest_per_key(df, ["key"], "id"))
    assert "Partial" in plan.split("Exchange")[1]
