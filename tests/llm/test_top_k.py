import numpy as np
import pytest

from mixwell.llm import top_k
from tests.llm.corpus import (
    sort_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def vectors(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def reference_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    result = []
    for query_id, query in queries.items():
        eligible_candidates = (
            (i, vector) for i, vector in candidates.items() if i != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in eligible_candidates
        )
        result += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(result)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(top_k, "TILE_QUERY_VALUES", 64 * 10)
    monkeypatch.setattr(top_k, "TILE_CANDIDATE_VALUES", 64 * 100)


def test_handles_ties_duplicate_vectors_and_edge_case_rows(spark, small_tiles):
    rng = np.random.default_rng(1)
    skewed_vectors = rng.integers(-3, 4, (400, 5)).tolist() + [[3, 3, 3, 3, 3]] * 200
    candidates = dict(enumerate([[0] * 5, [], [2], [1] * 9, *skewed_vectors], -4))
    queries = {i: vector for i, vector in candidates.items() if i < 0 or i % 5 == 0}
    edge_case_rows = [
        (None, [9] * 5),
        (901, None),
        (902, [1, None]),
        (903, [2**40]),
        (-2, [2]),
        (-2, [3]),
    ]
    input_dfs = (
        vectors(spark, [*side.items(), *edge_case_rows])
        for side in (queries, candidates)
    )
    assert collect_sorted_tuples(top_k.top_k_join(*input_dfs)) == reference_top_k(
        queries, candidates, 5
    )


def test_prunes_clusters_far_from_queries(spark, small_tiles, monkeypatch):
    rng = np.random.default_rng(2)
    centroids = 1000 * np.eye(4, 6, dtype=int)
    candidates = dict(
        enumerate((centroids.repeat(150, 0) + rng.integers(9, size=(600, 6))).tolist())
    )
    queries = {i: vector for i, vector in candidates.items() if i % 5 == 0}
    plans, original_plan_tiles = [], top_k._plan_tiles
    monkeypatch.setattr(
        top_k,
        "_plan_tiles",
        lambda *args: plans.extend(original_plan_tiles(*args)) or plans,
    )
    result_df = top_k.top_k_join(
        vectors(spark, queries.items()), vectors(spark, candidates.items()), 3
    )
    assert collect_sorted_tuples(result_df) == reference_top_k(queries, candidates, 3)
    routes = plans[1]
    assert (
        len(routes) < len(routes["cell"].unique()) * len(routes["group"].unique()) / 2
    )


def test_scores_beyond_double_precision_and_fewer_than_k_candidates(spark):
    large_value = 2**30
    vectors_by_id = {
        0: [large_value, large_value, 1],
        1: [large_value, large_value, 1],
        2: [large_value, large_value, 2],
        3: [large_value, large_value, 0],
    }
    vectors_df = vectors(spark, vectors_by_id.items())
    assert collect_sorted_tuples(
        top_k.top_k_join(vectors_df, vectors_df)
    ) == reference_top_k(vectors_by_id, vectors_by_id, 5)


def test_quantize(spark):
    rows = [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],), (None,)]
    quantized_df = table(spark, rows, "x array<float>").select(top_k.quantize("x"))
    assert collect_sorted_tuples(quantized_df) == sort_rows(
        [([128, -1, None, None, None, None],), (None,)]
    )


def test_empty_tables(spark):
    single_row_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    for input_dfs in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        result_df = top_k.top_k_join(*input_dfs)
        assert (result_df.columns, result_df.count()) == (
            ["query_id", "rank", "vec_id", "score"],
            0,
        )
