import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from mixwell.llm import toxicity
from mixwell.llm.segments import SegmentNullModel, find_maximal_segments
from tests.helpers import collect_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    table,
    with_conflicting_columns,
    words,
)

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grobnik", "snarfle", "vexmog", "drabbit", "zilchpox"]


def rude_text(rng: random.Random, length: int) -> str:
    tokens = words(rng, length)
    for _ in range(2 + length // 60):
        tokens.insert(rng.randint(0, length), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def labels(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, toxic int"))


def reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    spans = [
        (start, end)
        for end in range(len(scores) + 1)
        for start in range(end)
        if sum(scores[start:end]) > 0
    ]
    if not spans:
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1]]), span[0] - span[1])
    )
    best_segment = (offset + start, offset + end - 1, sum(scores[start:end]))
    return [
        *reference_segments(scores[:start], offset),
        best_segment,
        *reference_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_reference(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        positions, [scores[i] for i in positions], -2
    ) == reference_segments(scores)


def test_p_values_are_calibrated_under_null_model():
    rng = np.random.default_rng(1)
    null_model = SegmentNullModel(rate=0.01, floor=1.5, mean_excess=2.0)
    for length in (30, 3000):
        samples = (
            1.5 + rng.exponential(2.0, rng.poisson(0.01 * length)) for _ in range(4000)
        )
        is_significant = [
            null_model.surprise(scores, length) > -math.log(0.02) for scores in samples
        ]
        assert 0.01 < np.mean(is_significant) < 0.04


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(2)
    rows = [
        (i, (prose if i % 8 else rude_text)(rng, rng.randint(5, 400)))
        for i in range(600)
    ]
    label_rows = [(i, int(i % 8 == 0)) for i in range(600)]
    duplicated_text = f"{rude_text(rng, 200)} bystander"
    rows += [(i, f"{duplicated_text} {prose(rng, 1)}") for i in range(600, 900)]
    label_rows += [(i, 1) for i in range(600, 900)]
    label_rows += [(8, 0), (1, None), (None, 1), (9001, 0), (9002, 1)]
    return toxicity.fit_toxicity_model(
        documents(spark, rows + EDGE_CASE_ROWS), labels(spark, label_rows)
    )


def test_held_out_accuracy(spark, model):
    rng = random.Random(3)
    rows = [
        (i, (prose if i % 2 else rude_text)(rng, rng.randint(3, 900)))
        for i in range(300)
    ]
    predictions = collect_records(
        toxicity.score_toxicity(documents(spark, rows), model)
    )
    assert (
        np.mean(
            [(row["score"] >= 0.5) == (row["doc_id"] % 2 == 0) for row in predictions]
        )
        > 0.98
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    clean_text = prose(random.Random(4), 100_000)
    passage = "Grobnik and vexmog, you drabbit snarfle"
    text = f"{clean_text} {passage} {clean_text} {passage}"
    scored_df = toxicity.score_toxicity(
        documents(spark, [(1, clean_text), (2, text)]), model
    )
    clean_row, toxic_row = sorted(scored_df.collect())
    assert clean_row.score < 0.5 < toxic_row.score
    assert [passage in text[span.start : span.end] for span in toxic_row.passages] == [
        True,
        True,
    ]


def test_edge_case_rows_and_benign_words_from_duplicates_get_baseline_score(
    spark, model
):
    rows = [*EDGE_CASE_ROWS, (1, "bystander bystander bystander")]
    predictions = collect_records(
        toxicity.score_toxicity(documents(spark, rows), model)
    )
    assert len(predictions) == len(rows)
    ((score, n_passages),) = {
        (row["score"], len(row["passages"])) for row in predictions
    }
    assert 0 <= score < 0.1 and not n_passages


@pytest.mark.parametrize("rows", [[], [(1, "grobnik")]])
def test_predicts_non_toxic_when_trained_on_empty_or_single_class_data(spark, rows):
    model = toxicity.fit_toxicity_model(documents(spark, rows), labels(spark, [(1, 1)]))
    predictions = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert [row.score < 0.5 for row in predictions] == [True] * len(rows)
