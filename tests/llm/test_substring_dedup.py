import random

import numpy as np
import pytest

from mixwell.llm import substring_dedup
from tests.helpers import get_physical_plan, collect_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_on_whitespace,
    documents,
    sort_rows,
    words,
)


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def enumerate_windows(tokens):
        return enumerate(zip(*(tokens[i:] for i in range(window))))

    min_id_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, ngram in enumerate_windows(split_on_whitespace(text)):
            min_id_by_ngram.setdefault(ngram, doc_id)
    result = []
    for doc_id, text in rows:
        tokens = split_on_whitespace(text)
        candidate_windows = [] if doc_id is None else enumerate_windows(tokens)
        duplicate_starts = [
            i for i, ngram in candidate_windows if min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        remaining_tokens = [
            token for i, token in enumerate(tokens) if i not in removed_positions
        ]
        result.append((doc_id, len(tokens), len(removed_positions), remaining_tokens))
    return sort_rows(result)


def run_substring_dedup(spark, rows: list[tuple], window: int) -> list[tuple]:
    records = collect_records(
        substring_dedup.remove_repeated_passages(documents(spark, rows), window)
    )
    return sort_rows(
        (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            split_on_whitespace(row["text"]),
        )
        for row in records
    )


def test_dedup_of_concatenated_passages_matches_reference(spark):
    rng = random.Random(1)
    token_lists = [
        words(rng, 80_000),
        ["la"] * 700,
        ["la"] * 49,
        ["do", "re"] * 300,
        words(rng, 400),
    ]
    for _ in range(80):
        concatenated = []
        for source in rng.choices(token_lists, k=rng.randint(1, 4)):
            start = rng.randrange(len(source))
            concatenated += source[start : start + rng.choice([49, 50, 51, 90, 400])]
            concatenated += words(rng, rng.randint(0, 2))
        token_lists += [concatenated] * rng.randint(1, 2)
    rng.shuffle(token_lists)
    texts = [rng.choice([" ", "\n", " \t"]).join(tokens) for tokens in token_lists]
    rows = [
        *enumerate(texts, -5),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        (3, texts[8]),
        (3, texts[20]),
    ]
    assert run_substring_dedup(spark, rows, 50) == reference_substring_dedup(rows, 50)


@pytest.mark.parametrize("window", [1, 9])
def test_dedup_with_two_word_vocabulary_matches_reference(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "BLOCK_WINDOWS", 5)
    rng = random.Random(2)
    rows = [
        (i // 2, " ".join(rng.choices("aA", k=rng.randint(0, 40)))) for i in range(60)
    ]
    assert run_substring_dedup(
        spark, rows + EDGE_CASE_ROWS, window
    ) == reference_substring_dedup(rows + EDGE_CASE_ROWS, window)


def test_finds_match_across_factor_boundary():
    reference = np.array([1, 2, 3, 4, 5, 0, 4, 5, 6, 7, 0], np.uint64)
    text = np.array([9, 1, 2, 3, 4, 5, 6, 7, 9, 1, 2, 3], np.uint64)
    assert substring_dedup.find_long_factors(text, reference, 4) == [(1, 8)]


def test_preserves_whitespace_and_scans_input_once(spark, tmp_path):
    documents(spark, [(1, "a b c"), (2, " x\n\na b\tc y  z\n")]).write.parquet(
        f"{tmp_path}/in"
    )
    result_df = substring_dedup.remove_repeated_passages(
        spark.read.parquet(f"{tmp_path}/in"), 3
    )
    last_row = max(result_df.collect())
    assert (last_row.text, last_row.spans) == (" x\n\ny  z\n", [(1, 4)])
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_empty_table(spark):
    assert run_substring_dedup(spark, [], 50) == []
