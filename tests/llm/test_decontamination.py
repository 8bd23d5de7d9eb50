import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mixwell.llm import decontamination
from tests.helpers import collect_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)


def reference_tiles(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i, j in product(range(len(item)), range(len(text))):
            n = 0
            while (
                i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]
            ):
                n += 1
            longest_match = (i, j, n) if n > longest_match[2] else longest_match
        i, j, n = longest_match
        if n < min_match:
            return tiles
        item[i : i + n], text[j : j + n] = ["#item"] * n, ["#text"] * n
        tiles.append(longest_match)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def benchmark(spark, rows):
    return with_conflicting_columns(table(spark, rows, "item_id bigint, text string"))


@settings(max_examples=200, deadline=None)
@given(st.text("ab", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_greedy_string_tiling_matches_reference(item, text, min_match):
    actual = decontamination.greedy_string_tiling(list(item), list(text), min_match)
    assert actual == reference_tiles(item, text, min_match)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    boilerplate = "which of the following statements is true".split()
    items = [boilerplate + words(rng, rng.randint(1, 30)) for _ in range(12)]
    texts = [" ".join(boilerplate), "la " * 300]
    for item in items * 3:
        split_points = sorted(rng.sample(range(len(item)), rng.randint(0, 5)))
        fragments = [
            " ".join(item[start:end])
            for start, end in zip([0, *split_points], [*split_points, len(item)])
        ]
        sampled_fragments = rng.sample(fragments, rng.randint(1, len(fragments)))
        texts.append(
            f" {prose(rng, 3)} ".join([prose(rng, 9), *sampled_fragments])
            .upper()
            .replace(" ", "!! ")
        )
    edge_case_items = [
        (20, None),
        (21, "one"),
        (None, "a row without an id"),
        *[(22, "la " * 9)] * 2,
    ]
    edge_case_items += [(23, "the same row twice"), (23, "one id with one text")]
    return [*enumerate(texts), *EDGE_CASE_ROWS], [
        *enumerate(map(" ".join, items)),
        *edge_case_items,
    ]


def reference_leaks(rows, items) -> dict[tuple, float]:
    leaks = {}
    for row, item in product(set(rows), set(items)):
        n_covered = sum(
            n for *_, n in reference_tiles(terms(item[1]), terms(row[1]), 4)
        )
        if n_covered and n_covered / len(terms(item[1])) >= 0.5:
            leaks[row, item] = n_covered / len(terms(item[1]))
    return leaks


@pytest.mark.parametrize("filter_words", [1, 2**21])
def test_find_leaks_matches_all_pairs_reference(
    spark, corpus, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rows, items = corpus
    leaks_df = decontamination.find_leaks(
        documents(spark, rows), benchmark(spark, items)
    )
    expected = [
        (row[0], item[0], coverage)
        for (row, item), coverage in reference_leaks(rows, items).items()
    ]
    assert collect_sorted_tuples(leaks_df.drop("tiles")) == sort_rows(expected)


def test_drops_only_contaminated_rows(spark, corpus, without_broadcasts):
    rows, items = corpus
    contaminated_rows = {row for row, _ in reference_leaks(rows, items)}
    docs_df = documents(spark, rows)
    clean_df = decontamination.drop_contaminated(docs_df, benchmark(spark, items))
    assert collect_sorted_tuples(clean_df) == [
        row
        for row in collect_sorted_tuples(docs_df)
        if row[:2] not in contaminated_rows
    ]


def test_tile_offsets_locate_matches_in_long_text(spark):
    filler = prose(random.Random(2), 200_000, "fr")
    text = f"{filler} Five, six, seven, eight! {filler} one two three four"
    benchmark_df = benchmark(spark, [(7, "one two three four five six seven eight")])
    (leak,) = collect_records(
        decontamination.find_leaks(documents(spark, [(1, text)]), benchmark_df)
    )
    actual = [
        (text[tile["start"] : tile["end"]], tile["item_position"])
        for tile in leak["tiles"]
    ]
    assert actual == [("Five, six, seven, eight", 4), ("one two three four", 0)]


def test_empty_tables(spark):
    rows, empty_rows = [(1, "one two three four")], []
    assert (
        decontamination.find_leaks(
            documents(spark, empty_rows), benchmark(spark, rows)
        ).count()
        == 0
    )
    clean_df = decontamination.drop_contaminated(
        documents(spark, rows), benchmark(spark, empty_rows)
    )
    assert clean_df.count() == 1
