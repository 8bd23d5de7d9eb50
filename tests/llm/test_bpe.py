import os
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mixwell.llm import bpe, queries
from mixwell.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    table,
    collect_sorted_tuples,
)

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

EDGE_CASE_TEXTS = [
    "It's THEY'LL ''s '''t 1234 a</w> <|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endof",
    "e\u0301 \u1100\u1161 \u212b ΑΣ ΣΑΣ ǅ ﬁ ² ٣",
    "\u2028 \u200b \x85 \ufeff \U0001fae8 \U0001e030",
    "a" * 3001,
    "ab" * 700 + "!" * 999,
    "漢字かな" * 400,
    "  leading,\t\ttabs\r\n\r\n and trailing  ",
]


@cache
def load(name: str) -> tuple[Vocabulary, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Vocabulary(path), Tokenizer.from_file(path)


def encode_with_tree(vocabulary: Vocabulary, text: str, leaf_bytes: int) -> list[int]:
    leaves = pa.array(bpe.split_into_leaves(vocabulary.mark(text), leaf_bytes))
    codes = bpe.merge_encoded_leaves(
        vocabulary, bpe.encode_marked(vocabulary, leaves), [len(leaves)]
    )
    return [code // 2 for code in codes[0].as_py()]


@pytest.mark.parametrize(
    ("name", "leaf_bytes"), [(FILES[0], 32_768), (FILES[0], 40), (FILES[1], 99)]
)
def test_encode_and_decode_match_reference_tokenizer(spark, name, leaf_bytes):
    vocabulary, tokenizer = load(name)
    rng = random.Random(1)
    long_texts = [
        prose(rng, 15_000, "fr"),
        prose(rng, 9_000).replace(" ", ""),
        " " * 40_000,
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + long_texts),
        *EDGE_CASE_ROWS,
        *[(None, long_texts[0])] * 2,
    ]
    encoded_df = bpe.encode_documents(documents(spark, rows), vocabulary, leaf_bytes)
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)))
    assert collect_sorted_tuples(
        encoded_df.select("*", bpe.decode("token_ids", vocabulary))
    ) == sort_rows(expected)


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=120, deadline=None)
@given(
    text=st.text(max_size=60) | st.text("aabe st'l!1\n\xa0éİ", max_size=200),
    leaf_bytes=st.integers(4, 30),
)
def test_token_ids_are_independent_of_leaf_size(name, text, leaf_bytes):
    vocabulary, tokenizer = load(name)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_with_tree(vocabulary, text, leaf_bytes) == expected


@pytest.mark.parametrize("name", FILES)
def test_latin_fast_path_matches_reference_for_every_character(name):
    vocabulary, tokenizer = load(name)
    characters = map(chr, [*range(0x180), *range(0x2010, 0x2028), 0x20AC])
    text = " ".join(f"a{c}b {c}{c} 1{c}! '{c}" for c in characters)
    assert (
        encode_with_tree(vocabulary, text, 10**6)
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=200, deadline=None)
@given(
    texts=st.lists(
        st.text(max_size=20) | st.text("''stremlvdS 1²!é😀\u3000", max_size=30)
    )
)
def test_batched_texts_are_encoded_independently(name, texts):
    vocabulary, tokenizer = load(name)
    batch_codes = bpe.encode_marked(vocabulary, vocabulary.mark_all(texts)).to_pylist()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [[code // 2 for code in codes] for codes in batch_codes] == expected


def test_word_splitting_avoids_per_piece_regex_matching(monkeypatch):
    vocabulary, tokenizer = load(FILES[0])
    monkeypatch.setattr(vocabulary, "_pieces", None)
    monkeypatch.setattr(vocabulary, "_pre_tokenizer", None)
    for text in EDGE_CASE_TEXTS:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode_with_tree(vocabulary, text, 10**6) == expected


def test_piece_cache_is_bounded_and_merges_frequent_piece_once(monkeypatch):
    vocabulary, tokenizer = load(FILES[0])
    rng = random.Random(2)
    piece_cache = bpe.PieceCache(400)
    merged_pieces = []
    original_merge = vocabulary.merge
    monkeypatch.setattr(
        vocabulary,
        "merge",
        lambda pieces: merged_pieces.extend(pieces.tolist()) or original_merge(pieces),
    )
    for _ in range(20):
        text = "frequently " * 9 + prose(rng, 40)
        (codes,) = bpe.encode_marked(
            vocabulary, vocabulary.mark_all([text]), piece_cache
        ).to_pylist()
        assert [code // 2 for code in codes] == tokenizer.encode(
            text, add_special_tokens=False
        ).ids
        assert sum(map(len, piece_cache.pieces.to_pylist())) <= 400
    assert merged_pieces.count(vocabulary.mark("frequently")) == 1


def test_round_trip_chains_encode_decode_and_hash_udfs_in_one_worker(
    spark, tmp_path, capsys
):
    documents(spark, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    queries.bpe_round_trip(spark, str(tmp_path)).explain()
    udf_nodes = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "ArrowEvalPython" in line
    ]
    short_text_udf_count, long_text_udf_count, *_ = (
        line.count("in_steps(") for line in udf_nodes
    )
    assert (short_text_udf_count, long_text_udf_count) == (3, 2)


def test_decode_skips_null_and_invalid_token_ids(spark):
    vocabulary, tokenizer = load(FILES[0])
    rows = [(1, None), (2, []), (3, [320, None, -1, 10**6, 321])]
    ids_df = table(spark, rows, "id int, ids array<int>")
    expected = [(1, ""), (2, ""), (3, tokenizer.decode([320, 321]))]
    assert (
        collect_sorted_tuples(ids_df.select("id", bpe.decode("ids", vocabulary)))
        == expected
    )


def test_empty_table(spark):
    assert bpe.encode_documents(documents(spark, []), load(FILES[0])[0]).collect() == []
