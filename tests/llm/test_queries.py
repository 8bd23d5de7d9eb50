"""Test the built-in jobs on full tables against reference implementations."""

import hashlib
import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from mixwell.llm import queries
from mixwell.llm.__main__ import main
from tests.helpers import Tables, assert_rows, collect_records
from tests.llm.test_bpe import load
from tests.llm.test_decontamination import terms
from tests.llm.test_pii import PATTERNS, reference_spans
from tests.llm.test_simhash import reference_duplicate_clusters, reference_fingerprint


@pytest.fixture(scope="module")
def corpus(request) -> Tables:
    dataset_name = request.config.getoption("--tables") or "sf0.01"
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], dataset_name))


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in corpus["documents"]}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_simhash_groups(spark, corpus, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    roots = reference_duplicate_clusters(set(fingerprints.values()))
    min_id_by_root = {
        roots[fingerprints[doc_id]]: doc_id
        for doc_id in sorted(fingerprints, reverse=True)
    }
    expected = [
        (i, f"{fingerprint % 2**64:016x}", min_id_by_root[roots[fingerprint]])
        for i, fingerprint in fingerprints.items()
    ]
    assert_rows(queries.simhash_groups(spark, corpus.folder), expected, key=1)


def test_bpe_round_trip(spark, corpus, texts):
    tokenizer = load(queries.VOCABULARY_FILE)[1]
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_rows(queries.bpe_round_trip(spark, corpus.folder), expected, key=1)


def test_full_coverage_benchmark_leaks_match_substring_search(spark, corpus, texts):
    items = {
        row["item_id"]: " ".join(terms(row["text"])) for row in corpus["benchmark"]
    }
    normalized_texts = {doc_id: " ".join(terms(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, item_id)
        for doc_id, text in normalized_texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    leaks_df = queries.benchmark_leaks(spark, corpus.folder).filter("coverage = 1")
    assert_rows(leaks_df.select("doc_id", "item_id"), expected, key=2)


@pytest.mark.parametrize(
    ("job", "sql", "name"),
    [
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL, "documents"),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL, "embeddings"),
    ],
    ids=["repeated_passages", "nearest_embeddings"],
)
def test_job_matches_reference_sql(spark, corpus, job, sql, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus.folder}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        result_df = job(spark, corpus.folder)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall(), key=2)


def test_license_scan_cli(spark, corpus, texts, tmp_path):
    phrases = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0-only": "gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    normalized_texts = {doc_id: " ".join(terms(text)) for doc_id, text in texts.items()}
    expected = [
        (i, [license_id for license_id in phrases if phrases[license_id] in text])
        for i, text in normalized_texts.items()
    ]
    main(["license_scan", corpus.folder, f"{tmp_path}/found"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/found").drop("matches"), expected, key=1
    )


def test_personal_data(spark, corpus, texts):
    records = collect_records(queries.personal_data(spark, corpus.folder))
    assert sorted(row["doc_id"] for row in records) == sorted(texts)
    for row in records:
        spans = reference_spans(text := texts[row["doc_id"]])
        serialized_spans, counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(s[0] for s in spans)
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            counts[kind] for kind in PATTERNS
        ]
        assert row["base_sha256"] == sha256(",".join(serialized_spans))
        assert [
            span for span in row["spans"].split(",") if span in serialized_spans
        ] == serialized_spans
        assert not row["spans"] or any(map(str.isdigit, text))
        assert "secret" in row["spans"] or 'token = "' not in text


def test_document_languages(spark, corpus, texts):
    labels = {row["doc_id"]: row["lang"] for row in corpus["documents"]}
    predictions = collect_records(queries.document_languages(spark, corpus.folder))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        i: fold(i, 4) == 2 for i in labels
    }
    eval_rows = [
        r
        for r in predictions
        if r["held_out"] and labels[r["doc_id"]] and texts[r["doc_id"]]
    ]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in eval_rows]) > 0.98
    )


def test_toxicity_scores(spark, corpus, texts):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in corpus["labels"]
        if row["toxic"] is not None
    }
    predictions = collect_records(queries.toxicity_scores(spark, corpus.folder))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        i: fold(i, 5) == 0 for i in texts
    }
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
        for r in predictions
    )
    eval_rows = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == labels[row["doc_id"]] for row in eval_rows]) > 0.95
    )
