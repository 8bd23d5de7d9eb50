import random

import pytest

import corpus_pipeline
from tests.helpers import collect_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    prose,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_bpe import load

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_tables(spark, data_dir, rows, benchmark_text: str) -> str:
    doc_rows = [(doc_id, text, lang, None, None) for doc_id, text, lang in rows]
    with_conflicting_columns(table(spark, doc_rows, SCHEMA)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (i, prose(rng, 300, lang), lang)
        for i, lang in enumerate(["en", "de", "fr"] * 10)
    ]
    benchmark_text = prose(rng, 30)
    pii_context = prose(rng, 50)
    injected_rows = [
        (100, "12345 !!!", "en"),
        (101, None, None),
        (102, clean_rows[0][1].upper(), "en"),
        clean_rows[1],
        (103, f"{prose(rng, 99)} {benchmark_text}", "en"),
        # Synthetic email address.
        (104, f"{pii_context} someone@mail.example", None),
        (None, prose(rng, 60_000, "de"), "de"),
    ]
    data_dir = write_tables(spark, tmp_path, clean_rows + injected_rows, benchmark_text)
    result_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    expected_docs = [row[:2] for row in [*clean_rows, injected_rows[-1]]] + [
        (104, f"{pii_context} [EMAIL]")
    ]
    tokenizer = load("word_bpe_49k.json")[1]
    expected_tokens = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in expected_docs
    ]
    assert collect_sorted_tuples(result_df) == sort_rows(
        (doc_id, token_ids, len(token_ids)) for doc_id, token_ids in expected_tokens
    )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in stage_dfs] == [35, 33, 32, 32, 32]
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs[:-1])
    assert all(
        row["n_chars"] == len(row["text"]) for row in collect_records(stage_dfs[3])
    )


@pytest.mark.parametrize(
    ("stage", "n_kept"), list(zip(corpus_pipeline.STAGES, [7, 7, 11, 11, 11]))
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, n_kept):
    data_dir = write_tables(
        spark, tmp_path, [(*row, "en") for row in EDGE_CASE_ROWS], "no text holds this"
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert len(stage[1](spark, docs_df, data_dir).collect()) == n_kept


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], "")).collect()
        == []
    )
