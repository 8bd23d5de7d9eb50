"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenise raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including any extra ones. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from mixwell.llm import bpe, decontamination, language_id, pii, simhash
from mixwell.llm.queries import read_corpus_table, load_word_vocabulary
from mixwell.sources.tables import overwrite_table
from mixwell.workspace import resolve_output_folder, ensure_parallelism


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on ``lang`` and drop documents with a low language score.

    Null texts and texts with no letters are dropped. A null or incorrect ``lang`` does not cause
    a row to be dropped, and duplicate rows are either all kept or all dropped.
    """
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs), min_score=0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest id (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing at least half of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``, preserving all rows and null texts."""
    redacted = pii.redact_personal_data(docs, pii.fit_pii_model(docs))
    return redacted.withColumn("n_chars", length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null texts have no tokens."""
    encoded = bpe.encode_documents(docs, load_word_vocabulary())
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to ``output`` and reading it back."""
    output_dir = resolve_output_folder(spark, output)
    docs = ensure_parallelism(read_corpus_table(spark, sf_dir, "documents"), "doc_id")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
