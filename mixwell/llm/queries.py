"""Predefined corpus jobs. Each applies one operator to a full table in a data directory.

When an operator returns texts or long lists, the job outputs their SHA-256 digests, so that two
runs can be compared without storing another copy of the corpus.
"""

import hashlib
import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from mixwell.functions.arrow import lengths, to_list_array
from mixwell.llm import (
    bpe,
    decontamination,
    language_id,
    licenses,
    pii,
    simhash,
    substring_dedup,
    top_k,
    toxicity,
)
from mixwell.llm.columns import make_arrow_udf, to_struct_array
from mixwell.llm.vocabulary import Vocabulary
from mixwell.sources.tables import table_path
from mixwell.workspace import ensure_parallelism

VOCABULARY_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(doc_id) % n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_word_vocabulary(tokenizer_dir)
    encoded_df = bpe.encode_documents(_read_documents(spark, data_dir), vocabulary)
    decoded = bpe.decode("token_ids", vocabulary, with_ids=True)
    digest_udf = make_arrow_udf(
        _round_trip_digests,
        "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>",
    )
    return encoded_df.select("doc_id", digest_udf(decoded).alias("digests")).select(
        "doc_id", "digests.*"
    )


def _round_trip_digests(decoded: pa.Array) -> pa.Array:
    def sha256(texts: pa.Array) -> list[str]:
        return [
            hashlib.sha256(text).hexdigest()
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    ids, texts = decoded.flatten()
    serialized_ids = pc.binary_join(
        to_list_array(ids.flatten().cast(pa.string()), lengths(ids)), " "
    )
    return to_struct_array(
        n_tokens=lengths(ids),
        ids_sha256=sha256(serialized_ids),
        decoded_sha256=sha256(texts),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated (document, benchmark item) pairs with their matching tiles.

    A pair is reported when the document contains at least half of the item.
    """
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(_read_documents(spark, data_dir), benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages that already occur in earlier documents.

    Return each document's total and removed word counts, and a digest of the remaining text.
    """
    deduped_df = substring_dedup.remove_repeated_passages(
        _read_documents(spark, data_dir), window=50
    )
    normalized_text = trim(regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


# DuckDB reference query for ``repeated_passages``.
REPEATED_PASSAGES_SQL = r"""
    WITH split AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), windows AS (
        SELECT *, md5(string_agg(word, ' ') OVER ahead) AS content, count(*) OVER ahead AS size
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        )
    ), repeats AS (
        SELECT *, size = 50 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_repeat
        FROM windows
    ), kept AS (
        SELECT * FROM repeats
        QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
    )
    SELECT doc_id, n_words, n_words - count(word) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
    FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN kept USING (doc_id)
    GROUP BY doc_id, n_words
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth id, excluding self-matches.

    Neighbours are ranked by the inner product of the quantized embeddings.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize("embedding", 256).alias("vector")
    )
    return top_k.top_k_join(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


# DuckDB reference query for ``nearest_embeddings``. Assumes all vectors have the same dimension.
NEAREST_EMBEDDINGS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
    ), scores AS (
        SELECT a.vec_id AS query_id, b.vec_id, list_dot_product(a.vector, b.vector)::BIGINT AS score
        FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id WHERE a.vec_id % 50 = 0
    )
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 5
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common licences detected in each document and the offsets of their notices."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its regex matches."""

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    documents = _read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return pii.find_personal_data(documents, pii.fit_pii_model(documents)).select(
        "doc_id",
        *(
            count_matches(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        _sha256(serialize_spans(pattern_spans)).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the rows ``held_out`` from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = language_id.fit_language_model(documents.filter(~held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages.

    A fifth of the labels are ``held_out`` from training.
    """
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored_df = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, train_labels)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )
