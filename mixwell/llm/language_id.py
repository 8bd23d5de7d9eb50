"""Identify languages using logistic regression on character n-gram TF-IDF features.

Texts are lower-cased and each run of non-letters is collapsed to one space. The 1-, 2- and 3-grams
are hashed to a fixed number of features, which bounds the model size.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from mixwell.functions.arrow import lengths, to_list_array
from mixwell.llm.arrays import sizes_to_bounds, run_starts
from mixwell.llm.columns import (
    make_arrow_udf,
    map_batches,
    sanitize_utf8,
    to_struct_array,
)
from mixwell.llm.ftrl import (
    Ftrl,
    ScatteredRows,
    SparseRows,
    fit_temperature,
    log_softmax,
)
from mixwell.llm.samples import sample_texts
from mixwell.llm.tokens import code_points, apply_char_predicate

UNDETERMINED = "und"

# The weights take 1 MB per language.
MAX_LANGUAGES = 256
_FEATURE_BITS = 18
_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Hold out every nth sampled text per language for temperature calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: per-language feature weights, IDF vector and temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def guess(self, text: Column | str = "text") -> Column:
        """Predict the most likely language as ``lang_pred``, with its probability as ``score``.

        Ties are broken alphabetically. The prediction is ``und`` with score 0 if the text is null
        or has no letters, or if the model has no languages.
        """
        predict_udf = make_arrow_udf(
            self._guess, "struct<lang_pred: string, score: double>"
        )
        return predict_udf(sanitize_utf8(text))

    def _guess(self, texts: pa.Array) -> pa.Array:
        features = _tf_idf(texts, self.idf)
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.diff(features.bounds) > 0
            log_probs = log_softmax(
                features.logits(self.weights)[has_letters] / self.temperature
            )
            predictions[has_letters], scores[has_letters] = log_probs.argmax(
                axis=1
            ), np.exp(log_probs.max(axis=1))
        class_names = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=class_names.take(predictions), score=scores)


def fit_language_model(
    documents: DataFrame, sample_characters: int = 16_000_000, optimiser: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on the rows where both ``text`` and ``lang`` are non-null.

    Document frequencies are computed over all rows. The weights and temperature are fitted on
    distinct, untruncated texts totalling about ``sample_characters``, stratified by language.
    The sample's features are held in memory once, and only a few rows are copied at a time.
    """
    texts = documents.select(sanitize_utf8().alias("text"), col("lang").alias("label"))
    idf = _compute_idf(texts.select("text"))
    labelled = texts.filter(isnotnull("label") & (col("text") != ""))
    features_udf = make_arrow_udf(
        partial(_feature_lists, idf=idf), "array<struct<feature: int, weight: float>>"
    )
    sample = sample_texts(labelled, sample_characters, MAX_LANGUAGES, optimiser.seed)
    sample = sample.select(
        "label", "ticket", features_udf("text").alias("entries")
    ).toArrow()
    order = pc.sort_indices(
        sample, [("label", "ascending"), ("ticket", "ascending")]
    ).to_numpy()
    languages, labels = np.unique(
        sample["label"].to_numpy()[order], return_inverse=True
    )
    features = _to_scattered_rows(sample["entries"]).subset(order)
    fold = (
        np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
    ) % _CALIBRATION_STRIDE
    train_idx = np.flatnonzero(fold)
    holdout_idx = np.flatnonzero(fold == 0)
    weights = optimiser.fit(
        features.subset(train_idx), labels[train_idx], (len(languages), _FEATURES)
    )
    temperature = fit_temperature(
        features.subset(holdout_idx).logits(weights), labels[holdout_idx]
    )
    return LanguageModel(tuple(languages), idf, weights, temperature)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the prediction for every row, including duplicate rows and null ids."""
    return documents.select("doc_id", model.guess().alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language has a probability above ``min_score``.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    return documents.filter(model.guess()["score"] > min_score)


def _to_scattered_rows(entries: pa.ChunkedArray) -> ScatteredRows:
    rows = []
    for chunk in entries.chunks:
        columns, values = (field.to_numpy() for field in chunk.flatten().flatten())
        rows += [
            (columns[start:end], values[start:end])
            for start, end in pairwise(sizes_to_bounds(lengths(chunk)))
        ]
    return ScatteredRows(rows)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> dict:
        counts = np.bincount(_count_ngrams(batch["text"]).columns)
        return {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}

    partial_counts = map_batches(texts, count_doc_freqs, "feature int, texts bigint")
    total_counts = partial_counts.groupBy("feature").sum("texts").toArrow()
    doc_freqs = np.zeros(_FEATURES)
    doc_freqs[total_counts[0].to_numpy()] = total_counts[1].to_numpy()
    # Every text with a letter contains the space unigram, so the max frequency counts those texts.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-gram features of each text. Texts without letters yield empty rows."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    chars, bounds = code_points(padded)
    is_letter = apply_char_predicate(np.strings.isalpha, chars)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[bounds[:-1]] = np.logical_or.reduceat(is_letter, bounds[:-1])
    normalised_chars = np.where(is_letter, chars, ord(" "))[keep_mask]
    key_type = np.promote_types(
        np.uint32, np.min_scalar_type(len(texts) << _FEATURE_BITS)
    )
    row_prefixes = np.arange(len(texts) + 1, dtype=key_type) << _FEATURE_BITS
    char_prefixes = np.repeat(row_prefixes[:-1], np.diff(bounds))[keep_mask]
    keys = []
    hashes = np.zeros(len(normalised_chars) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + normalised_chars[offset:]) * _NGRAM_HASH_MULTIPLIER
        in_same_text = char_prefixes[: len(hashes)] == char_prefixes[offset:]
        keys.append(
            (char_prefixes[offset:] | hashes >> (32 - _FEATURE_BITS))[in_same_text]
        )
    keys = np.concatenate(keys)
    keys.sort()
    starts = run_starts(keys)
    distinct_keys = keys[starts]
    counts = np.diff(starts, append=len(keys))
    features = (distinct_keys & (_FEATURES - 1)).astype(np.int32)
    return SparseRows(np.searchsorted(distinct_keys, row_prefixes), features, counts)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    counts = _count_ngrams(texts)
    values = (1 + np.log(counts.values)) * idf.take(counts.columns)
    sizes = np.diff(counts.bounds)
    norms = np.sqrt(np.add.reduceat(values**2, counts.bounds[:-1][sizes > 0]))
    return counts._replace(values=values / np.repeat(norms, sizes[sizes > 0]))


def _feature_lists(texts: pa.Array, idf: np.ndarray) -> pa.Array:
    features = _tf_idf(texts, idf)
    entries = to_struct_array(
        feature=features.columns, weight=features.values.astype(np.float32)
    )
    return to_list_array(entries, np.diff(features.bounds))
