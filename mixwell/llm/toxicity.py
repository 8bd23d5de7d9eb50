"""Detect toxic passages as maximal scoring segments of per-term log-odds.

Each term is scored by the log-odds of appearing in a toxic versus a clean document, with a
Dirichlet prior that shrinks rare terms toward 0. A non-discriminative term falls back to its prefix
stem, and all remaining terms share one slightly negative background score. Segment scores are
converted to p-values using an extreme-value distribution fitted to clean documents, so a long
document is not flagged for its length and does not dilute a short toxic passage.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    size,
)

from mixwell.functions.arrow import from_dense
from mixwell.functions.draws import splitmix64_mix
from mixwell.llm.arrays import combine_hashes, sizes_to_group_ids, range_hashes
from mixwell.llm.columns import make_arrow_udf, map_batches, sanitize_utf8, row_key
from mixwell.llm.segments import SegmentNullModel, Segment, find_maximal_segments
from mixwell.llm.tokens import Tokens, split_terms
from mixwell.operators.joins import LookupTable
from mixwell.workspace import pin, release

# Each entry needs at least 1 / MAX_LEXICON_ENTRIES of all toxic votes, which caps the lexicon size.
MAX_LEXICON_ENTRIES = 1_000_000
STEM_LETTERS = 5

# Texts are near-duplicates if any MinHash LSH band over five-term shingles matches.
_COPY_BANDS = 6
_COPY_BAND_SIZE = 4
_COPY_SHINGLE = 5

# Prior intercept and slope: without labels, a p-value of about 0.002 maps to a score of 0.5.
_CALIBRATION_PRIOR = (-6.0, 3.0)

_TOXICITY_RESULT_TYPE = (
    "struct<score: double, "
    "passages: array<struct<start: int, end: int, log_odds: double, p_value: double>>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Discriminative terms and stems keyed by hash, with a background score for all other terms.

    ``log_odds`` has three rows, used for clean training texts, toxic training texts and unseen
    texts. The first two are leave-one-out estimates that exclude the text's own vote.
    Non-discriminative entries are 0.
    """

    keys: pd.Index
    log_odds: np.ndarray
    background: float

    def segments(
        self, terms: Tokens, labels: np.ndarray | None = None
    ) -> list[list[Segment]]:
        """Return each text's maximal scoring segments, with term indices relative to the batch."""
        variant = np.repeat(
            [2] * len(terms.counts) if labels is None else labels, terms.counts
        )
        scores = np.zeros(len(variant))
        for keys in (_hash_stems(terms), terms.hashes()):
            entry_idx = self.keys.get_indexer(keys)
            matched_idx = np.flatnonzero(entry_idx >= 0)
            log_odds = self.log_odds[variant[matched_idx], entry_idx[matched_idx]]
            scores[matched_idx[log_odds > 0]] = log_odds[log_odds > 0]
        scored_idx = np.flatnonzero(scores)
        return [
            find_maximal_segments(
                indices.tolist(), scores[indices].tolist(), self.background
            )
            for indices in np.split(
                scored_idx, np.searchsorted(scored_idx, terms.bounds[1:-1])
            )
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a segment null model and a logistic calibration curve over ``ln(1 - ln p)``."""

    lexicon: Lexicon
    chance: SegmentNullModel
    curve: tuple[float, float]

    def judge(self, texts: pa.Array, significance: float) -> list[dict]:
        """Return the toxicity score and statistically significant passages of each text."""
        terms = split_terms(texts)
        results = []
        for segments, length, offset in zip(
            self.lexicon.segments(terms),
            terms.counts.tolist(),
            terms.unit_bounds.tolist(),
        ):
            surprisal = self.chance.surprise(
                [segment.score for segment in segments], length
            )
            logit = self.curve[0] + self.curve[1] * math.log1p(surprisal)
            passages = [
                (
                    terms.starts[first] - offset,
                    terms.ends[last] - offset,
                    score,
                    p_value,
                )
                for first, last, score in segments
                if (p_value := math.exp(-self.chance.surprise([score], length)))
                <= significance
            ]
            results.append(
                {"score": (1 + math.tanh(logit / 2)) / 2, "passages": passages}
            )
        return results


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    prior_votes: float = 5.0,
    min_log_odds: float = 1.5,
) -> ToxicityModel:
    """Fit a model on all documents with a ``toxic`` label of 0 or 1, joined on ``doc_id``.

    Null ids and labels are ignored, and an id with multiple labels is toxic if any label is toxic.
    Each text contributes one vote per distinct term, and near-duplicates are downweighted to share
    one vote. The prior adds ``prior_votes`` pseudocounts to every term, split in proportion to the
    class totals. If either class is missing, the lexicon is empty.
    """
    grouped = labels.where(isnotnull("doc_id") & isnotnull("toxic")).groupBy("doc_id")
    lookup = LookupTable(
        grouped.agg((F.max("toxic") > 0).cast("int").alias("toxic")), ["doc_id"]
    )
    texts_df = documents.select(
        "doc_id", row_key().alias("row"), sanitize_utf8().alias("text")
    )
    train_df = pin(lookup.attach_to(texts_df, "row").drop("doc_id"))
    lexicon = _learn_lexicon(train_df, prior_votes, min_log_odds)
    scores_df = pin(
        map_batches(
            train_df.drop("row"),
            partial(_trial_segments, lexicon=lexicon),
            "toxic int, length bigint, scores array<double>",
        )
    )
    null_model = _fit_null_model(scores_df.where("toxic = 0"), min_log_odds)
    model = ToxicityModel(
        lexicon, null_model, _fit_calibration_curve(scores_df, null_model)
    )
    release(lookup.table, train_df, scores_df)
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``passages`` for each row.

    Each passage has code point offsets, ``log_odds`` and a ``p_value`` of at most ``significance``.
    Null and empty texts get the minimum score, like any text with no discriminative terms.
    Duplicate rows and rows with null ids are preserved. No shuffle is required.
    """
    result = make_arrow_udf(
        partial(model.judge, significance=significance), _TOXICITY_RESULT_TYPE
    )(sanitize_utf8())
    return documents.select("doc_id", result.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _learn_lexicon(
    train_df: DataFrame, prior_votes: float, min_log_odds: float
) -> Lexicon:
    duplicate_counts = _estimate_duplicate_counts(train_df)
    weighted_df = duplicate_counts.attach_to(train_df, "row", "left").select(
        "text", "toxic", (1 / coalesce("copies", lit(1))).alias("vote")
    )
    batch_votes_df = map_batches(
        weighted_df, _term_votes, "key bigint, clean double, toxic double"
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    votes_df = pin(batch_votes_df.groupBy("key").agg(*sum_exprs))
    total_clean, total_toxic = (
        total or 0.0 for total in votes_df.agg(*sum_exprs).first()
    )
    if not (total_clean and total_toxic):
        release(duplicate_counts.table, votes_df)
        return Lexicon(pd.Index([], np.uint64), np.zeros((3, 0)), 0.0)
    prior = prior_votes / (total_clean + total_toxic)
    max_odds = (col("toxic") / total_toxic + prior) / (
        greatest(col("clean") - 1, lit(0)) / total_clean + prior
    )
    frequent = col("toxic") >= total_toxic / MAX_LEXICON_ENTRIES
    entries = (
        votes_df.where(frequent & (log(max_odds) >= min_log_odds))
        .toArrow()
        .sort_by("key")
    )
    release(duplicate_counts.table, votes_df)
    keys, clean, toxic = (column.to_numpy() for column in entries.columns)
    toxic_freqs = np.maximum(toxic - [[0], [1], [0]], 0) / total_toxic
    clean_freqs = np.maximum(clean - [[1], [0], [0]], 0) / total_clean
    log_odds = np.log((toxic_freqs + prior) / (clean_freqs + prior))
    log_odds[log_odds < min_log_odds] = 0
    residual = [
        1 - freqs[2, log_odds[2] > 0].sum() + prior
        for freqs in (toxic_freqs, clean_freqs)
    ]
    return Lexicon(
        pd.Index(keys.view(np.uint64)), log_odds, math.log(residual[0] / residual[1])
    )


def _estimate_duplicate_counts(train_df: DataFrame) -> LookupTable:
    """Estimate the duplicate group size, ``copies``, for each example that has near-duplicates."""
    band_keys = make_arrow_udf(_lsh_band_keys, "array<bigint>")("text")
    bands_df = pin(train_df.select("row", explode(band_keys).alias("band")))
    lookup = LookupTable(bands_df.groupBy("band").count().where("count > 1"), ["band"])
    counts_df = (
        lookup.attach_to(bands_df, "row")
        .groupBy("row")
        .agg(F.max("count").alias("copies"))
    )
    duplicate_counts = LookupTable(counts_df, ["row"])
    release(bands_df, lookup.table)
    return duplicate_counts


def _lsh_band_keys(texts: pa.Array) -> pa.Array:
    terms = split_terms(texts)
    starts = np.arange(len(terms.starts))
    ends = np.minimum(starts + _COPY_SHINGLE, np.repeat(terms.bounds[1:], terms.counts))
    shingles = range_hashes(terms.hashes(), starts, ends)
    nonempty = terms.counts > 0
    keys = np.zeros((len(texts), _COPY_BANDS), np.uint64)
    for i, multiplier in enumerate(
        splitmix64_mix(np.arange(_COPY_BANDS * _COPY_BAND_SIZE)) | 1
    ):
        minhashes = np.minimum.reduceat(
            shingles * multiplier, terms.bounds[:-1][nonempty]
        )
        keys[nonempty, i % _COPY_BANDS] = combine_hashes(
            keys[nonempty, i % _COPY_BANDS], minhashes
        )
    return from_dense(keys.view(np.int64))


def _hash_stems(terms: Tokens) -> np.ndarray:
    """Hash each term's prefix, inverting the bits to distinguish stems from identical terms."""
    return ~terms._replace(
        ends=np.minimum(terms.ends, terms.starts + STEM_LETTERS)
    ).hashes()


def _term_votes(batch: pa.RecordBatch) -> dict:
    terms = split_terms(batch["text"])
    key_codes, keys = pd.factorize(np.append(terms.hashes(), _hash_stems(terms)))
    unique_pairs = pd.unique(
        key_codes * len(batch) + np.tile(sizes_to_group_ids(terms.counts), 2)
    )
    key_idx, text_idx = np.divmod(unique_pairs, len(batch))
    bins = 2 * key_idx + batch["toxic"].to_numpy()[text_idx]
    votes = np.bincount(bins, batch["vote"].to_numpy()[text_idx], 2 * len(keys))
    return {"key": keys.view(np.int64), "clean": votes[::2], "toxic": votes[1::2]}


def _trial_segments(batch: pa.RecordBatch, lexicon: Lexicon) -> dict:
    terms = split_terms(batch["text"])
    segments_per_text = lexicon.segments(terms, batch["toxic"].to_numpy())
    scores = [[segment.score for segment in segments] for segments in segments_per_text]
    return {"toxic": batch["toxic"], "length": terms.counts, "scores": scores}


def _fit_null_model(clean_scores_df: DataFrame, threshold: float) -> SegmentNullModel:
    """Fit by MLE, adding one pseudo-segment with excess 1, the theoretical value for log-odds."""
    excess = aggregate("scores", lit(0.0), lambda acc, score: acc + score - threshold)
    totals = clean_scores_df.agg(
        F.sum(size("scores")), F.sum("length"), F.sum(excess)
    ).first()
    n_segments, n_terms, total_excess = (1 + (total or 0) for total in totals)
    return SegmentNullModel(n_segments / n_terms, threshold, total_excess / n_segments)


def _fit_calibration_curve(
    df: DataFrame, null_model: SegmentNullModel
) -> tuple[float, float]:
    """Fit a logistic regression with a Gaussian prior to the binned training scores."""

    def bin_scores(batch: pa.RecordBatch) -> dict:
        surprisal = [
            null_model.surprise(row["scores"], row["length"])
            for row in batch.to_pylist()
        ]
        return {"level": np.log1p(surprisal).round(2), "toxic": batch["toxic"]}

    grouped = map_batches(df, bin_scores, "level double, toxic int").groupBy("level")
    histogram = grouped.agg(count("*"), F.sum("toxic")).toArrow().sort_by("level")
    levels, counts, toxic_counts = (column.to_numpy() for column in histogram.columns)
    design = np.stack([np.ones(len(levels)), levels])

    def compute_loss(coefs: np.ndarray) -> float:
        logits = coefs @ design
        penalty = np.sum((coefs - _CALIBRATION_PRIOR) ** 2) / 2
        return counts @ np.logaddexp(0, logits) - toxic_counts @ logits + penalty

    coefs = np.array(_CALIBRATION_PRIOR)
    for _ in range(50):
        prob = (1 + np.tanh(coefs @ design / 2)) / 2
        gradient = design @ (counts * prob - toxic_counts) + coefs - _CALIBRATION_PRIOR
        step = np.linalg.solve(
            design * counts * prob * (1 - prob) @ design.T + np.eye(2), gradient
        )
        coefs = min(
            (coefs - step / 2**halvings for halvings in range(24)), key=compute_loss
        )
    return float(coefs[0]), max(float(coefs[1]), 0.0)
