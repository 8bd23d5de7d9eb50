"""Detect and redact PII using regex patterns and a skip-chain conditional random field (CRF).

Patterns match email addresses, IP addresses, card numbers and international phone numbers, and
their spans are always kept. The CRF labels the remaining terms, adding credentials, person names
and local phone numbers. Its skip edges propagate labels between mentions in the same text: from
"Dr. Okafor" to a standalone "Okafor", or from a card number to "ending in 1881".
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit

from mixwell.llm.arrays import combine_hashes, sizes_to_group_ids, range_hashes
from mixwell.llm.columns import make_arrow_udf, sanitize_utf8
from mixwell.llm.pii_examples import generate_synthetic_examples
from mixwell.llm.pii_patterns import (
    CUES,
    KEY_PREFIXES,
    KINDS,
    Span,
    is_card,
    find_pattern_spans,
)
from mixwell.llm.samples import sample_texts
from mixwell.llm.skip_chain import (
    UNLABELLED,
    NO_FEATURE,
    TIGHT_CHAIN,
    Edges,
    Graph,
    SkipChainCrf,
    chain_edges,
    skip_edges,
)
from mixwell.llm.tokens import Tokens, code_points, apply_char_predicate, split_terms

_NON_PII_LABEL = len(KINDS)
_UPPER, _LOWER, _DIGIT = 1, 2, 4
_LENGTH_CLASSES = np.array([1, 2, 3, 4, 6, 9, 12, 15, 24])

# Maximum number of characters between consecutive terms in a span.
_MAX_GAP = 2
_ANCHOR_CERTAINTY = 0.95


class _CandidateNodes(NamedTuple):
    """Candidate PII terms and their CRF graph. All other terms are treated as non-PII."""

    terms: Tokens
    numbers: np.ndarray
    graph: Graph
    by_pattern: list[list[Span]]


@dataclass(frozen=True)
class PiiModel:
    """A trained CRF and the minimum label probability required to add a span."""

    crf: SkipChainCrf
    min_probability: float = 0.6

    @classmethod
    def from_examples(
        cls, examples: Sequence[tuple[str, Sequence[Span]]]
    ) -> "PiiModel":
        """Train on texts in which every PII span is annotated."""
        nodes = _build_candidate_nodes(
            pa.array([text for text, _ in examples], pa.string())
        )
        labels = _term_labels(
            nodes.terms, [spans for _, spans in examples], _NON_PII_LABEL
        )
        known_labels = nodes.graph.known
        labels = np.where(
            known_labels == UNLABELLED, labels[nodes.numbers], known_labels
        )
        return cls(SkipChainCrf.fit(nodes.graph, labels, len(KINDS) + 1))

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans in each text, sorted by start offset and then by kind."""
        terms, term_indices, graph, spans = _build_candidate_nodes(texts)
        marginals = self.crf.marginals(self.crf.anchored(graph, _ANCHOR_CERTAINTY))
        labels = marginals[:_NON_PII_LABEL].argmax(axis=0)
        is_new_pii = (
            marginals[:_NON_PII_LABEL].max(axis=0) >= self.min_probability
        ) & (graph.known == UNLABELLED)
        term_indices = term_indices[is_new_pii]
        labels = labels[is_new_pii]
        previous = None
        for term_idx, text_idx, label in zip(
            term_indices, terms.text_of(term_indices), labels
        ):
            offset, text_spans = terms.unit_bounds[text_idx], spans[text_idx]
            start = int(terms.starts[term_idx] - offset)
            end = int(terms.ends[term_idx] - offset)
            if (
                previous == (term_idx - 1, text_idx, label)
                and start - text_spans[-1].end <= _MAX_GAP
            ):
                start = text_spans.pop().start
            elif (
                KINDS[label] == "phone"
                and start
                and chr(terms.units[offset + start - 1]) in "+("
            ):
                start -= 1
            text_spans.append(Span(KINDS[label], start, end, by_pattern=False))
            previous = (term_idx, text_idx, label)
        return [sorted(text_spans, key=Span.order) for text_spans in spans]

    def redact(self, texts: pa.Array) -> list[str | None]:
        """Return each text with its PII spans replaced by kind tags, or None if it has no spans."""
        return [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, self.spans(texts))
        ]


def fit_pii_model(
    documents: DataFrame,
    sample_characters: int = 1_000_000,
    n_examples: int = 2000,
    seed: int = 1,
) -> PiiModel:
    """Train on synthetic PII injected into a corpus sample of about ``sample_characters``.

    Real text gives the CRF in-domain negative examples. An empty table still yields a usable model.
    """
    texts_df = documents.select(
        lit("prose").alias("label"), sanitize_utf8().alias("text")
    )
    eligible_df = texts_df.where(length("text") <= sample_characters)
    sample_df = sample_texts(eligible_df, sample_characters, max_labels=1, seed=seed)
    corpus_texts = sorted(row["text"] for row in sample_df.collect())
    return PiiModel.from_examples(
        generate_synthetic_examples(corpus_texts, n_examples, seed)
    )


def find_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for every row, including duplicates and null ids.

    Each span has a ``kind``, ``start`` and ``end`` code point offsets, and ``by_pattern``. Pattern
    spans of different kinds may overlap; those with the same start follow the order of ``KINDS``.
    Null and empty texts have no spans. Requires no shuffle.
    """
    return_type = (
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    return documents.select(
        "doc_id",
        make_arrow_udf(model.spans, return_type)(sanitize_utf8()).alias("spans"),
    )


def redact_personal_data(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and use the first span's tag.
    Null texts and texts without PII are unchanged.
    """
    redacted = make_arrow_udf(model.redact, "string")(sanitize_utf8())
    return documents.withColumn("text", coalesce(redacted, "text"))


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _term_labels(
    terms: Tokens, spans: Sequence[Sequence[Span]], default_label: int
) -> np.ndarray:
    """Label each term with the kind of a span that fully contains it, or ``default_label``."""
    labels = np.full(len(terms.starts), default_label, np.int8)
    for offset, text_spans in zip(terms.unit_bounds.tolist(), spans):
        for span in text_spans:
            stop = terms.ends.searchsorted(offset + span.end, side="right")
            labels[terms.starts.searchsorted(offset + span.start) : stop] = KINDS.index(
                span.kind
            )
    return labels


def _character_classes(characters: np.ndarray) -> np.ndarray:
    predicates = {
        _UPPER: np.strings.isupper,
        _LOWER: np.strings.islower,
        _DIGIT: np.strings.isdigit,
    }
    return sum(
        predicate(characters) * np.uint8(bit) for bit, predicate in predicates.items()
    )


def _build_candidate_nodes(texts: pa.Array) -> _CandidateNodes:
    """Build the CRF graph over candidate PII terms.

    Candidates have an uppercase letter or digit, lie in a pattern span, or are assigned as secrets.
    """
    terms = split_terms(texts)
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    pattern_spans = [
        find_pattern_spans(text.as_py()) if should_scan else []
        for text, should_scan in zip(texts, may_match)
    ]
    known_labels = _term_labels(terms, pattern_spans, UNLABELLED)
    char_classes = apply_char_predicate(_character_classes, code_points(texts)[0])
    term_classes = np.bitwise_or.reduceat(char_classes, terms.starts)
    hashes = terms.hashes()
    lengths = terms.ends - terms.starts
    is_candidate = (term_classes & (_UPPER | _DIGIT) > 0) | (known_labels != UNLABELLED)
    term_indices = np.flatnonzero(is_candidate | _is_assigned_as_secret(terms, hashes))
    shape_features, evidence = _extract_features(
        terms, term_indices, hashes, term_classes + 8 * char_classes[terms.starts]
    )
    templates = enumerate([*((True, values) for values in shape_features), *evidence])
    features = [
        np.where(mask, combine_hashes(values, i), NO_FEATURE)
        for i, (mask, values) in templates
    ]
    is_number = term_classes[term_indices] == _DIGIT
    is_unlabelled = known_labels[term_indices] == UNLABELLED
    lacks_evidence = is_unlabelled & ~np.any([mask for mask, _ in evidence], axis=0)
    edges = _neighbour_edges(terms, term_indices, is_number, is_unlabelled)
    edges += _mention_edges(terms, term_indices, hashes, is_number, lacks_evidence)
    graph = Graph(
        np.stack(features), known_labels[term_indices], edges, len(shape_features)
    )
    return _CandidateNodes(terms, term_indices, graph, pattern_spans)


def _neighbour_edges(
    terms: Tokens,
    term_indices: np.ndarray,
    is_number: np.ndarray,
    is_unlabelled: np.ndarray,
) -> list[Edges]:
    """Build chain edges between nodes that could form one span. Pattern spans are not extended."""
    starts = terms.starts[term_indices[1:]]
    ends = terms.ends[term_indices[:-1]]
    is_adjacent = starts - ends <= np.where(is_number[1:], _MAX_GAP, 1)
    is_adjacent &= (np.diff(term_indices) == 1) & (
        np.diff(terms.text_of(term_indices)) == 0
    )
    source_nodes = np.flatnonzero(is_adjacent & is_unlabelled[1:] & is_unlabelled[:-1])
    has_space = terms.units[starts[source_nodes] - 1] <= ord(" ")
    return chain_edges(source_nodes[has_space]) + chain_edges(
        source_nodes[~has_space], TIGHT_CHAIN
    )


def _mention_edges(
    terms: Tokens,
    term_indices: np.ndarray,
    hashes: np.ndarray,
    is_number: np.ndarray,
    lacks_evidence: np.ndarray,
) -> list[Edges]:
    """Build skip edges between mentions of the same word or number within a text.

    Words match case-insensitively, and numbers match on their last four digits. Mentions with
    direct evidence are placed near the root of their tree, where they have the most edges.
    """
    ends = terms.ends[term_indices]
    lengths = terms.ends[term_indices] - terms.starts[term_indices]
    suffix_hashes = range_hashes(terms.units, ends - np.minimum(lengths, 4), ends)
    mention_keys = combine_hashes(
        np.where(is_number, suffix_hashes, hashes[term_indices]),
        terms.text_of(term_indices),
    )
    meets_min_length = lengths >= np.where(is_number, 4, 3)
    eligible_nodes = np.flatnonzero(
        meets_min_length & ~_has_plain_word_mention(terms, hashes, term_indices)
    )
    eligible_nodes = eligible_nodes[
        np.argsort(lacks_evidence[eligible_nodes], kind="stable")
    ]
    return skip_edges(mention_keys[eligible_nodes], eligible_nodes)


def _has_plain_word_mention(
    terms: Tokens, hashes: np.ndarray, term_indices: np.ndarray
) -> np.ndarray:
    """Flag nodes that also occur as a non-candidate term in the same text, e.g. "The" and "the"."""
    mention_keys = combine_hashes(hashes, sizes_to_group_ids(terms.counts))
    return pd.Index(mention_keys[term_indices]).isin(
        np.delete(mention_keys, term_indices)
    )


def _is_assigned_as_secret(terms: Tokens, hashes: np.ndarray) -> np.ndarray:
    """Flag the value in assignments like ``password: hunter``, and its repeats in the same text."""
    cue_hashes = split_terms(pa.array(CUES["secret"])).hashes()
    value_indices = 1 + np.flatnonzero(np.isin(hashes[:-1], cue_hashes))
    separators = (
        terms.units[terms.ends[idx - 1] : terms.starts[idx]] for idx in value_indices
    )
    value_indices = value_indices[
        [ord("=") in sep or ord(":") in sep for sep in separators]
    ]
    is_secret = np.isin(hashes, hashes[value_indices])
    mention_keys = combine_hashes(
        hashes[is_secret], terms.text_of(np.flatnonzero(is_secret))
    )
    is_secret[is_secret] = np.isin(
        mention_keys,
        combine_hashes(hashes[value_indices], terms.text_of(value_indices)),
    )
    return is_secret


def _extract_features(
    terms: Tokens,
    term_indices: np.ndarray,
    hashes: np.ndarray,
    term_classes: np.ndarray,
) -> tuple[list[np.ndarray], list[tuple[np.ndarray, np.ndarray]]]:
    """Return word shape features for all nodes, and evidence features as (mask, values) pairs."""
    text_indices = terms.text_of(term_indices)

    def get_neighbour(
        values: np.ndarray, offset: int, default: np.ndarray | int = 0
    ) -> np.ndarray:
        shifted = term_indices + offset
        in_bounds = (shifted >= terms.bounds[text_indices]) & (
            shifted < terms.bounds[text_indices + 1]
        )
        return np.where(in_bounds, values.take(shifted, mode="clip"), default)

    def hash_shape(offset: int) -> np.ndarray:
        lengths = get_neighbour(terms.ends, offset) - get_neighbour(
            terms.starts, offset
        )
        return combine_hashes(
            get_neighbour(term_classes, offset),
            np.searchsorted(_LENGTH_CLASSES, lengths),
        )

    def both_have_digits(offset: int) -> np.ndarray:
        return (node_classes & get_neighbour(term_classes, offset) & _DIGIT) > 0

    starts = terms.starts[term_indices]
    ends = terms.ends[term_indices]
    node_classes = term_classes[term_indices]
    left_separator = range_hashes(
        terms.units, get_neighbour(terms.ends, -1, starts), starts
    )
    right_separator = range_hashes(
        terms.units, ends, get_neighbour(terms.starts, 1, ends)
    )
    prefix_hashes = range_hashes(terms.units, starts, np.minimum(ends, starts + 4))
    has_key_prefix = np.isin(
        prefix_hashes, split_terms(pa.array(KEY_PREFIXES)).hashes()
    )
    cue = _cue_kinds(get_neighbour(hashes, -2), get_neighbour(hashes, -1))
    prev_cue = _cue_kinds(get_neighbour(hashes, -3), get_neighbour(hashes, -2))
    node_shape = hash_shape(0)
    class_bigram = combine_hashes(
        node_classes,
        (starts - get_neighbour(terms.ends, -1, starts) == 1)
        * get_neighbour(term_classes, -1),
    )
    is_card_number = (node_classes % 8 == _DIGIT) & (ends - starts >= 14)
    is_card_number[is_card_number] = list(
        map(is_card, terms.spell(term_indices[is_card_number]))
    )
    evidence = [
        (
            both_have_digits(-1),
            combine_hashes(node_shape, combine_hashes(left_separator, hash_shape(-1))),
        ),
        (
            both_have_digits(1),
            combine_hashes(node_shape, combine_hashes(right_separator, hash_shape(1))),
        ),
        (is_card_number, node_classes),
        (has_key_prefix, np.searchsorted(_LENGTH_CLASSES, ends - starts)),
        (cue > 0, combine_hashes(cue, node_classes & _DIGIT)),
        (cue > 0, combine_hashes(cue, node_shape)),
        (cue > 0, combine_hashes(cue, left_separator)),
        (prev_cue > 0, combine_hashes(prev_cue, class_bigram)),
    ]
    return [node_classes, node_shape, class_bigram], evidence


def _cue_kinds(second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the 1-based index of the ``CUES`` group with a phrase ending in these terms, or 0."""
    kinds = np.zeros(len(last), np.uint8)
    for kind, phrases in enumerate(CUES.values(), 1):
        cues = split_terms(pa.array(phrases))
        hashes = cues.hashes()
        ends = cues.bounds[1:] - 1
        is_unigram = cues.counts == 1
        bigrams = combine_hashes(hashes[ends - 1], hashes[ends])[~is_unigram]
        matches_bigram = np.isin(combine_hashes(second_last, last), bigrams)
        kinds[matches_bigram | np.isin(last, hashes[ends[is_unigram]])] = kind
    return kinds
