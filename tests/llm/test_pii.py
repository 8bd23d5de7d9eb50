"""All names, numbers and credentials in this module are synthetic test data."""

import random
import re
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mixwell.llm import pii, skip_chain
from mixwell.llm.pii_examples import generate_synthetic_examples
from mixwell.llm.pii_patterns import find_pattern_spans
from tests.helpers import collect_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    prose,
    collect_sorted_tuples,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- (0é٣",
    "a@b.c",
    "1.2.3",
    "255",
    "256.",
    "4012888888881881",
    "+1 555",
    "0" * 7,
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid_match(kind: str, matched_text: str) -> bool:
        digits = [int(c) for c in matched_text if c in "0123456789"][::-1]
        luhn_sum = sum(
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[d] if i % 2 else d
            for i, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(
            f"{prose(rng, rng.randint(1, 12), lang).capitalize()}." for _ in range(20)
        )
        for lang in rng.choices(list(SYLLABLES), k=count)
    ]


@pytest.fixture(scope="module")
def model(spark) -> pii.PiiModel:
    return pii.fit_pii_model(
        documents(spark, [*enumerate(generate_texts(1, 100)), *EDGE_CASE_ROWS])
    )


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


def test_labels_propagate_only_to_mentions_of_same_entity(model):
    cases = {
        "Dr. Okafor met Brown. Then Okafor left.": "Dr. [NAME] met Brown. Then [NAME] left.",
        "We met Okafor. Then Okafor left.": None,
        "Ask Nakamura at nakamura@mail.example now": "Ask [NAME] at [EMAIL] now",
        "Sales rose. Ask sales at sales@mail.example": "Sales rose. Ask sales at [EMAIL]",
        "a@mail.example Then pwd=9f8a7b6c5d4e3f21 Later": "[EMAIL] Then pwd=[SECRET] Later",
        "4012 8888 8888 1881 in 1999, ending in 1881": "[CARD] in 1999, ending in [CARD]",
        "+1 (415) 555-0132 or else 415.555.0132": "[PHONE] or else [PHONE]",
        "password=9f8a7b6c5d4e3f21 and so 9f8a7b6c5d4e3f21": "password=[SECRET] and so [SECRET]",
        "commit=9f8a7b6c5d4e3f21 and so 9f8a7b6c5d4e3f21": None,
    }
    assert dict(zip(cases, model.redact(pa.array(list(cases))))) == cases


def test_detects_numbers_missed_by_regex_patterns(model):
    cases = {
        "at 10.0.0.17 4012888888881881 now": "at [IP] [CARD] now",
        "at +1 (415) 555-0132 4012888888881881 now": "at [PHONE] [CARD] now",
        'token = "9c44caf4012888888881881c4e056"': 'token = "[SECRET]"',
        "order 4012888888881882 now": None,
    }
    assert dict(zip(cases, model.redact(pa.array(list(cases))))) == cases


def test_held_out_precision_and_recall(model):
    texts, true_spans = zip(
        *generate_synthetic_examples(generate_texts(2, 50), 500, seed=2)
    )
    expected, predicted = (
        {(i, *span[:3]) for i, spans in enumerate(spans_per_text) for span in spans}
        for spans_per_text in (true_spans, model.spans(pa.array(texts)))
    )
    assert len(expected & predicted) > 0.95 * len(predicted)
    assert len(expected & predicted) > 0.85 * len(expected)


def test_no_false_positives_in_clean_or_repetitive_texts(model):
    texts = generate_texts(3, 300)
    texts += [
        texts[0].upper(),
        texts[1] * 50,
        "Refrain " * 500,
        "and Ab " * 500,
        "1999, " * 500,
    ]
    assert not any(model.spans(pa.array(texts)))


def test_redaction_preserves_rows_and_columns(spark, model):
    long_word = "a" * 500_000 + "7" * 500_000
    redactions = {
        f"{long_word} é😀 10.0.0.1 {long_word}@": f"{long_word} é😀 [IP] {long_word}@",
        "write to a@1.2.3.4 now": "write to [EMAIL] now",
    }
    input_df = documents(spark, [*enumerate(redactions), *EDGE_CASE_ROWS])
    expected_df = documents(spark, [*enumerate(redactions.values()), *EDGE_CASE_ROWS])
    assert collect_sorted_tuples(
        pii.redact_personal_data(input_df, model)
    ) == collect_sorted_tuples(expected_df)
    records = collect_records(pii.find_personal_data(input_df, model))
    spans = {
        row["doc_id"]: [tuple(span.values()) for span in row["spans"]]
        for row in records
    }
    assert len(records) == len(EDGE_CASE_ROWS) + 2
    assert spans[0] == [("ip", 1_000_004, 1_000_012, True)]
    assert spans[1] == [("email", 9, 18, True), ("ip", 11, 18, True)]


def test_empty_table(spark):
    model = pii.fit_pii_model(documents(spark, []), n_examples=300)
    assert pii.find_personal_data(documents(spark, []), model).collect() == []
    assert model.redact(pa.array(["", "a@b.c"])) == [None, "[EMAIL]"]
    assert model.redact(pa.array([""])) == [None]


@pytest.mark.parametrize(
    ("groups", "tolerance"), [([0, 1, 0, 2, 0], 1e-9), ([0, 1, 0, 1, 0], 0.02)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_cyclic_graph(groups, tolerance):
    rng = np.random.default_rng(1)
    nodes = np.arange(5)
    edges = skip_chain.chain_edges(np.array([0, 2]))
    edges += skip_chain.skip_edges(np.array(groups), nodes)
    crf = skip_chain.SkipChainCrf(
        pd.Index(nodes), rng.normal(size=(3, 6)), rng.random((2, 3, 3))
    )
    unnormalized_marginals = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        edge_score = sum(
            crf.edge_weights[kind, labels[a], labels[b]].sum() for kind, a, b in edges
        )
        unnormalized_marginals[labels, nodes] += np.exp(
            crf.node_weights[labels, nodes].sum() + edge_score
        )
    actual = crf.marginals(
        skip_chain.Graph(nodes[None], np.full(5, skip_chain.UNLABELLED), edges)
    )
    assert np.allclose(
        actual,
        unnormalized_marginals / unnormalized_marginals.sum(axis=0),
        atol=tolerance,
    )
