import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count

from mixwell.llm import language_id
from mixwell.llm.ftrl import Ftrl, SparseRows, fit_temperature, log_softmax
from mixwell.llm.samples import ROW_CHARACTERS, sample_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    prose,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
TEXTS_WITHOUT_LETTERS = [None, "", " \n", "12 34!", "😀 ²"]


@pytest.fixture(scope="module")
def training_rows() -> list[tuple]:
    rng = random.Random(1)
    langs = ["en"] * 150 + ["de"] * 30 + ["fr"] * 30 + ["ru"] * 8
    rows = [
        (i, prose(rng, rng.randint(5, 200), lang), lang) for i, lang in enumerate(langs)
    ]
    return (
        rows + [rows[0]] * 100 + [(None, None, "xx"), (None, prose(rng, 9, "de"), None)]
    )


@pytest.fixture(scope="module")
def model(spark, training_rows) -> language_id.LanguageModel:
    return language_id.fit_language_model(
        with_conflicting_columns(table(spark, training_rows, SCHEMA))
    )


def test_identifies_language_of_short_and_long_held_out_texts(spark, model):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 25
    rows = [
        (i, prose(rng, 8 if i else 300_000, lang).upper())
        for i, lang in enumerate(langs)
    ]
    predictions = collect_sorted_tuples(
        language_id.identify_languages(documents(spark, rows), model)
    )
    assert model.languages == ("de", "en", "fr", "ru")
    assert [predicted_lang for _, predicted_lang, _ in sorted(predictions)] == langs
    assert all(0.5 < score <= 1 for *_, score in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*enumerate(TEXTS_WITHOUT_LETTERS), *EDGE_CASE_ROWS]
    predictions = collect_sorted_tuples(
        language_id.identify_languages(documents(spark, rows), model)
    )
    assert len(predictions) == len(rows)
    undetermined_ids = {
        doc_id for doc_id, *prediction in predictions if prediction == ["und", 0.0]
    }
    assert undetermined_ids == {0, 1, 2, 3, 4, 9001, 9002, 9003, None}


def test_unknown_scripts_are_rejected(spark, model):
    valid_row = (None, prose(random.Random(3), 40, "fr"))
    rows = [
        *enumerate([*TEXTS_WITHOUT_LETTERS, "καλημέρα σας φίλοι μου"]),
        valid_row,
        valid_row,
    ]
    filtered_df = language_id.filter_by_language_score(documents(spark, rows), model)
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        documents(spark, [valid_row, valid_row])
    )


def test_model_is_independent_of_row_order(spark, model, training_rows):
    refitted_model = language_id.fit_language_model(
        table(spark, training_rows[::-1], SCHEMA, parts=5)
    )
    assert np.array_equal(refitted_model.weights, model.weights)
    assert refitted_model.temperature == model.temperature


def test_empty_table(spark):
    empty_df = table(spark, [], SCHEMA)
    model = language_id.fit_language_model(empty_df)
    assert language_id.identify_languages(empty_df, model).collect() == []
    docs_df = documents(spark, [(1, "text"), (2, "123")])
    assert collect_sorted_tuples(language_id.identify_languages(docs_df, model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert language_id.filter_by_language_score(docs_df, model).count() == 1


def test_sample_is_bounded_and_includes_every_label(spark):
    rows = [("many", f"text {i}") for i in range(3000)] + [("one", "x" * 50_000)]
    sample_df = sample_texts(
        table(spark, rows, "label string, text string"), 20_000, max_labels=2
    )
    label_counts = dict(
        collect_sorted_tuples(sample_df.groupBy("label").agg(count("*")))
    )
    assert label_counts["one"] == 1
    assert 20 < label_counts["many"] <= 10_000 / ROW_CHARACTERS


def test_elastic_net_zeroes_weights_of_uninformative_features():
    rng = np.random.default_rng(4)
    labels = rng.integers(3, size=600)
    columns = np.stack([labels, rng.integers(3, 200, size=600)], axis=1).ravel()
    features = SparseRows(np.arange(0, 1201, 2), columns, np.ones(1200))
    weights = Ftrl(l1=3.0).fit(features, labels, (3, 200))
    assert np.array_equal(features.logits(weights).argmax(axis=1), labels)
    assert not weights[:, 3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    logits = rng.normal(size=(5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_fit_does_not_copy_entire_sample(spark):
    # Synthetic texts of random letters, so nearly every n-gram is a distinct feature.
    rng = random.Random(5)
    alphabets = {"en": "abcdefghijklmnopqrstuvwxyz", "ru": "абвгдежзиклмноп"}
    rows = [
        ("".join(rng.choices(letters, k=1000)), lang)
        for lang, letters in alphabets.items()
        for _ in range(2000)
    ]
    training_df = table(spark, rows, "text string, lang string")
    sample_bytes = 8 * len(
        language_id._count_ngrams(pa.array(text for text, _ in rows)).columns
    )
    tracemalloc.start()
    try:
        model = language_id.fit_language_model(training_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * sample_bytes
    assert training_df.filter(model.guess()["lang_pred"] != training_df.lang).isEmpty()
