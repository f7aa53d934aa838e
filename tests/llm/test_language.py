from random import Random

import pyarrow as pa
import pytest

from plantroom.llm import language
from tests.llm.corpus import (
    to_multiset,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TYPES = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}

# Use 11 synthetic languages so that the filters' per-language bits span more than one byte.
SYLLABLES = {
    f"l{lang_index:02d}": " ".join(
        "".join(Random(lang_index * 99 + i).choices("abcdeéilmnorstuñ", k=2))
        for i in range(14)
    )
    for lang_index in range(11)
}


def make_labelled_rows(start_id, num_rows, num_words):
    labels = list(SYLLABLES)
    return [
        (
            doc_id,
            generate_text(doc_id, num_words, SYLLABLES[labels[doc_id % 11]]),
            labels[doc_id % 11],
        )
        for doc_id in range(start_id, start_id + num_rows)
    ]


@pytest.fixture(scope="module")
def training(spark):
    mislabelled = [
        (doc_id, text, "l00") for doc_id, text, _ in make_labelled_rows(1000, 11, 100)
    ]
    unlabelled = [(1, "ζζζ ζζζζ " * 99, None), (None, None, "l01")]
    return with_conflicting_columns(
        make_df(
            spark, make_labelled_rows(0, 330, 100) + mislabelled + unlabelled, **TYPES
        )
    )


@pytest.fixture(scope="module")
def filters(training):
    return language.fit_language_filters(training)


def test_identifies_held_out_texts_regardless_of_case_or_label(spark, filters):
    rows = make_labelled_rows(2000, 220, 12)
    uppercase_df = make_df(
        spark,
        [(doc_id, f"{text.upper()}!! 12", "l05") for doc_id, text, _ in rows],
        **TYPES,
    )
    actual = language.identify_languages(uppercase_df, filters).collect()
    assert to_multiset((row.doc_id, row.lang_pred) for row in actual) == to_multiset(
        (doc_id, lang) for doc_id, _, lang in rows
    )
    assert all(0.5 < row.score <= 1 for row in actual)


def test_handles_edge_case_rows(spark, filters):
    docs = with_conflicting_columns(
        make_df(spark, [(1, "123 ?!"), (2, "ζζζ"), *make_edge_case_rows()])
    )
    actual = language.identify_languages(docs, filters).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in actual}
    assert len(actual) == len(make_edge_case_rows()) + 2 and all(
        0 <= row.score <= 1 for row in actual
    )
    assert {predictions[doc_id] for doc_id in (1, 9001, 9002, 9003)} == {("und", 0)}
    assert predictions[2] == ("l00", 0)


def test_prediction_uses_full_text_and_is_independent_of_batch(filters):
    texts = [
        generate_text(1, 15_000, SYLLABLES["l03"])
        + " "
        + generate_text(2, 25_000, SYLLABLES["l09"]),
        "a",
        "",
        generate_text(3, 9, SYLLABLES["l02"]),
    ]
    batch_predictions = filters.predict(pa.array(texts)).to_pylist()
    assert batch_predictions == [
        filters.predict(pa.array([text]))[0].as_py() for text in texts
    ]
    assert batch_predictions[0]["lang_pred"] == "l09"


def test_score_corrects_for_filter_false_positives(training):
    undersized_filters = language.fit_language_filters(training, slot_bits=11)
    cyrillic_text = "".join(Random(0).choices("абвгдежзиклмнопрстуфхцчшщ ", k=20_000))
    assert undersized_filters.false_positive_rates[:11].min() > 0.25
    assert (
        undersized_filters.predict(pa.array([cyrillic_text]))[0]["score"].as_py() < 0.2
    )


def test_filter_by_language_returns_matching_rows_unchanged(spark, filters):
    rows = make_labelled_rows(3000, 22, 30)
    docs = with_conflicting_columns(
        make_df(spark, [*rows, (1, None, "l00"), (2, "ζζζ", "l00")], **TYPES)
    )
    assert language.filter_by_language(docs, filters).columns == docs.columns
    assert to_multiset(
        language.filter_by_language(docs, filters).select(*TYPES)
    ) == to_multiset(rows)
    assert to_multiset(
        language.filter_by_language(docs, filters, ("l04",)).select("lang", "score")
    ) == {("l04", "mine"): 2}


def test_empty_input_fits_no_languages_and_returns_no_rows(spark):
    empty_df = make_df(spark, [], **TYPES)
    empty_filters = language.fit_language_filters(empty_df)
    assert not language.identify_languages(empty_df, empty_filters).collect()
    assert empty_filters.predict(pa.array(["some text"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
