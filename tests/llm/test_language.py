"""Tests language identification on synthetic languages, using held-out accuracy."""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest

from factmill.llm.language import Vectorizer, fit_language_model, identify_language
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string"
# The third language is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ka lo mi ren tu sha po vel"),
    ("bb", "ka lo gri bast ou eth wy zin"),
    ("cc", "jo če ža lju dnik vo"),
    ("cc", "јо че жа љу дник во"),
]


def make_labeled_docs(start_id: int, count: int, words: int = 60) -> list[tuple]:
    doc_languages = zip(range(start_id, start_id + count), cycle(LANGUAGE_SYLLABLES))
    return [
        (n, generate_text(n, words, syllables), language)
        for n, (language, syllables) in doc_languages
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "ka lo", "aa"),
        (900, None, "aa"),
        (901, "42", "zz"),
        (902, "ka", None),
    ]
    train_df = add_conflicting_columns(
        table(spark, SCHEMA, make_labeled_docs(0, 200) * 2 + edge_cases),
        "label",
        "vector",
    )
    return fit_language_model(train_df, max_examples_per_language=40)


def test_vectorizer_counts_ngrams_within_padded_words():
    counts = Vectorizer(np.ones(1 << 16, np.float32)).counts(
        pa.array(["Ab, ab", "", "b"])
    )
    assert sorted(counts[0][counts[0] > 0]) == [2] * len(
        ["a", "b", " a", "ab", "b ", " ab", "ab "]
    )
    assert counts.sum(axis=1).tolist() == [14, 0, 4]


def test_identifies_language_of_held_out_texts_in_either_script(spark, model):
    docs = table(
        spark,
        SCHEMA,
        make_labeled_docs(1000, 80) + make_labeled_docs(2000, 4, words=60_000),
    )
    actual = collect_sorted_tuples(
        identify_language(docs, model), "lang = lang_pred", "rejected", "score > 0.8"
    )
    assert actual == [(True, False, True)] * 84
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("cc") > 1
    )


def test_rejects_unknown_language_but_predicts_nearest_match(spark, model):
    docs = documents(spark, [generate_text(1, 60, "qua fyx uum crè ddw hæ")])
    ((language, rejected),) = collect_sorted_tuples(
        identify_language(docs, model), "lang_pred", "rejected"
    )
    assert rejected and language in model.languages


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "score", "lang_pred"
    )
    actual = collect_sorted_tuples(
        identify_language(docs, model), "doc_id", "text", "lang_pred", "score"
    )
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS)
    for _, text, language, score in actual:
        assert (language == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (language != "und")


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_df = table(spark, SCHEMA)
    model = fit_language_model(empty_df)
    assert collect_sorted_tuples(
        identify_language(documents(spark, ["ka"]), model)
    ) == [(0, "ka", "und", 0, True)]
    assert collect_sorted_tuples(identify_language(empty_df, model)) == []
