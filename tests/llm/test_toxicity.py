"""Tests for the toxicity classifier: FTRL updates, feature extraction and holdout accuracy.

The "insults" are harmless placeholders invented for these tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from factmill.llm import frames, toxicity
from factmill.llm.arrays import RaggedArray
from factmill.llm.toxicity import Ftrl, drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
# A unigram, a bigram and a skip-gram. The words in each pair are non-toxic on their own.
INSULTS = ["grobnik", "wet sock", "utter {} turnip"]
HARMLESS = ["sock wet", "turnip {} utter", "utter", "wet", "sock", "turnip"]


def example(number: int) -> tuple[str, int]:
    rng = random.Random(number)
    is_toxic = number % 4 == 0
    phrase = rng.choice(INSULTS if is_toxic else HARMLESS).format(
        generate_text(number, 1)
    )
    return (
        f"{generate_text(number, rng.randrange(80))} {phrase} {generate_text(-number, 20)}",
        int(is_toxic),
    )


def fit(spark, n_examples=600, partitions=2, **options):
    texts, labels = zip(*map(example, range(n_examples)))
    invalid_labels = [(None, 1), (1, None), (10**6, 1)]
    return fit_toxicity_model(
        add_conflicting_columns(
            documents(spark, texts), "label", "features"
        ).repartition(partitions),
        table(spark, LABEL_SCHEMA, [*enumerate(labels), *invalid_labels]),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_single_ftrl_update_matches_published_formula():
    optimizer = Ftrl(alpha=2.0, beta=1.0, l1=0.5, l2=0.1, epochs=1)
    example = RaggedArray.of_lengths(np.array([0, 1]), [2])
    weights = optimizer.fit(example, np.array([1.0]), np.array([4.0, 0.5, 9.0]))
    assert weights.tolist() == pytest.approx(
        [1.5 / (3 / 2 + 0.1), 0, 0, 0.5 / (1.5 / 2 + 0.1)]
    )


def test_dropout_learns_rare_feature_that_always_cooccurs_with_common_feature():
    rows = [[0]] * 60 + [[0, 1]] * 6 + [[]] * 400
    examples = RaggedArray.of_lists(pa.array(rows))
    labels = np.array([bool(row) for row in rows], float)

    def score_rare_feature(optimizer: Ftrl) -> float:
        _, rare_weight, intercept = optimizer.fit(
            examples, labels, np.array([6.0, 2.0])
        )
        return 1 / (1 + math.exp(-2.0 * rare_weight - intercept))

    assert (
        score_rare_feature(Ftrl()) < 0.1
        and score_rare_feature(Ftrl(dropout=0.5)) > toxicity.THRESHOLD
    )


def test_extracts_distinct_unigrams_stems_bigrams_and_skip_grams():
    texts = ["a b c d e", "A, b!", "", "abcdefg abcdeXY", "a a a a a a"]
    actual = toxicity._extract_distinct_features(pa.array(texts)).to_pylist()
    assert [len(features) for features in actual] == [5 + 4 + 3 + 2, 3, 0, 4, 4]
    assert set(actual[1]) < set(actual[0])


def test_model_is_sparse_and_accurate_on_holdout_set(spark, model):
    texts, labels = zip(*map(example, range(1000, 1400)))
    predicted = collect_sorted_tuples(
        score_toxicity(documents(spark, texts), model), "doc_id", "predicted"
    )
    assert sum(labels[doc_id] != label for doc_id, label in predicted) <= 4
    assert len(model.weights) < 40


def test_detects_single_insult_at_end_of_long_text(spark, model):
    docs = documents(
        spark, [generate_text(1, 200_000), generate_text(1, 200_000) + " GROBNIK!"]
    )
    assert collect_sorted_tuples(drop_toxic(docs, model), "doc_id") == [(0,)]


def test_edge_case_rows_score_low_and_preserve_columns(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]
    docs = add_conflicting_columns(table(spark, SCHEMA, rows), "score", "predicted")
    scored = collect_sorted_tuples(score_toxicity(docs, model), "score", "predicted")
    assert len(scored) == len(rows) and all(
        0 < score < 0.5 and not is_toxic for score, is_toxic in scored
    )
    assert collect_sorted_tuples(drop_toxic(docs, model)) == collect_sorted_tuples(docs)
    assert collect_sorted_tuples(score_toxicity(table(spark, SCHEMA), model)) == []


def test_model_is_independent_of_join_strategy(strained_spark, model, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_IDS", 0)
    refit_model = fit(strained_spark, partitions=5)
    assert (
        refit_model.intercept == model.intercept
        and (refit_model.weights == model.weights).all()
    )


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([0], 0, 0.3), ([1], 0.7, 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, low, high):
    model = fit_toxicity_model(
        documents(spark, ["a"]), table(spark, LABEL_SCHEMA, enumerate(labels))
    )
    first, second = model.scores(pa.array(["a", "b c"])).to_pylist()
    assert low <= first <= high and math.isclose(first, second)


def test_sampling_caps_each_class_and_keeps_all_minority_rows(spark):
    labels = spark.range(5000).selectExpr("id as doc_id", "id < 7 as label")
    sample = frames.sample_per_class(labels.union(labels), 50)
    assert collect_sorted_tuples(sample.distinct().groupBy("label").count()) == [
        (False, 50),
        (True, 7),
    ]
