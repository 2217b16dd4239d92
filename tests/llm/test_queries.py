"""Tests for the built-in corpus queries on the provided tables."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from factmill.llm import queries
from tests.support import assert_matches_sql, run_sql, collect_sorted_tuples


@pytest.mark.parametrize(
    "query, sql, unstated",
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL, []),
        (queries.quality_verdicts, queries.BASE_QUALITY_SQL, ["kept", "quality_score"]),
    ],
    ids=["nearest_vectors", "quality_verdicts"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql, unstated):
    assert_matches_sql(query(spark, small_dir).drop(*unstated), small_dir, sql)


def test_quality_verdicts_match_labels(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    labeled_df = queries.quality_verdicts(spark, medium_dir).join(labels, "doc_id")
    assert set(
        collect_sorted_tuples(labeled_df, "kept = (quality = 1 and not base_failed)")
    ) == {(True,)}


def test_toxicity_predictions_are_accurate_on_holdout_set(spark, medium_dir):
    labels = dict(
        collect_sorted_tuples(run_sql(medium_dir, "select doc_id, toxic from labels"))
    )
    scores = collect_sorted_tuples(queries.query_toxicity_scores(spark, medium_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, *_ in scores
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) >= 2 * outcomes.count(
        (1, 0)
    )


def test_language_predictions_are_accurate_on_holdout_set(spark, medium_dir):
    labels = dict(
        collect_sorted_tuples(run_sql(medium_dir, "select doc_id, lang from documents"))
    )
    predictions = collect_sorted_tuples(
        queries.query_document_languages(spark, medium_dir).filter("held_out")
    )
    assert (
        sum(labels[doc_id] == language for doc_id, _, language, *_ in predictions)
        >= 0.98 * len(predictions)
        > 0
    )


def test_packed_and_stored_tokens_cover_every_document(spark, small_dir):
    ids = collect_sorted_tuples(run_sql(small_dir, "select doc_id from documents"))
    pieces = queries.query_packed_sequences(spark, small_dir).toArrow()
    assert sorted(set(zip(pieces["doc_id"].to_pylist()))) == ids
    assert len(pieces["sequence_id"].unique()) == -(
        -sum(pieces["length"].to_pylist()) // 4096
    )
    stored = collect_sorted_tuples(queries.query_stored_tokens(spark, small_dir))
    assert [row[:1] for row in stored] == ids
    assert [start for _, start, *_ in stored] == [
        0,
        *(row[1] + row[2] for row in stored[:-1]),
    ]


def test_sentencepiece_ids_round_trip(spark, small_dir):
    assert set(
        collect_sorted_tuples(
            queries.query_sentencepiece_ids(spark, small_dir), "round_trip"
        )
    ) == {(True,)}


def test_page_texts_exclude_markup_and_footers(spark, small_dir):
    for *_, text, n_chars in collect_sorted_tuples(
        queries.query_page_texts(spark, small_dir)
    ):
        assert 0 < len(text) == n_chars and "</" not in text and "©" not in text


def test_pii_counts_and_digests_match_spans(spark, small_dir):
    rows = collect_sorted_tuples(queries.query_pii_spans(spark, small_dir))
    assert any(spans for *_, spans in rows)
    for _, *counts, digest, spans in rows:
        assert counts == [
            spans.count(f"{kind}:") for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(spans.encode()).hexdigest()
