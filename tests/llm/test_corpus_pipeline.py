"""Tests the pipeline on a corpus with known cases. The toxic word and email address are fake."""

from __future__ import annotations

import pytest

import corpus_pipeline
from factmill.sources.scratch import stage
from tests.llm.samples import generate_text, add_conflicting_columns
from tests.support import table, collect_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

LONG_TEXT = generate_text(90, 30_000, " ".join("abcdefghijklmnop"))
CLEAN_DOCS = {n: generate_text(n, 150) for n in range(90)} | {90: LONG_TEXT}
PII_DOCS = {100: f"{generate_text(100, 150)} jo@example.com"}
DUPLICATE_DOCS = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1].replace(" ", "  ")}
TOXIC_DOCS = {n: f"{generate_text(n, 150)} grobnik" for n in range(300, 330)}
LOW_QUALITY_DOCS = {
    400: None,
    401: "",
    402: "again and " * 80,
    403: generate_text(403, 150).replace(" ", " | "),
}
ALL_DOCS = CLEAN_DOCS | PII_DOCS | DUPLICATE_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, text, None, None, len(text) if text else None)
        for n, text in ALL_DOCS.items()
    ]
    labels = [
        (n, int(n not in LOW_QUALITY_DOCS), int(n in TOXIC_DOCS))
        for n in ALL_DOCS
        if n % 7
    ]
    table(spark, SCHEMA, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = add_conflicting_columns(
        docs.union(docs.filter("doc_id = 5")), "kept", "score", "spans", "ids"
    )
    masked = {100: PII_DOCS[100].replace("jo@example.com", "[EMAIL]")}
    expected_by_stage = [
        [
            *(CLEAN_DOCS | PII_DOCS | DUPLICATE_DOCS | TOXIC_DOCS).items(),
            (5, CLEAN_DOCS[5]),
        ],
        [*(CLEAN_DOCS | PII_DOCS | DUPLICATE_DOCS).items(), (5, CLEAN_DOCS[5])],
        (CLEAN_DOCS | PII_DOCS).items(),
        (CLEAN_DOCS | masked).items(),
    ]
    for (_, stage_fn), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        input_dtypes = docs.dtypes
        docs = stage(stage_fn(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        actual = collect_sorted_tuples(docs, "doc_id", "n_chars", "text")
        assert actual == collect_sorted_tuples(
            (n, len(text), text) for n, text in expected
        )


def test_full_pipeline_packs_retained_documents(spark, data_dir):
    packed_rows = collect_sorted_tuples(corpus_pipeline.run(spark, data_dir), "doc_id")
    assert {doc_id for (doc_id,) in packed_rows} == {*CLEAN_DOCS, *PII_DOCS}


def test_every_stage_handles_empty_input(spark, data_dir):
    for _, stage_fn in corpus_pipeline.STAGES:
        assert (
            collect_sorted_tuples(stage_fn(spark, table(spark, SCHEMA), data_dir)) == []
        )
