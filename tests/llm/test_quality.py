"""Tests for quality counts against a Python reference, and for likelihood-ratio filtering."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from factmill.llm.quality import (
    QualityModel,
    QualityRules,
    drop_low_quality,
    fit_quality_model,
    evaluate_quality,
)
from factmill.sources.scratch import stage
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, table, collect_sorted_tuples

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
NEUTRAL_MODEL = QualityModel((0, 0))


def reference_counts(text: str) -> tuple:
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text)
    lines = [line for line in text.split("\n") if word_re.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    unique = [f"w{n}" for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a\na\r\na\n \n \na",
        generate_text(0, 100_000),
        "a " * 50_000,
    ]
    texts += [
        " ".join(words)
        for words in (unique[:49], unique[:50], unique[:75] + unique[:25])
    ]
    texts += ["".join(rng.choices("ab#  \n", k=rng.randrange(200))) for _ in range(200)]
    quality_df = evaluate_quality(documents(spark, texts), NEUTRAL_MODEL)
    expected = [(n, *reference_counts(text or "")) for n, text in enumerate(texts)]
    assert collect_sorted_tuples(quality_df, "doc_id", *COUNT_COLUMNS) == expected


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about 20 pairs collide on 32 bits of their hashes.
    docs = stage(documents(spark, [" ".join(f"w{n}" for n in range(400_000))]))
    assert collect_sorted_tuples(
        evaluate_quality(docs, NEUTRAL_MODEL), "n_words", "n_repeat_words"
    ) == [(400_000, 0)]


def test_score_is_mean_smoothed_log_ratio(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *zip(tokens, [*tokens[1:], None])]

    texts = ["a b, a", "a b", "c## b## c##"]
    raw, target = (
        Counter(n for text in corpus for n in extract_ngrams(text))
        for corpus in (texts, texts[:2])
    )
    scale = target.total() / raw.total()
    log_ratios = [
        [math.log((target[n] + 1) / (raw[n] * scale + 1)) for n in extract_ngrams(t)]
        for t in texts
    ]
    docs = documents(spark, texts)
    quality_df = evaluate_quality(
        docs, fit_quality_model(docs, docs.where("doc_id < 2"))
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(quality_df, "doc_id", "quality_score")
    ]
    assert scores == pytest.approx(
        [sum(ratios) / len(ratios) for ratios in log_ratios], abs=1e-4
    )


def test_drops_noisy_text_and_keeps_clean_text_in_or_outside_trusted_set(spark):
    # The noisy samples are deliberately corrupted versions of clean text.
    noisy_texts = [
        generate_text(n, 90).replace(" ", sep)
        for n in range(10)
        for sep in (" | ", "### ")
    ]
    docs = stage(
        documents(
            spark,
            [
                *(generate_text(n, 120) for n in range(100)),
                *noisy_texts,
                None,
                "too short",
            ],
        )
    )
    model = fit_quality_model(docs, docs.where("doc_id < 40"))
    filtered_df = drop_low_quality(docs, model)
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(docs)[:100]
    keep_flags = collect_sorted_tuples(evaluate_quality(docs, model), "doc_id", "kept")
    assert keep_flags == [(n, n < 100) for n in range(122)]
    plan = get_physical_plan(filtered_df)
    assert not re.search("Python|Pandas|InArrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 2


@pytest.mark.parametrize("corpus", [[], ["some words"]])
def test_empty_trusted_set_yields_zero_log_ratios(spark, corpus):
    assert not any(
        fit_quality_model(documents(spark, corpus), table(spark, SCHEMA)).log_ratios
    )


def test_handles_conflicting_columns_duplicate_rows_and_score_at_threshold(spark):
    rows = [(None, "a b"), (None, "a b"), (1, None)]
    docs = add_conflicting_columns(
        table(spark, SCHEMA, rows), "kept", "_part0", "_KEPT0", "a.b"
    )
    rules = QualityRules(min_words=1, min_score=0.0)
    assert (
        collect_sorted_tuples(drop_low_quality(docs, NEUTRAL_MODEL, rules))
        == collect_sorted_tuples(docs)[:2]
    )
    actual = collect_sorted_tuples(
        evaluate_quality(docs, NEUTRAL_MODEL, rules), "doc_id", "kept", "_part0"
    )
    assert actual == [
        (None, True, "_part0"),
        (None, True, "_part0"),
        (1, False, "_part0"),
    ]
    assert (
        collect_sorted_tuples(evaluate_quality(table(spark, SCHEMA), NEUTRAL_MODEL))
        == []
    )
