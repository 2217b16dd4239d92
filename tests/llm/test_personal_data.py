"""Tests for PII detection and masking. All identifiers are synthetic or published test values."""

from __future__ import annotations

import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factmill.llm import personal_data
from factmill.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples

CARD_NUMBER = "4111 1111 1111 1111"


def spans(text: str) -> list[dict]:
    return personal_data._find_spans_batch(
        pa.array([text]), personal_data.MIN_SCORE
    ).to_pylist()[0]


def find_pii(text: str) -> list[tuple[str, str]]:
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans(text)]


def reference_base_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2]) + sum(sum(divmod(2 * n, 10)) for n in digits[-2::-2])
        ) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 12 <= len(extract_digits(v)) <= 19
            and is_luhn_valid(extract_digits(v)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [(BASE_KINDS[kind], start, end) for start, kind, end in matches]


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [*"@._+-( é🙂٣a0", "a@b.c", "1.2", ".256", "0000", "+1 555", CARD_NUMBER]
        )
    )
)
def test_base_spans_match_reference_regexes(parts):
    text = "".join(parts)
    base_spans = [
        (s["kind"], s["start"], s["end"])
        for s in spans(text)
        if s["kind"] in BASE_KINDS
    ]
    assert base_spans == reference_base_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pay GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("BE68 5390 0754 7034 BIC X", [("iban", "BE68 5390 0754 7034")]),
        ("pay GB83 WEST 1234 5698 7654 32.", []),
        ("4111 1111 1111 1112", []),
        (f"visa {CARD_NUMBER} 12 25", [("embedded_card", CARD_NUMBER)]),
        (f"figures {CARD_NUMBER} 12 25", []),
        (f"visa {CARD_NUMBER}", [("card", CARD_NUMBER)]),
        ("SSN: 219-09-9999", [("ssn", "219-09-9999")]),
        ("SSN: 666-09-9999 or just, far from any telling word at all, 219-09-9999", []),
        ("call (202) 555-0143", [("national_phone", "(202) 555-0143")]),
        ("call about order 202-555-0143", []),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("routing 123456780, not 123456781", [("routing_number", "123456780")]),
        ("at 12:30:45 from 2001:db8::8a2e:7334", [("ipv6", "2001:db8::8a2e:7334")]),
    ],
)
def test_detection_uses_checksums_and_context(text, expected):
    assert find_pii(text) == expected


def test_context_adjusts_score_without_dropping_base_span():
    scores = [
        spans(f"{word} 192.0.2.1")[0]["score"] for word in ("version", "see", "host")
    ]
    assert scores == [0.3, 0.6, 0.95]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "@a", "+1", "1 ", "a@b.c ", "AB12 ", "a:"]
)
def test_pathological_text_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    spans(unit * 50_000 + ".1.1.1 @ +1")
    assert time.process_time() - start_time < 5


def test_masks_pii_and_leaves_clean_text_unchanged(spark):
    long_text = generate_text(0, 200_000)
    masked_by_text = {
        f"🙂 jo@example.com, {CARD_NUMBER}": "🙂 [EMAIL], [CARD]",
        "+1 202.55.50.143!": "[PHONE]!",
        f"{long_text} 192.0.2.1": f"{long_text} [IP]",
    }
    texts = [*EDGE_CASE_TEXTS, *masked_by_text, *masked_by_text]
    docs = add_conflicting_columns(
        table(spark, SCHEMA, [(None, text) for text in texts]), "spans"
    )
    expected = [(None, masked_by_text.get(text, text), "spans") for text in texts]
    assert collect_sorted_tuples(mask_personal_data(docs)) == collect_sorted_tuples(
        expected
    )
    starts = collect_sorted_tuples(
        find_personal_data(docs).selectExpr("explode_outer(spans.start)")
    )
    assert starts == collect_sorted_tuples(
        zip([None] * len(EDGE_CASE_TEXTS) + [2, 18, 0, 3, len(long_text) + 1] * 2)
    )
    assert collect_sorted_tuples(mask_personal_data(table(spark, SCHEMA))) == []
