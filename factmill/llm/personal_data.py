"""Detects and masks personal data (PII).

A pattern finds candidate spans, a checksum or range check validates them, and context words raise
or lower their scores. Valid spans of the four base kinds are always reported. The additional kinds
are easily confused with ordinary numbers, so they must reach a minimum score.
"""

from __future__ import annotations

import ipaddress
import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, cycle
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import from_arrow_type

from factmill.llm.frames import column, make_text_udf, sanitize_text_column

MIN_SCORE = 0.5

_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 16
_CUE_GAIN, _DOUBT_LOSS = 0.35, 0.3
# Context words suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn item order part serial sku tracking version".split()
)

_EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII.

    ``sign`` is a simple regex used to prefilter batches. It must match any text with such a span.
    """

    kind: str
    sign: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    cues: str

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                left_context = text[max(0, start - _CONTEXT_BEFORE) : start]
                context_words = set(
                    _WORD_PATTERN.findall(
                        f"{left_context} {text[end : end + _CONTEXT_AFTER]}".lower()
                    )
                )
                boost = 0 if context_words.isdisjoint(self.cues.split()) else _CUE_GAIN
                penalty = (
                    0
                    if context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
                    else _DOUBT_LOSS
                )
                yield Span(
                    self.kind,
                    start,
                    end,
                    round(min(self.score + boost - penalty, 1.0), 2),
                )


def passes_luhn(digits: str) -> bool:
    weighted_digits = (
        int(digit) * factor for digit, factor in zip(reversed(digits), cycle((1, 2)))
    )
    return sum(value - 9 if value > 9 else value for value in weighted_digits) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate an IBAN checksum: with the first four characters moved to the end, mod 97 is 1."""
    return (
        int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97 == 1
    )


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def _make_regex_matcher(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _make_grouped_matcher(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a matcher that yields each match, then its space-delimited prefixes, longest first.

    The trailing groups of a match may actually be words that follow the value.
    """
    matcher = _make_regex_matcher(pattern)
    return lambda text: (
        (start, prefix_end)
        for start, end in matcher(text)
        for prefix_end in range(end, start, -1)
        if prefix_end == end or text[prefix_end] == " "
    )


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Find emails by scanning left from each domain. A regex would be quadratic on long words."""
    previous_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > previous_end and text[start - 1] in _EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            previous_end = domain.end()
            yield start, previous_end


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    return 12 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_iban(value: str) -> bool:
    return 15 <= len(account := value.replace(" ", "")) <= 34 and passes_mod_97(account)


def _is_social_security_number(value: str) -> bool:
    area, group, serial = re.split("[ -]", value)
    return (
        area not in ("000", "666")
        and area < "900"
        and group != "00"
        and serial != "0000"
    )


def _is_routing_number(value: str) -> bool:
    checksum = sum(
        int(digit) * weight for digit, weight in zip(value, cycle((3, 7, 1)))
    )
    return checksum > 0 and checksum % 10 == 0


_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_IP_CONTEXT_WORDS = "address client host ip ipv login"

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        _find_email_spans,
        bool,
        0.85,
        "contact correo courriel email mail write",
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        _make_regex_matcher(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
        _is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        "([0-9][ -]?){12}",
        _make_regex_matcher(r"[0-9](?:[ -]?[0-9])+"),
        _is_card,
        0.65,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        _make_regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
        0.65,
        _PHONE_CONTEXT_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)

ADDITIONAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _make_grouped_matcher(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _is_iban,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    # The base recognizer rejects a card number adjacent to other digits, such as its expiry date.
    Recognizer(
        "embedded_card",
        "([0-9][ -]?){17}",
        _make_regex_matcher(r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b"),
        _is_card,
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "national_phone",
        "[0-9]{3}[ .-][0-9]{4}|0[1-9]([ ./-]?[0-9]){7}",
        _make_regex_matcher(
            r"(?<![\w.+-])(?:(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}"
            r"|0[1-9](?:[ ./-]?[0-9]){7,10})(?![\w-])"
        ),
        bool,
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        "[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        _make_regex_matcher(r"(?<![\w-])[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.4,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "routing_number",
        "[0-9]{9}",
        _make_regex_matcher(r"(?<![\w.+-])[0-9]{9}(?![\w-])"),
        _is_routing_number,
        0.3,
        "aba routing rtn",
    ),
    Recognizer(
        "ipv6",
        ":[0-9A-Fa-f]{0,4}:",
        _make_regex_matcher(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
        ),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame, min_score: float = MIN_SCORE, *, text_col: str = "text"
) -> DataFrame:
    """Add ``spans``, an array of (kind, start, end, score) sorted by start, then recognizer order.

    Within a base kind, matches are leftmost and non-overlapping, and a match that fails validation
    is dropped without checking its substrings. Spans of different kinds may overlap, but a span of
    an additional kind is dropped if another span contains it. Null or empty text has no spans.
    """
    batch_fn = partial(_find_spans_batch, min_score=min_score)
    find_udf = make_text_udf(
        docs.sparkSession, batch_fn, from_arrow_type(_SPANS_ARROW_TYPE).simpleString()
    )
    return docs.withColumn("spans", find_udf(sanitize_text_column(text_col)))


def mask_personal_data(
    docs: DataFrame, min_score: float = MIN_SCORE, *, text_col: str = "text"
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a mask naming its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one mask, named after the first. Text without spans, null
    text and all other columns are left unchanged.
    """
    mask_udf = make_text_udf(
        docs.sparkSession, partial(_mask_text_batch, min_score=min_score), "string"
    )
    return docs.withColumn(
        text_col, coalesce(mask_udf(sanitize_text_column(text_col)), column(text_col))
    )


def _find_spans_batch(texts: pa.Array, min_score: float) -> pa.Array:
    spans_by_row: list[list[Span]] = [[]] * len(texts)
    for row_index, _, spans in _scan(texts, min_score):
        spans_by_row[row_index] = spans
    return pa.array(spans_by_row, _SPANS_ARROW_TYPE)


def _mask_text_batch(texts: pa.Array, min_score: float) -> pa.Array:
    masked: list[str | None] = [None] * len(texts)
    for row_index, text, spans in _scan(texts, min_score):
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        masked[row_index] = "".join([*parts, text[cursor:]])
    return pa.array(masked, pa.string())


def _scan(texts: pa.Array, min_score: float) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield (row index, text, spans) for each text with at least one span."""
    recognizers = BASE_RECOGNIZERS + ADDITIONAL_RECOGNIZERS
    prefilter_pattern = "|".join(recognizer.sign for recognizer in recognizers)
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter_pattern))
    candidate_texts = texts.take(row_indices)
    prefilter_masks = [
        pc.match_substring_regex(candidate_texts, rec.sign).to_pylist()
        for rec in recognizers
    ]
    for row_index, text, *prefilter_hits in zip(
        row_indices.to_pylist(), candidate_texts.to_pylist(), *prefilter_masks
    ):
        spans: list[Span] = []
        for recognizer in (
            rec for rec, is_hit in zip(recognizers, prefilter_hits) if is_hit
        ):
            new_spans = recognizer.spans(text)
            if recognizer.kind not in BASE_KINDS:
                new_spans = _drop_contained_spans(
                    spans, (span for span in new_spans if span.score >= min_score)
                )
            spans = sorted([*spans, *new_spans], key=lambda span: span.start)
        if spans:
            yield row_index, text, spans


def _drop_contained_spans(
    existing_spans: list[Span], candidates: Iterable[Span]
) -> Iterator[Span]:
    """Yield candidates not contained in an existing span or an earlier candidate.

    Both inputs must be sorted by start offset.
    """
    starts = [span.start for span in existing_spans]
    prefix_max_ends = [0, *accumulate((span.end for span in existing_spans), max)]
    previous_end = 0
    for span in candidates:
        if span.end > max(
            previous_end, prefix_max_ends[bisect_right(starts, span.start)]
        ):
            previous_end = span.end
            yield span
