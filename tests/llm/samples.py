"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "  spaces   and\n\n\nlines \n around\t\ttabs  ",
    "it's we'll don't 'quoted' x's. 3.14, 1,000!? (a) [b]",
    "naïve ÉCOLE straße İstanbul ΣΟΦΟΣ é a  b   c \u0085 d",
    "日本語のテキスト、句読点。 🙂🙂 \U0001d49c \x00 nul \x1f unit",
    "a  <|endoftext|> b<|startoftext|>  c <s> </s>",
    "1234567890 !!! ### ---",
    "x" * 3000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha po vel ni dor"
) -> str:
    """Generate sentences of synthetic words, with short words frequent as in natural language."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.choice([1, 2, 2, 3])))
        + rng.choices(["", ",", ".", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ids starting at 0."""
    return table(spark, SCHEMA, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns containing their own names, to test collisions with an operator's columns."""
    return df.selectExpr("*", *(f"'{name}' as `{name}`" for name in names))
