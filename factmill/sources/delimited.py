"""Strict parsing of delimited text exports that retains malformed lines for quarantine.

Spark's CSV reader drops empty lines and accepts loosely formatted values such as ``2020-7-4``.
Neither is acceptable when every line of an export must be accounted for.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, get, isnull, size, split, when

LINE_TEXT = "line_text"
LINE_PROBLEM = "line_problem"


@dataclass(frozen=True)
class Field:
    """A delimited field. Its text must fully match ``pattern`` and be castable to ``data_type``."""

    name: str
    data_type: str = "string"
    pattern: str | None = None

    def read(self, text: Column) -> Column:
        value = text.try_cast(self.data_type)
        return (
            when(text.rlike(rf"(?s)\A(?:{self.pattern})\z"), value)
            if self.pattern
            else value
        )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all UTF-8 text files in a folder into one ``line_text`` row per line."""
    return spark.read.schema(f"{LINE_TEXT} string").text(folder)


def split_lines(df: DataFrame, column: str) -> DataFrame:
    """Explode a text column into ``line_text`` rows, using the text reader's line separators."""
    return df.select(explode(split(column, r"\r\n|\r|\n")).alias(LINE_TEXT))


def parse_lines(
    lines_df: DataFrame, fields: Sequence[Field], separator: str
) -> DataFrame:
    """Parse unquoted delimited lines into typed columns.

    Each line yields one row, with its original text and a ``line_problem`` that is null if valid.
    """
    parts = col("_parts")
    parsed_df = lines_df.withColumn(
        "_parts", split(LINE_TEXT, rf"\Q{separator}\E")
    ).withColumns(
        {
            field.name: field.read(get(parts, index))
            for index, field in enumerate(fields)
        }
    )
    parse_error = coalesce(
        when(size(parts) != len(fields), "wrong_field_count"),
        *(when(isnull(field.name), f"bad_{field.name}") for field in fields),
    )
    return parsed_df.withColumn(LINE_PROBLEM, parse_error).drop("_parts")
