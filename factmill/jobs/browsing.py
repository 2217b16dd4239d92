"""Jobs for exploring a raw table before writing a recipe for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factmill.functions.expressions import NamedExpressions
from factmill.functions.types import normalize_types
from factmill.jobs.workspace import get_raw_tables
from factmill.operators.columns import project, select_from

CALL_EXTRACT_COLUMNS = {
    "call_ref": "call_id",
    "agent_login": "coalesce(trim(agent_id), 'unknown')",
    "minutes": "cast(round(call_duration / 60.0, 2) as decimal(12,2))",
    "load_date": "date(loaded_at)",
}


def preview_table(
    spark: SparkSession, data_dir: str, table: str = "calltable", num_rows: int = 100
) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of a raw table, scanning only as much as needed."""
    return get_raw_tables(spark, data_dir)(table).limit(num_rows)


def extract_query(
    spark: SparkSession,
    data_dir: str,
    table: str = "calltable",
    columns: NamedExpressions = CALL_EXTRACT_COLUMNS,
    query: str | None = None,
) -> DataFrame:
    """Select named expressions from a raw table, or run ``query`` against it if provided."""
    df = get_raw_tables(spark, data_dir)(table)
    return select_from(df, table, query) if query else project(df, columns)


def normalized_table(
    spark: SparkSession, data_dir: str, table: str = "call_recordings"
) -> DataFrame:
    """Return a raw table with the normalized column types that recipe expressions operate on."""
    return normalize_types(get_raw_tables(spark, data_dir)(table))
