"""Ingest calls from the dialer, a second phone system that exports delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from factmill.jobs.workspace import YEAR_2020, load_recipe_document
from factmill.model import Run
from factmill.plans.runner import Runner
from factmill.sources.delimited import (
    LINE_PROBLEM,
    Field,
    parse_lines,
    read_lines,
    split_lines,
)
from factmill.sources.raw import RawTables, overlay

DIALER_TABLE = "dialer_export"

# Line format: `call id|start|seconds|customer|agent`, without quoting.
_SEPARATOR = "|"
_FIELDS = (
    Field("call_id", pattern=".+"),
    Field(
        "call_start", "timestamp", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    ),
    Field("call_duration", "int", r"\d{1,9}"),
    Field("customer_id"),
    Field("agent_id"),
)


def dialer_export(lines: DataFrame) -> DataFrame:
    """Parse lines into the switch's call log schema, keeping the raw text and any parse error."""
    parsed = parse_lines(lines, _FIELDS, _SEPARATOR)
    return parsed.withColumn("call_start_epoch", unix_seconds("call_start"))


def with_dialer_export(raw: RawTables) -> RawTables:
    """Extend the raw tables with the export parsed from the ``dialer_lines`` landing table."""
    export = dialer_export(split_lines(raw("dialer_lines"), "line_text"))
    return overlay({DIALER_TABLE: export}, raw)


def build_dialer_recipe() -> dict:
    """Adapt the switch's call recipe to the dialer export so both use the same cleaning rules."""
    # Filter by date range after quarantining, because an invalid line may have no start time.
    document = load_recipe_document(
        "collect_calls",
        incremental_raw_column=None,
        quarantine={"invalid_line": f"{LINE_PROBLEM} is not null"},
        incremental_update_on="time_call_start",
    )
    document["target_fact"]["id"] = "dialer_calls"
    document["ingredients"]["expression_extract"]["source_raw"] = DIALER_TABLE
    return document


def collect_dialer_folder(
    spark: SparkSession, folder: str, namespace: str, run: Run = YEAR_2020
) -> DataFrame:
    """Load the ``dialer_calls`` fact from a folder of text files, quarantining invalid lines."""
    raw = overlay({DIALER_TABLE: dialer_export(read_lines(spark, folder))})
    return Runner(spark, namespace, raw).run(build_dialer_recipe(), run)
