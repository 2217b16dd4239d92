"""Jobs that reload a stored fact: dry runs, backfills, corrections and schema evolution."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from factmill.jobs.workspace import (
    MID_YEAR,
    YEAR_2020,
    run_for_months,
    create_runner,
    recipe,
    load_recipe_document,
    recipes,
)
from factmill.model import ROW_ID, RUN_ID
from factmill.operators.changes import Update
from factmill.operators.checks import run_counts
from factmill.operators.columns import project
from factmill.operators.dedup import dedup_preferred
from factmill.operators.stamps import written_by
from factmill.sources.raw import as_loaded_before

# A snapshot loaded more than this many days after its date is treated as a correction.
CORRECTION_DAYS = 7


def run_single_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one recipe, given as a JSON string, with the default run id and date range."""
    document = load_recipe_document("collect_outcomes")
    aggregations = document["ingredients"]["coarsening"]["aggregations"]
    # Aliases are trimmed and lowercased, so this is stored as `total_amount`.
    aggregations[" Total_Amount"] = aggregations.pop("sum_outcome_amount")
    return create_runner(spark, data_dir).run(json.dumps(document))


def recipe_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the upserts that reloading June onwards would apply to the mid-year ``crm`` fact."""
    runner = create_runner(spark, data_dir)
    crm_recipe = recipe("collect_crm")
    runner.reading(as_loaded_before(runner.raw, MID_YEAR)).run(crm_recipe, YEAR_2020)
    return runner.run(crm_recipe, run_for_months(6, 12, run_id=2), dry_run=True)


def backfill_late_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load calls as of mid-year, then reload from June onwards to backfill late-arriving rows."""
    runner = create_runner(spark, data_dir)
    calls_recipe = recipe("collect_calls")
    runner.reading(as_loaded_before(runner.raw, MID_YEAR)).run(
        calls_recipe, run_for_months(1, 6, run_id=1)
    )
    return runner.run(calls_recipe, run_for_months(6, 12, run_id=2))


def superseded_call_versions(
    spark: SparkSession,
    data_dir: str,
    tolerance: dt.timedelta = dt.timedelta(minutes=10),
) -> DataFrame:
    """Return the stale rows left when a backfill corrects a call's end time, a key column.

    The phone switch reuses ids for unrelated calls, so two rows are versions of the same call only
    if they have the same id and start within ``tolerance`` of each other.
    """
    calls = backfill_late_calls(spark, data_dir)
    corrected = written_by(calls, 2).selectExpr(
        "call_id",
        "time_call_start as time_corrected_start",
        "time_call_end as time_corrected_end",
    )
    is_same_call = F.abs(col("time_corrected_start") - col("time_call_start")) <= lit(
        tolerance
    )
    versions = written_by(calls, 1).join(corrected, "call_id")
    return versions.filter(is_same_call).drop("time_corrected_start")


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six overlapping ``outcomes`` loads and count rows per run id for the latest five.

    Each row counts towards the run that last wrote it.
    """
    runner = create_runner(spark, data_dir)
    outcomes_recipe = recipe("collect_outcomes")
    for run_number, (first_month, last_month) in enumerate(
        pairwise((1, 3, 5, 7, 9, 11, 12)), start=1
    ):
        runner.run_all(
            [outcomes_recipe],
            run_for_months(first_month, last_month, run_id=10 * run_number),
        )
    return run_counts(runner.store.read("outcomes"))


def upsert_clears_blended_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload December's credited calls, which clears their blended columns until the next blend."""
    runner = create_runner(spark, data_dir)
    runner.run_all(
        recipes("collect_calls", "collect_outcomes", "blend_outcomes"), YEAR_2020
    )
    return runner.run(recipe("collect_calls"), run_for_months(12, 12, run_id=2))


def update_matched_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update ``crm`` rows with their latest ``num_attrib`` correction and its load time."""
    runner = create_runner(spark, data_dir)
    crm_recipe = recipe("collect_crm")
    runner.run_all([crm_recipe], YEAR_2020)
    is_correction = f"datediff(loaded_at, data_date) > {CORRECTION_DAYS}"
    corrections = project(
        runner.raw("crm").filter(f"customer_id is not null and {is_correction}"),
        {
            "customer_id": "trim(customer_id)",
            "date_data": "data_date",
            "num_attrib": "customer_num_attrib",
            "time_corrected": "loaded_at",
        },
    )
    crm_spec = crm_recipe.target
    latest = dedup_preferred(
        corrections, crm_spec.key, "time_corrected desc, num_attrib desc"
    )
    runner.store.commit(Update(crm_spec, latest, run_id=2))
    return runner.store.read(crm_spec.id)


def fact_schema_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty fact, load it, then evolve its schema with reordered and added columns."""

    def build_crm_document(*columns: str) -> dict:
        document = load_recipe_document("collect_crm")
        extract = document["ingredients"]["expression_extract"]
        extract["expression_list"] = {
            name: extract["expression_list"][name] for name in columns
        }
        return document

    runner = create_runner(spark, data_dir)
    narrow_document = build_crm_document("customer_id", "date_data", "num_attrib")
    runner.run(narrow_document, replace(YEAR_2020, end=YEAR_2020.start))
    runner.run(narrow_document, run_for_months(1, 7, run_id=2))
    wide_document = build_crm_document(
        "cat_attrib", "num_attrib", "date_data", "customer_id"
    )
    return runner.run(wide_document, run_for_months(7, 12, run_id=3))


def dispositions_with_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disposition row ids after two overlapping loads; later inserts get higher ids."""
    document = load_recipe_document("collect_dispositions")
    document["target_fact"]["row_ids"] = True
    runner = create_runner(spark, data_dir)
    runner.run(document, run_for_months(1, 7, run_id=1))
    dispositions = runner.run(document, run_for_months(7, 12, run_id=2))
    return dispositions.select("agent_id", "time_disposition_made", RUN_ID, ROW_ID)
