"""Data quality jobs that validate raw tables and reconcile them with the facts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit, trunc, when

from factmill.errors import FactKeyError
from factmill.jobs.dialer import build_dialer_recipe, with_dialer_export
from factmill.jobs.workspace import (
    YEAR_2020,
    draft,
    create_runner,
    get_raw_tables,
    recipe,
)
from factmill.model import Run
from factmill.operators.checks import (
    find_key_violations,
    find_missing_values,
    find_duplicate_values,
)
from factmill.operators.columns import is_in_run_range

REQUIRED_CALL_COLUMNS = (
    "call_id",
    "call_start_epoch",
    "call_duration",
    "customer_id",
    "agent_id",
)

# Event time column of each raw table.
_EVENT_TIME_COLUMNS = {
    "calltable": "call_start_epoch",
    "calldispositions": "disposition_epoch",
    "outcomes": "outcome_date",
    "crm": "data_date",
    "product_ownership": "subscription_date",
}
# Sources use the start of 1970 or the year 2100 as sentinel values for unknown timestamps.
_VALID_DATE_RANGE = Run.between(0, "1971-01-01", "2100-01-01")


def check_unique(
    spark: SparkSession,
    data_dir: str,
    table: str = "calltable",
    column: str = "call_id",
) -> DataFrame:
    """Return the duplicate values in a raw table's column, with their counts."""
    duplicates = find_duplicate_values(get_raw_tables(spark, data_dir)(table), [column])
    return duplicates.withColumnRenamed(column, "unique_field")


def check_not_null(
    spark: SparkSession,
    data_dir: str,
    table: str = "calltable",
    columns: Sequence[str] = REQUIRED_CALL_COLUMNS,
) -> DataFrame:
    """Return the raw rows that are missing a required value, once per missing value."""
    return find_missing_values(get_raw_tables(spark, data_dir)(table), columns)


def check_fact_key(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return the key violations from loading uncleaned snapshots into the stored ``crm`` fact."""
    runner = create_runner(spark, data_dir)
    crm_recipe = recipe("collect_crm")
    runner.run_all([crm_recipe], run)
    uncleaned_recipe = recipe(
        "collect_crm",
        filter_conjunctions=None,
        incremental_update_on=None,
        deduplication=None,
    )
    try:
        return find_key_violations(
            runner.run(uncleaned_recipe, run), crm_recipe.target.key
        )
    except FactKeyError as error:
        return error.violations


def quarantine_report(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Count quarantined rows by fact and reason, with one example of the invalid text."""
    runner = create_runner(spark, data_dir)
    load_recipes = [recipe("collect_outcomes"), build_dialer_recipe()]
    runner.reading(with_dialer_export(runner.raw)).run_all(load_recipes, run)

    def summarize_quarantine(
        fact_id: str, reason_column: str, text_column: str
    ) -> DataFrame:
        return (
            runner.store.quarantined(fact_id)
            .groupBy(lit(fact_id).alias("fact_id"), col(reason_column).alias("problem"))
            .agg(count("*").alias("n_rows"), F.max(text_column).alias("example"))
        )

    outcomes_summary = summarize_quarantine(
        "outcomes", "quarantine_reason", "outcome_code"
    )
    return outcomes_summary.union(
        summarize_quarantine("dialer_calls", "line_problem", "line_text")
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of rows by days of delay, for each raw table with a load time.

    Use this to size the lookback window for late-arriving data. Rows with a missing or invalid
    event time have a null ``days_late`` and are counted last.
    """
    read_raw = get_raw_tables(spark, data_dir)

    def compute_load_delays(table: str, event_time_column: str) -> DataFrame:
        has_valid_time = is_in_run_range(
            read_raw(table), event_time_column, _VALID_DATE_RANGE
        )
        days_late = expr(
            f"greatest(datediff(loaded_at, timestamp({event_time_column})), 0)"
        )
        delays = read_raw(table).select(lit(table), when(has_valid_time, days_late))
        return delays.toDF("source_table", "days_late")

    delays = starmap(compute_load_delays, _EVENT_TIME_COLUMNS.items())
    table_window = Window.partitionBy("source_table")
    cumulative_window = table_window.orderBy(asc_nulls_last("days_late"))
    cumulative_share = F.sum("n_rows").over(cumulative_window) / F.sum("n_rows").over(
        table_window
    )
    return (
        reduce(DataFrame.union, delays)
        .groupBy("source_table", "days_late")
        .agg(count("*").alias("n_rows"))
        .withColumn("share_landed", cumulative_share)
    )


def reconcile_call_collection(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Count the raw call rows dropped by each filter, merged as duplicates, and retained."""
    raw_calls = get_raw_tables(spark, data_dir)("calltable")
    drop_reason = (
        when(
            expr("call_id is null or customer_id is null or agent_id is null"),
            "null_id",
        )
        .when(expr("(call_duration > 10) is not true"), "too_short")
        .when(is_in_run_range(raw_calls, "call_start_epoch", run), None)
        .otherwise("out_of_range")
    )
    retained_count_sql = "count(distinct if(dropped_as is null, call_id, null))"
    counts = raw_calls.withColumn("dropped_as", drop_reason).selectExpr(
        "count_if(dropped_as = 'null_id') as null_id",
        "count_if(dropped_as = 'too_short') as too_short",
        "count_if(dropped_as = 'out_of_range') as out_of_range",
        f"count_if(dropped_as is null) - {retained_count_sql} as merged",
        f"{retained_count_sql} as kept",
    )
    return counts.unpivot([], counts.columns, "fate", "n_rows")


def reconcile_outcome_credit(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return monthly outcome counts and amounts, split by whether a call can be credited."""
    facts = draft(spark, data_dir, run, "collect_calls", "collect_outcomes")
    calls_by_customer = facts.read("calls").groupBy("customer_id")
    first_calls = calls_by_customer.agg(
        expr("min(date(time_call_start)) as date_first_call")
    )
    return (
        facts.read("outcomes")
        .join(first_calls, "customer_id", "left")
        .withColumn("credited", expr("(date_first_call <= date_outcome) is true"))
        .groupBy(trunc("date_outcome", "month").alias("date_month"))
        .agg(
            expr("count_if(credited) as cnt_credited"),
            expr("count_if(not credited) as cnt_uncredited"),
            expr("sum(if(credited, sum_outcome_amount, 0)) as amount_credited"),
            expr("sum(if(credited, 0, sum_outcome_amount)) as amount_uncredited"),
        )
    )
