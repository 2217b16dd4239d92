"""Jobs that build each customer's state history and latest state."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from factmill.functions.expressions import to_aliased_columns
from factmill.jobs.workspace import YEAR_2020, draft
from factmill.model import Run
from factmill.operators.dedup import dedup_max
from factmill.operators.intervals import snapshots_to_intervals

# Columns selected from each fact's latest row. Order matters: the leading columns are the sort key.
_LAST_STATE_COLUMNS = {
    "calls": {
        "time_last_call": "time_call_start",
        "last_call_id": "call_id",
        "last_agent_id": "agent_id",
    },
    "outcomes": {
        "date_last_outcome": "date_outcome",
        "last_outcome_amount": "sum_outcome_amount",
    },
    "crm": {
        "date_last_snapshot": "date_data",
        "num_attrib": "num_attrib",
        "cat_attrib": "cat_attrib",
    },
}


def crm_state_intervals(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return each customer's category history as contiguous, non-overlapping intervals."""
    crm = draft(spark, data_dir, run, "collect_crm").read("crm")
    return snapshots_to_intervals(crm, ["customer_id"], "date_data", ["cat_attrib"])


def customer_last_state(
    spark: SparkSession, data_dir: str, run: Run = YEAR_2020
) -> DataFrame:
    """Return one row per customer with the latest call, outcome and CRM snapshot."""
    facts = draft(
        spark, data_dir, run, "collect_calls", "collect_outcomes", "collect_crm"
    )
    struct_dfs = (
        facts.read(fact_id).select(
            "customer_id", struct(*to_aliased_columns(columns)).alias(fact_id)
        )
        for fact_id, columns in _LAST_STATE_COLUMNS.items()
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    return dedup_max(unioned, "customer_id").select(
        "customer_id",
        "calls.last_call_id",
        "calls.time_last_call",
        "calls.last_agent_id",
        "outcomes.*",
        "crm.*",
    )
