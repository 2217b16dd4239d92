"""Tests for the shuffle keys of end-to-end jobs, using synthetic data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from factmill import Runner
from factmill.jobs.catalogue import discover_jobs
from factmill.operators.one_to_one import match_one_to_one
from tests.support import (
    epoch,
    get_shuffle_keys,
    collect_sorted_tuples,
    write_raw_tables,
)

# Keys of the shuffles that deduplicate the raw tables.
COLLECT_SHUFFLE_KEYS = {
    "call_id",
    "agent_id, time_disposition_made",
    "customer_id, date_data",
    "customer_id, date_outcome",
    "customer_id, date_outcome, amount",
    "customer_id, product_id, date_start",
}


@pytest.fixture
def run(shuffling_spark, tmp_path, monkeypatch):
    """Provide a job runner that returns the result and shuffle keys, excluding raw-table dedup."""
    starts = {month: epoch(f"2020-{month:02}-10 12:00") for month in (2, 3, 11)}
    data_dir = write_raw_tables(
        tmp_path,
        calltable=[
            (f"k{month:02}", ts, 60, "c", "ann") for month, ts in starts.items()
        ],
        calldispositions=[(starts[2] + offset, "c", "ann", "k") for offset in (30, 50)],
        outcomes=[(dt.date(2020, month, 11), "c", str(month)) for month in (2, 11)],
        crm=[(dt.date(2020, 3, 1), "c", "gold")],
        product_ownership=[("c", "tv", dt.date(2020, 3, 1), dt.date(2020, 4, 1))],
    )
    shuffle_keys = set()
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        shuffle_keys.update(get_shuffle_keys(writer._df))
        original_parquet(writer, *args, **kwargs)

    def run_job(name: str):
        result = discover_jobs()[name](shuffling_spark, data_dir)
        return result, (shuffle_keys | get_shuffle_keys(result)) - COLLECT_SHUFFLE_KEYS

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return run_job


def test_credit_reconciliation_refresh_shuffles_only_by_customer(run, monkeypatch):
    refresh_shuffle_keys = []
    original_run = Runner.run

    def spy_run(*args, **kwargs):
        refresh_shuffle_keys.append(
            get_shuffle_keys(df := original_run(*args, **kwargs))
        )
        return df

    monkeypatch.setattr(Runner, "run", spy_run)
    report, _ = run("reconcile_incremental_credit")
    assert refresh_shuffle_keys == [{"customer_id"}]
    totals = collect_sorted_tuples(
        report, "month(date_month)", "cnt_calls_adrift", "amount_stored", "amount_due"
    )
    assert totals == [(2, 1, 13, 2), (3, 0, 0, 0), (11, 0, 11, 11)]


def test_call_context_shuffles_only_by_customer(run):
    context, shuffle_keys = run("call_context_fact")
    assert shuffle_keys == {"customer_id"}
    assert collect_sorted_tuples(
        context.drop("customer_id", "agent_id", "time_call_start", "num_attrib")
    ) == [
        ("k02", None, 0, 0, 0, 2),
        ("k03", "gold", 1, 1, 2, None),
        ("k11", "gold", 0, 0, 0, 11),
    ]


def test_conversion_examples_shuffle_only_by_customer(run):
    scored, shuffle_keys = run("learn_call_conversion")
    assert shuffle_keys == {"customer_id"}
    assert collect_sorted_tuples(scored, "call_id", "converted") == [("k11", 1)]


def test_disposition_candidates_shuffle_only_by_agent_and_customer(run, monkeypatch):
    candidate_shuffle_keys = []

    def spy_match_one_to_one(pairs, **kwargs):
        candidate_shuffle_keys.append(get_shuffle_keys(pairs))
        return match_one_to_one(pairs, **kwargs)

    monkeypatch.setattr(
        "factmill.jobs.dispositions.match_one_to_one", spy_match_one_to_one
    )
    pairs, _ = run("rematch_dispositions_one_to_one")
    assert candidate_shuffle_keys == [{"agent_id, customer_id"}]
    assert collect_sorted_tuples(pairs, "call_id", "distance_seconds") == [
        (None, None),
        ("k02", 10),
    ]
