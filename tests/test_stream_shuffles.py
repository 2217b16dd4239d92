"""Tests for how often streaming jobs shuffle call records, using synthetic data."""

from __future__ import annotations

import datetime as dt

from factmill import Runner
from factmill.jobs import streams
from factmill.jobs.workspace import RAW_SCHEMAS
from tests.support import ShuffleTrackingStore, table, collect_sorted_tuples

TABLES = ["calltable", "calldispositions", "outcomes"]
START = 1_600_000_000


def run_stream_batch(job, store, landing_dir, *call_numbers: int) -> None:
    rows = {
        "calltable": [
            (f"k{n}", START + 900 * n, 60, "c", "ann", None) for n in call_numbers
        ],
        "calldispositions": [
            (START + 900 * n + 30, "c", "ann", "k", None) for n in call_numbers
        ],
        "outcomes": [(dt.date(2020, 9, 14), "c", "5", None)],
    }
    for name in TABLES:
        batch_df = table(store.spark, RAW_SCHEMAS[name], rows[name])
        batch_df.write.parquet(str(landing_dir / name), "append")
    feed = streams.create_landing_feed(
        store.spark, str(landing_dir), TABLES, f"{landing_dir}/progress"
    )
    job(Runner(store.spark, store), feed).awaitTermination()


def test_large_batch_enrichment_skips_adjacent_day_lookup(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(streams, "days_around")
    store = ShuffleTrackingStore(shuffling_spark, str(tmp_path / "facts"))
    run_stream_batch(streams.stream_enriched_calls, store, tmp_path, 1, 2)
    assert store.shuffles["calls"] == {"customer_id", "agent_id"}
    run_stream_batch(streams.stream_enriched_calls, store, tmp_path, 3, 4)
    columns = (
        "call_id",
        "run_id",
        "flg_k_disp_made",
        f"bigint(time_agent_next_call) - {START}",
    )
    assert collect_sorted_tuples(store.read("calls"), *columns) == [
        ("k1", 1, 1, 1800),
        ("k2", 2, 1, 2700),
        ("k3", 2, 1, 3600),
        ("k4", 2, 1, None),
    ]
    assert collect_sorted_tuples(
        store.read("calls").filter("sum_outcome_amount = 5"), "call_id"
    ) == [("k1",)]


def test_agent_summary_does_not_shuffle_by_call_id(shuffling_spark, tmp_path):
    store = ShuffleTrackingStore(shuffling_spark, str(tmp_path / "facts"))
    run_stream_batch(streams.stream_agent_calls, store, tmp_path, 1, 2)
    assert not any(
        "call_id" in key or "_target" in key for key in store.shuffles["agent_calls"]
    )
    assert collect_sorted_tuples(
        store.read("agent_calls"), "cnt_calls", "flg_k_disp_made"
    ) == [(2, 2)]
