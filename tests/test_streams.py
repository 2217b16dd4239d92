"""Streaming results must match a single batch run, regardless of arrival order or restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from factmill import FactStore, Runner
from factmill.jobs import streams
from factmill.jobs.workspace import RAW_SCHEMAS, recipes
from factmill.operators.active_days import days_around
from factmill.streaming.runs import StreamingInput
from tests.support import table, collect_sorted_tuples

CALLS, CODES = "calltable", "calldispositions"


def make_shuffled_input(
    spark, data_dir: str, tables: list[str], landing_dir: Path, seed: int = 0
) -> StreamingInput:
    """Build a streaming input that delivers each table's rows in random order.

    Each table arrives as one large micro-batch and two small ones, with some rows redelivered.
    The small batches affect few days, so they reveal whether the refresh window is wide enough.
    """
    for name in tables:
        arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
        indices = random.Random(seed).sample(range(len(arrow_table)), len(arrow_table))
        (landing_dir / name).mkdir()
        for batch_id, batch_indices in enumerate(
            (indices[16:], indices[8:18], indices[:10])
        ):
            file = landing_dir / name / f"{batch_id}.parquet"
            pq.write_table(arrow_table.take(batch_indices), file)
            # Spark processes files in order of modification time.
            os.utime(file, (batch_id + 1, batch_id + 1))
    checkpoint_dir = str(landing_dir / "checkpoint")
    return streams.create_landing_feed(
        spark, str(landing_dir), tables, checkpoint_dir, files_per_batch=1
    )


class FailingStore(FactStore):
    """Store that fails twice in run 2: once before and once after committing ``fact_id``."""

    def __init__(self, spark, namespace: str, fact_id: str):
        super().__init__(spark, namespace)
        self.fact_id, self.failures = fact_id, 0

    def commit(self, change, step=None):
        should_fail = (change.spec.id, change.run_id) == (
            self.fact_id,
            2,
        ) and self.failures < 2
        if not should_fail or self.failures == 1:
            super().commit(change, step)
        if should_fail:
            self.failures += 1
            raise InterruptedError


def test_deletes_daily_summary_when_correction_moves_its_only_call(
    spark, store, tmp_path
):
    def process_batch(calls: list[tuple]) -> list[tuple]:
        for name, rows in ((CALLS, calls), (CODES, [])):
            table(spark, RAW_SCHEMAS[name], rows).write.parquet(
                str(tmp_path / name), "append"
            )
        feed = streams.create_landing_feed(
            spark, str(tmp_path), [CALLS, CODES], f"{tmp_path}/progress"
        )
        streams.stream_agent_calls(Runner(spark, store), feed).awaitTermination()
        return collect_sorted_tuples(
            store.read("agent_calls"), "agent_id", "month(date_call)", "cnt_calls"
        )

    assert process_batch([("k", 1_580_000_000, 60, "c", "ann", None)]) == [
        ("ann", 1, 1)
    ]
    assert process_batch([("k", 1_600_000_000, 60, "c", "bot", None)]) == [
        ("bot", 9, 1)
    ]
    assert store.read("calls").count() == 1


def test_days_around_measures_distance_in_active_days(spark):
    days = (1, 2, 10, 50, 51, 99)
    events_df = table(
        spark, "k string, at int", [(k, day) for k in "abc" for day in days]
    )
    changed_days_df = table(
        spark, "k string, day int", [("a", 10), ("b", 60), ("z", 1)]
    )
    assert collect_sorted_tuples(
        days_around(events_df, changed_days_df, "k", "at", reach=1)
    ) == [
        *[("a", 2, 1), ("a", 10, 0), ("a", 50, 1)],
        *[("b", 51, 1), ("b", 99, 1)],
    ]
