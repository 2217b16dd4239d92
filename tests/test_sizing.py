"""Tests that larger inputs increase the task count rather than the task size."""

from __future__ import annotations

import pytest

from factmill import configure
from factmill.jobs.workspace import get_raw_tables, recipe
from factmill.model import Keyed
from factmill.operators.blend_join import JoinRule
from factmill.operators.joint_blend import Blend, blend_jointly
from factmill.operators.pairing import AsOf
from factmill.session import shuffle_partitions
from factmill.sizing import TASK_BYTES, tune_task_size, task_bytes
from factmill.sources.scratch import staging_scope

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark):
    session = configure(spark.newSession())
    session.conf.set(TASK_BYTES, "64k")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def make_synthetic_calls(spark, data_dir, num_rows: int):
    spark.range(num_rows, numPartitions=4).selectExpr(
        "md5(string(id)) as call_id",
        "1600000000 + id as call_start_epoch",
        "60 as call_duration",
        "string(id % 999) as customer_id",
        "string(id % 99) as agent_id",
    ).write.parquet(f"{data_dir}/calltable.parquet")
    return get_raw_tables(spark, str(data_dir))


def test_tuning_preserves_finer_partition_settings(session, tmp_path):
    calls_df = make_synthetic_calls(session, tmp_path, 50_000)("calltable")
    session.conf.set(MAX_PARTITION_BYTES_CONF, "1k")
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    tune_task_size(calls_df)
    assert session.conf.get(MAX_PARTITION_BYTES_CONF) in ("1k", "1024")
    assert shuffle_partitions(session) == 5000


def test_small_input_does_not_change_session_config(session, tmp_path):
    session.conf.unset(TASK_BYTES)
    calls_df = make_synthetic_calls(session, tmp_path, 100)("calltable")
    original_conf = session.conf.getAll
    tune_task_size(calls_df)
    assert session.conf.getAll == original_conf
    assert task_bytes(session) > 0


def test_fused_joins_increase_shuffle_partitions(session, tmp_path):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    calls = Keyed(
        tune_task_size(make_synthetic_calls(session, tmp_path, 20_000)("calltable")),
        ["call_id"],
    )
    single_join_partitions = shuffle_partitions(session)
    time_exprs = (f"timestamp({side}.call_start_epoch)" for side in "ts")
    pairing = AsOf("target", *time_exprs, on=["customer_id"])
    rules = [
        JoinRule({name: "s.call_duration"}, pairing=pairing, scope="full")
        for name in "xy"
    ]
    with staging_scope():
        blend_jointly(calls, [Blend(calls, rule) for rule in rules])
    assert shuffle_partitions(session) >= 2 * single_join_partitions - 1
