"""Tests that salted lookup joins match a plain join and distribute hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from factmill import configure
from factmill.operators.lookup_join import lookup_join
from tests.support import assert_same_rows, get_physical_plan, table


def make_skewed_rows(spark):
    key_expr = "case id % 6 when 0 then 1 when 1 then 1 when 2 then 2 when 3 then null else id end"
    return spark.range(6000).selectExpr("id", f"{key_expr} as k")


@pytest.mark.parametrize("key_type", ["bigint", "int"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained_spark, how, key_type):
    df = make_skewed_rows(strained_spark)
    lookup_rows = [
        (1, "hot"),
        (1, "hot again"),
        (4, "cold"),
        (None, "null"),
        (-1, "unused"),
    ]
    lookup_df = table(strained_spark, f"k {key_type}, v string", lookup_rows)
    joined = lookup_join(df, lookup_df, ["k"], how)
    assert joined.columns[:2] == df.columns
    assert_same_rows(joined, df.join(lookup_df, "k", how).select(joined.columns))


def test_hot_key_is_distributed_across_partitions_without_aqe(strained_spark):
    session = configure(strained_spark.newSession())
    session.conf.set("spark.factmill.minHotKeyRows", "1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    joined = lookup_join(
        make_skewed_rows(session), session.range(6000).toDF("k"), ["k"], "left"
    )
    partition_sizes = (
        joined.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 6000 / 4


def test_small_lookup_table_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        lookup_join(make_skewed_rows(spark), spark.range(9).toDF("k"), ["k"])
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan
