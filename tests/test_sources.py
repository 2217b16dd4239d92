"""Tests for file and JDBC sources, and the CLI that reads them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from factmill.cli import main
from factmill.jobs.browsing import extract_query, preview_table
from factmill.jobs.definitions import build_definition_query
from factmill.jobs.dialer import collect_dialer_folder
from factmill.jobs.workspace import RECIPES, get_raw_tables
from factmill.sources.raw import Split, database_tables, file_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def database(spark, odd_dir, tmp_path_factory) -> str:
    """Load the edge-case outcomes into in-memory Derby as ``spend`` and return the JDBC URL."""
    log_path = tmp_path_factory.mktemp("database") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    url = "jdbc:derby:memory:sources"
    outcomes_df = get_raw_tables(spark, odd_dir)("outcomes").drop("loaded_at")
    outcomes_df.write.jdbc(f"{url};create=true", "spend")
    return url


def test_partitioned_jdbc_read_returns_each_row_once(spark, database, odd_dir):
    split = Split("outcome_date", dt.date(2020, 3, 1), dt.date(2020, 9, 1), tasks=5)
    df = database_tables(spark, database, splits={"spend": split})("spend")
    assert df.rdd.getNumPartitions() == 5
    assert_same_rows(df, run_sql(odd_dir, "select * exclude (loaded_at) from outcomes"))


def test_jdbc_pushes_down_date_filters_but_not_string_filters(spark, database):
    df = database_tables(spark, database)("spend")
    plan = get_physical_plan(
        df.filter("customer_id = 'hot' and outcome_date > date '2020-06-01'")
    )
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        "GreaterThan(outcome_date" in pushed_filters and "EqualTo" not in pushed_filters
    )


def test_quarantines_all_invalid_export_lines(spark, odd_dir, store, tmp_path):
    lines = run_sql(odd_dir, "select line_text from dialer_lines")[
        "line_text"
    ].to_pylist()
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for part in range(3):
        text = "".join(f"{line}\n" for line in lines[part::3])
        (export_dir / f"{part}.txt").write_bytes(text.encode())

    stored_df = collect_dialer_folder(spark, str(export_dir), store.namespace)
    assert_matches_sql(stored_df, odd_dir, build_definition_query("dialer_calls"))
    invalid_lines_sql = f"select line, problem from ({build_definition_query('parsed_dialer_lines')}) where problem <> ''"
    quarantined_df = store.quarantined("dialer_calls").select(
        "line_text", "line_problem"
    )
    assert_same_rows(quarantined_df, run_sql(odd_dir, invalid_lines_sql))


def test_reads_csv_with_declared_schema(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("day;n\n2020-01-01;007\n")
    read_table = file_tables(
        spark,
        str(tmp_path),
        file_format="csv",
        schemas={"sales": "day date, n string"},
        options={"header": "true", "sep": ";"},
    )
    assert collect_sorted_tuples(read_table("sales")) == [(dt.date(2020, 1, 1), "007")]


def test_preview_returns_subset_of_table(spark, odd_dir):
    preview_counts = Counter(collect_sorted_tuples(preview_table(spark, odd_dir)))
    assert preview_counts.total() == 100
    assert preview_counts <= Counter(
        collect_sorted_tuples(run_sql(odd_dir, "select * from calltable"))
    )
    assert preview_table(spark, odd_dir, "campaigns").count() == 14


def test_custom_query_overrides_expression_list(spark, odd_dir):
    query = "select priority, count(*) as n from campaigns group by priority;"
    assert_matches_sql(
        extract_query(spark, odd_dir, "campaigns", query=query), odd_dir, query
    )


def test_cli_supports_dry_run_run_and_resume(spark, odd_dir, store, capsys):
    command = ["run", str(RECIPES / "collect_roster.json"), "--run-id", "42"]
    command += ["--raw-folder", odd_dir, "--namespace", store.namespace]
    main([*command, "--dry-run"], spark)
    assert "date_expire" in capsys.readouterr().out and not store.exists("roster")
    main(command, spark)
    assert "done; rows of roster by run 42" in capsys.readouterr().out
    main([*command, "--resume"], spark)
    assert "skipped" in capsys.readouterr().out
    for count_args in (["--view", "runs"], ["--query", "select count(*) from roster"]):
        main(["fact", store.namespace, "roster", *count_args], spark)
        assert f" {store.read('roster').count()}|" in capsys.readouterr().out
