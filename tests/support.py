"""Helpers for building test tables and comparing results against DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from factmill import FactStore
from factmill.jobs.workspace import RAW_SCHEMAS

_RECORDINGS_SCHEMA = "recording_id bigint, call_id string, recorded_at timestamp"


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence] = ()) -> DataFrame:
    """Create a DataFrame from tuples. Naive datetimes are treated as UTC."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_raw_tables(data_dir: Path, **rows_by_table: Iterable[Sequence]) -> str:
    """Write every raw table as Parquet, empty by default. Short rows are padded with nulls."""
    for name, ddl in (RAW_SCHEMAS | {"call_recordings": _RECORDINGS_SCHEMA}).items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def instant(iso_string: str) -> dt.datetime:
    return dt.datetime.fromisoformat(iso_string).replace(tzinfo=dt.timezone.utc)


def epoch(iso_string: str) -> int:
    return int(instant(iso_string).timestamp())


def collect_sorted_tuples(
    data: DataFrame | pa.Table | Iterable[Sequence], *columns: str
) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first. Floats are ignored when sorting."""
    if isinstance(data, DataFrame):
        data = (data.selectExpr(*columns) if columns else data).toArrow()
    if isinstance(data, pa.Table):
        data = zip(*(column.to_pylist() for column in data.columns))
    return sorted(map(tuple, data), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if value is None or isinstance(value, float):
        return ()
    return (repr(value) if isinstance(value, (list, dict)) else value,)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats approximately."""
    actual = collect_sorted_tuples(actual)
    expected = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            pytest.approx(v, 1e-9) if isinstance(v, float) else v for v in expected_row
        )
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, column types and rows match the DuckDB query result."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("set TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> set[str]:
    """Return the hash partitioning keys of each shuffle in the plan, including cached inputs."""
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df))
    return {re.sub(r"#\d+L?", "", key) for key in keys}


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the plan and count the shuffle records written, excluding cached inputs."""

    def count_in_subtree(node) -> int:
        if (name := node.nodeName()) == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


class ShuffleTrackingStore(FactStore):
    """A ``FactStore`` that records the shuffle keys of each fact's latest write."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark, namespace)
        self.shuffles: dict[str, set[str]] = {}

    def write_files(self, df, spec, path):
        self.shuffles[spec.id] = get_shuffle_keys(df)
        super().write_files(df, spec, path)
