"""Projections and filters."""

from __future__ import annotations

import calendar
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType

from factmill.functions.expressions import (
    Expression,
    NamedExpressions,
    all_of,
    as_column,
    to_aliased_columns,
    parse_named_expressions,
    quoted,
    require_unique_names,
)
from factmill.model import Run


def project(df: DataFrame, columns: NamedExpressions) -> DataFrame:
    """Select only the given named expressions."""
    return df.select(*to_aliased_columns(columns))


def derive(df: DataFrame, columns: NamedExpressions) -> DataFrame:
    """Add derived columns. Expressions may also reference existing columns as ``t.name``."""
    new_cols = parse_named_expressions(columns)
    if not new_cols:
        return df
    require_unique_names([*df.columns, *(expr.name for expr in new_cols)])
    return df.alias("t").select("*", *to_aliased_columns(new_cols))


def drop_unreferenced_columns(
    df: DataFrame, expressions: Sequence[Expression]
) -> DataFrame:
    """Drop columns that are known not to be referenced by any of the expressions.

    Spark's own column pruning does not apply when rows are staged or packed into a struct.
    """
    if not all(isinstance(sql, str) and ".*" not in sql for sql in expressions):
        return df
    sql = " ".join(expressions)
    used_cols = (
        c for c in df.columns if re.search(rf"(?i)(?<!\w){re.escape(c)}(?!\w)", sql)
    )
    return df.select(*map(quoted, used_cols))


def select_from(df: DataFrame, table_name: str, query: str) -> DataFrame:
    """Run a SQL query with ``df`` available as ``table_name``."""
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    statement = f"with {quoted(table_name)} as (table {{rows}}) ({escaped_query}\n)"
    return df.sparkSession.sql(statement, rows=df)


def generate_rows(df: DataFrame, function_call: str | None) -> DataFrame:
    """Expand each row with a lateral join to the given table function call, if any."""
    return (
        select_from(df, "s", f"select * from s, lateral {function_call}")
        if function_call
        else df
    )


def keep(df: DataFrame, predicates: Sequence[Expression]) -> DataFrame:
    """Filter to rows that satisfy every predicate."""
    return df.filter(all_of(predicates)) if predicates else df


def filter_to_run_range(
    df: DataFrame, time_expr: Expression | None, run: Run
) -> DataFrame:
    """Filter to rows whose ``time_expr`` is in the run range, or keep all rows if it is None."""
    return df if time_expr is None else df.filter(is_in_run_range(df, time_expr, run))


def is_in_run_range(df: DataFrame, time_expr: Expression, run: Run) -> Column:
    """Build a predicate that checks whether ``time_expr`` is in ``[run.start, run.end)``.

    Numeric times are interpreted as Unix epoch seconds. The bounds are converted rather than the
    column, which allows predicate pushdown and avoids overflow on extreme values.
    """
    time_col = as_column(time_expr)
    bounds = (run.start, run.end)
    if isinstance(df.select(time_col).schema[0].dataType, NumericType):
        start, end = (lit(calendar.timegm(day.timetuple())) for day in bounds)
    else:
        start, end = (F.expr(f"date '{day.isoformat()}'") for day in bounds)
    return (time_col >= start) & (time_col < end)
