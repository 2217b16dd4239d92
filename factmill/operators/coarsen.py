"""Aggregation of collected rows to the grain of a fact."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from factmill.functions.expressions import (
    NamedExpression,
    NamedExpressions,
    normalize_column_name,
    parse_column_names,
    to_aliased_columns,
    parse_named_expressions,
    quoted,
    require_unique_names,
)
from factmill.operators.dedup import max_of_field

_TO_UNDERSCORE = str.maketrans(dict.fromkeys(" " + string.punctuation, "_"))


@dataclass(frozen=True)
class Coarsening:
    """Rule for grouping by ``grain``. ``aggregations`` defaults to the max of each other column."""

    grain: NamedExpressions
    aggregations: NamedExpressions | None = None


def coarsen(df: DataFrame, rule: Coarsening | None) -> DataFrame:
    """Aggregate ``df`` to the rule's grain, or return it unchanged if ``rule`` is None."""
    if rule is None:
        return df
    grain = parse_named_expressions(rule.grain)
    if rule.aggregations is None:
        grain_cols = {expr.name for expr in grain}
        grain_cols |= {
            normalize_column_name(e.expression)
            for e in grain
            if isinstance(e.expression, str)
        }
        aggregates = [
            max_of_field(f) for f in df.schema if f.name.lower() not in grain_cols
        ]
    else:
        named_aggs = parse_named_expressions(rule.aggregations)
        require_unique_names(expr.name for expr in (*grain, *named_aggs))
        aggregates = to_aliased_columns(named_aggs)
    if not aggregates:
        return df.select(*to_aliased_columns(grain)).distinct()
    return df.groupBy(*to_aliased_columns(grain)).agg(*aggregates)


def maxima(columns: str | Sequence[str]) -> list[NamedExpression]:
    """Build a max aggregation for each column, preserving the column name."""
    return [
        NamedExpression(name, f"max({quoted(name)})")
        for name in parse_column_names(columns)
    ]


def build_presence_flags(
    category: str, values: Sequence[str], prefix: str = ""
) -> list[NamedExpression]:
    """Build one aggregation per value: 1 if any row in the group has that exact category, else 0.

    Each flag is named ``prefix`` plus the lowercased value, with spaces and ASCII punctuation
    replaced by underscores. Raises an error if two values produce the same name.
    """
    flags = [
        NamedExpression(
            normalize_column_name(prefix + str(value).translate(_TO_UNDERSCORE)),
            F.max(F.expr(category).eqNullSafe(lit(value)).cast("int")),
        )
        for value in values
    ]
    require_unique_names(flag.name for flag in flags)
    return flags
