"""Incrementally maintain fact table aggregates by recomputing only the groups that changed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from factmill.errors import RecipeError
from factmill.functions.expressions import (
    Expression,
    NamedExpression,
    NamedExpressions,
    all_of,
    all_not_null,
    to_aliased_columns,
    parse_named_expressions,
    validate_choice,
    quoted,
    require_unique_names,
    split_list,
)
from factmill.functions.sql_text import bare_column, match_masked_sql
from factmill.functions.types import is_temporal
from factmill.model import Keyed
from factmill.operators.active_days import get_day_range
from factmill.operators.columns import derive, keep, project
from factmill.operators.lookup_join import lookup_join
from factmill.operators.sieve import candidates
from factmill.operators.stamps import SCOPES, add_stamp
from factmill.sources.scratch import stage

FREQUENCY = "frequency"

# SQL templates, by truncation unit, for the last day of the period a truncated value represents.
_LAST_DAY = {
    **dict.fromkeys(("'second'", "'minute'", "'hour'", "'day'"), "{}"),
    "'week'": "date_add({}, 6)",
    "'month'": "last_day({})",
    "'quarter'": "add_months({}, 3) - 1",
    "'year'": "add_months({}, 12) - 1",
}


@dataclass(frozen=True)
class Rollup:
    """An aggregation with one row per ``grain`` group and no subtotals.

    Groups with a null in any grain column are excluded. ``aggregations`` and ``having`` reference
    the fact table's columns (also as ``s.name``), while ``derived`` and ``filters`` reference the
    aggregated results. With ``histogram_of``, the aggregations instead receive one row per distinct
    value of those columns, along with its ``frequency``. This avoids sending every row of a large
    group to a Python UDAF, for which Spark does not support partial aggregation.
    """

    grain: NamedExpressions
    aggregations: NamedExpressions
    having: Sequence[Expression] = ()
    derived: NamedExpressions = ()
    filters: Sequence[Expression] = ()
    histogram_of: Sequence[str] = ()
    scope: str = "delta"

    def __post_init__(self):
        validate_choice("scope", self.scope, SCOPES)
        if not self.grain or not self.aggregations:
            raise RecipeError("a rollup needs a grain and at least one aggregation")
        outputs = (self.grain, self.aggregations, self.derived)
        require_unique_names(
            entry.name
            for entries in outputs
            for entry in parse_named_expressions(entries)
        )


def chop_rollup(fact: Keyed | DataFrame, rule: Rollup, run_id: int = 0) -> DataFrame:
    """Return up-to-date, run-stamped aggregates for every group with a row written by this run."""
    fact = Keyed.of(fact)
    return recompute_groups(fact, rule, find_changed_groups(fact, rule, run_id), run_id)


def find_changed_groups(
    fact: Keyed, rule: Rollup, run_id: int, *, with_vacated: bool = False
) -> DataFrame | None:
    """Return the groups the run wrote rows to, or None if all groups must be recomputed.

    With ``with_vacated``, also include the groups the run removed rows from.
    """
    if rule.scope == "full" or fact.wholly_written_by(run_id):
        return None
    changed_df = fact.written_by(run_id)
    if with_vacated and (superseded_df := fact.displaced_by(run_id)) is not None:
        changed_df = changed_df.unionByName(superseded_df, allowMissingColumns=True)
    return stage(get_distinct_groups(changed_df, rule))


def get_distinct_groups(df: DataFrame, rule: Rollup) -> DataFrame:
    """Return the distinct group keys in ``df``, excluding any that contain a null."""
    groups = project(df.alias("s"), rule.grain)
    return groups.filter(all_not_null(groups.columns)).distinct()


def recompute_groups(
    fact: Keyed, rule: Rollup, groups: DataFrame | None, run_id: int
) -> DataFrame:
    """Aggregate all existing and new rows in ``groups``, or in every group if it is None.

    Rereading each group in full keeps medians and distinct counts exact.
    """
    grain = parse_named_expressions(rule.grain)
    key_cols = {f"_group{index}": entry.value() for index, entry in enumerate(grain)}
    df = fact.rows if groups is None else _filter_to_group_dates(fact, grain, groups)
    df = df.alias("s").withColumns(key_cols).filter(all_not_null(key_cols))
    if groups is not None:
        keys_df = groups.toDF(*key_cols)
        join_keys = list(key_cols)
        df = lookup_join(
            candidates(df, keys_df, join_keys), keys_df, join_keys, "left_semi"
        ).alias("s")
    group_cols = to_aliased_columns(grain)
    if rule.histogram_of:
        df = df.groupBy(*group_cols, *rule.histogram_of).agg(
            count("*").alias(FREQUENCY)
        )
        group_cols = [quoted(entry.name) for entry in grain]
    having_condition = all_of(rule.having).alias("_passes")
    aggregated = df.groupBy(*group_cols).agg(
        *to_aliased_columns(rule.aggregations), having_condition
    )
    aggregated = aggregated.filter("_passes").drop("_passes")
    return add_stamp(keep(derive(aggregated, rule.derived), rule.filters), run_id)


def _filter_to_group_dates(
    fact: Keyed, grain: Sequence[NamedExpression], groups: DataFrame
) -> DataFrame:
    """Filter ``fact`` to the date range of ``groups`` if the grain has a truncated time column."""
    time_cols = {
        field.name
        for field in fact.without_rows().schema
        if is_temporal(field.dataType)
    }
    for entry in grain:
        column, unit = _parse_truncation(entry.expression)
        if (
            column in time_cols
            and unit in _LAST_DAY
            and is_temporal(groups.schema[entry.name].dataType)
        ):
            period_start = quoted(entry.name)
            return fact.on_days(
                column,
                get_day_range(
                    groups, period_start, _LAST_DAY[unit].format(period_start)
                ),
            )
    return fact.rows


def _parse_truncation(expression: Expression) -> tuple[str | None, str]:
    """Extract the column and unit from ``x``, ``date(x)``, ``trunc(x, unit)`` or ``date_trunc``."""
    call = isinstance(expression, str) and match_masked_sql(
        r"(?P<f>\w+)\((?P<x>_*)\)", expression
    )
    match call and (call["f"].lower(), *split_list(call["x"])):
        case "date" | "to_date", inner:
            return _parse_truncation(inner)
        case ("trunc", value, unit) | ("date_trunc", unit, value):
            return bare_column(value), unit.lower()
    return bare_column(expression), "'day'"
