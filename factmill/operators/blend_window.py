"""Adds window-function columns to a fact."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_date
from pyspark.sql.types import DateType

from factmill.errors import RecipeError
from factmill.functions.expressions import (
    Expression,
    NamedExpression,
    all_of,
    as_column,
    normalize_column_name,
    validate_choice,
    quoted,
    require_unique_names,
    split_list,
)
from factmill.functions.ordering import Ordering, build_ascending_keys, parse_ordering
from factmill.functions.sql_text import bare_column
from factmill.functions.types import is_temporal
from factmill.model import RUN_ID, Keyed
from factmill.operators.active_days import days_around
from factmill.operators.changes import cast_to_schema, require_writable
from factmill.operators.columns import drop_unreferenced_columns
from factmill.operators.lookup_join import lookup_join
from factmill.operators.sieve import candidates
from factmill.operators.slices import hot_key_test
from factmill.operators.split_window import Frame
from factmill.operators.stamps import run_stamp
from factmill.operators.window_calls import RANKINGS, parse_window_calls
from factmill.operators.window_frames import SlidingFrames
from factmill.operators.window_functions import OrderedFunctions
from factmill.sources.scratch import stage

log = logging.getLogger(__name__)

# Builds a result column from one window's helper columns, or returns None if unsupported.
_Builder = Callable[[OrderedFunctions, SlidingFrames], Column | None]

_PARTITION = "_partition"

_AGGREGATES = ("count", "sum", "avg", "min", "max")
_FUNCTIONS_WITH_EXPRESSION = (
    *(
        "lag",
        "lead",
        "difference",
        "fill_forward",
        "fill_backward",
        "first_value",
        "last_value",
    ),
    *(
        f"{frame_type}_{aggregate}"
        for frame_type in ("running", "total")
        for aggregate in _AGGREGATES
    ),
)
_FUNCTIONS_WITH_EXPRESSION_AND_ARG = (
    *("lag", "lead", "nth_value"),
    *(
        f"{frame_type}_{aggregate}"
        for frame_type in ("moving", "trailing")
        for aggregate in _AGGREGATES
    ),
)

# Supported functions, keyed by (has expression, has argument).
_FUNCTIONS = {
    (False, False): RANKINGS,
    (False, True): ("ntile",),
    (True, False): _FUNCTIONS_WITH_EXPRESSION,
    (True, True): _FUNCTIONS_WITH_EXPRESSION_AND_ARG,
}


@dataclass(frozen=True, eq=False)
class WindowColumn:
    """An output column of a window blend. ``ifnull`` replaces a null result.

    Without ``function``, ``expression`` is raw Spark SQL with its own ``over (...)`` clauses. Hot
    partitions are split for ranking functions, ``lag``, ``lead`` and standard aggregates over a
    ROWS frame. Any other call processes each hot partition in a single task and logs a warning.

    With ``function``, that function is applied to ``expression`` over the rule's partitions, which
    may be of any size. ``argument`` is the n of ``ntile``, ``nth_value``, ``lag`` and ``lead``, the
    number of preceding rows for a ``moving_*`` aggregate, or the lookback interval on the first
    sort key for a ``trailing_*`` aggregate (days for dates, otherwise seconds). ``first_value``,
    ``last_value`` and ``nth_value`` are evaluated over the entire partition.
    """

    alias: str
    expression: Expression | None = None
    function: str | None = None
    argument: int | None = None
    data_type: str | None = None
    ifnull: Expression | None = None

    def __post_init__(self):
        signature = (self.expression is not None, self.argument is not None)
        if self.function is not None:
            validate_choice(
                "window function",
                self.function,
                sorted(set().union(*_FUNCTIONS.values())),
            )
        has_valid_inputs = (
            self.function in _FUNCTIONS[signature]
            if self.function
            else signature == (True, False)
        )
        if not has_valid_inputs:
            raise RecipeError(
                f"window column {self.alias!r} takes other inputs than it was given"
            )
        is_sliding = (self.function or "").startswith(("moving_", "trailing_"))
        if self.argument is not None and self.argument < (0 if is_sliding else 1):
            raise RecipeError(
                f"the argument of window column {self.alias!r} is too small"
            )

    @property
    def name(self) -> str:
        return normalize_column_name(self.alias)


@dataclass(frozen=True)
class WindowRule:
    """Configuration for a window blend.

    ``partition_by`` and ``order_by`` apply to the columns that specify a ``function``. Null sorts
    as the largest value, and the fact key breaks ties.
    """

    columns: Sequence[WindowColumn]
    partition_by: str | Sequence[Expression] = ()
    order_by: Ordering = ()

    def __post_init__(self):
        if not self.columns:
            raise RecipeError("a window blend needs at least one column")
        require_unique_names(self.outputs)
        if any(
            (column.function or "").startswith("trailing_") for column in self.columns
        ):
            if not self.order_by or parse_ordering(self.order_by)[0].descending:
                raise RecipeError(
                    "trailing aggregates need an ordering led by an ascending time"
                )

    @property
    def outputs(self) -> list[str]:
        """Names of the columns that the blend writes."""
        return [column.name for column in self.columns]

    def expressions(self) -> list[Expression]:
        values = (
            expr
            for column in self.columns
            for expr in (column.expression, column.ifnull)
        )
        ordering = (term.expression for term in parse_ordering(self.order_by))
        return [
            *split_list(self.partition_by),
            *ordering,
            *(v for v in values if v is not None),
        ]


def blend_window(
    fact_df: DataFrame,
    rule: WindowRule,
    *,
    key: Sequence[str],
    run_id: int = 0,
    read_once: bool = False,
) -> DataFrame:
    """Return all fact rows with the rule's columns added or overwritten and a new run stamp.

    Expressions are evaluated against the pre-blend values, and existing columns keep their types.
    The fact is read more than once, so it should be stored or staged. Set ``read_once`` if the
    result is consumed only once, e.g. by a write, to compute helper columns after the shuffle
    instead of before it.
    """
    require_writable(rule.outputs, key)
    rows, values = _with_sql_expressions(fact_df, rule, key)
    function_columns = {
        f"_named{index}": column
        for index, column in enumerate(rule.columns)
        if column.function
    }
    if function_columns:
        builders = {
            alias: partial(_build_window_column, column)
            for alias, column in function_columns.items()
        }
        rows = rows if rows is fact_df else stage(rows)
        rows = _with_window(
            rows, _partition(rule), rule.order_by, key, builders, read_once
        )
        values |= {
            column.name: col(alias) for alias, column in function_columns.items()
        }

    # Aliasing an unchanged column would make Spark shuffle it twice if a window also reads it.
    output_columns = {name: col(quoted(name)) for name in fact_df.columns}
    output_columns[RUN_ID] = run_stamp(run_id).alias(RUN_ID)
    for column in rule.columns:
        name, value = column.name, values[column.name]
        if column.ifnull is not None:
            value = coalesce(value, as_column(column.ifnull))
        output_columns[name] = (
            NamedExpression(name, value, column.data_type).value().alias(name)
        )
    blended_df = rows.select(*output_columns.values())
    return cast_to_schema(blended_df, fact_df.schema)


def build_window_patch(fact: Keyed, rule: WindowRule, run_id: int = 0) -> DataFrame:
    """Return the key and output columns for only the rows whose values change in this run.

    Only partitions in which the run wrote or removed a row are recomputed, so no column, including
    raw SQL expressions, may read across the rule's ``partition_by`` boundaries. If the columns
    depend only on the previous and next row in time, only the days adjacent to the changed rows
    are recomputed.
    """
    existing_outputs = [name for name in rule.outputs if name in fact.columns]
    rows = drop_unreferenced_columns(
        fact.rows, [*fact.key, RUN_ID, *existing_outputs, *rule.expressions()]
    )
    rows = rows.withColumn("_is_reached", lit(True))
    if rule.partition_by and not fact.wholly_written_by(run_id):
        changed = fact.written_by(run_id)
        displaced = fact.displaced_by(run_id)
        changed = changed if displaced is None else changed.unionByName(displaced, True)
        affects_adjacent_only = (
            existing_outputs == rule.outputs and _uses_adjacent_rows_in_time(rows, rule)
        )
        filter_affected = (
            _filter_near_changes
            if affects_adjacent_only
            else _filter_changed_partitions
        )
        rows = stage(
            filter_affected(rows, changed, rule, fact.key).select(
                *map(quoted, rows.columns)
            )
        )

    rows = rows.withColumn("_old", struct(RUN_ID, *map(quoted, existing_outputs)))
    is_unchanged = all_of(
        f"{quoted(name)} <=> {'_old.' + quoted(name) if name in existing_outputs else 'null'}"
        for name in rule.outputs
    )
    patch_df = blend_window(rows, rule, key=fact.key).filter(
        col("_is_reached") & ~is_unchanged
    )
    return patch_df.select(*map(quoted, [*fact.key, *rule.outputs]))


def _filter_changed_partitions(
    rows: DataFrame, changed: DataFrame, rule: WindowRule, key: Sequence[str]
) -> DataFrame:
    partition_key = struct(*_partition(rule)).alias("_within")
    changed_partitions_df = stage(changed.select(partition_key).distinct())
    return lookup_join(
        rows.select("*", partition_key),
        changed_partitions_df,
        ["_within"],
        "left_semi",
        spread_by=key,
    )


def _filter_near_changes(
    rows: DataFrame, changed: DataFrame, rule: WindowRule, key: Sequence[str]
) -> DataFrame:
    """Keep the rows within two active days of a change.

    A change affects the nearest active day on each side, and recomputing that day requires the
    next active day beyond it as input.
    """
    partition_key = struct(*_partition(rule)).alias("_within")
    time_term = parse_ordering(rule.order_by)[0]
    null_sentinel = lit(
        -(1 << 31) if time_term.nulls_first != time_term.descending else (1 << 31) - 1
    )
    day = coalesce(
        unix_date(as_column(time_term.expression).cast("date")), null_sentinel
    )
    dated_df = rows.select("*", partition_key, day.alias("_day"))
    days_df = days_around(
        dated_df,
        changed.select(partition_key, day.alias("day")),
        "_within",
        "_day",
        reach=2,
    )
    days_df = stage(
        days_df.selectExpr("_within", "day as _day", "distance <= 1 as _is_reached")
    )
    candidates_df = candidates(
        dated_df.drop("_is_reached"), days_df, ["_within", "_day"]
    )
    return lookup_join(candidates_df, days_df, ["_within", "_day"], spread_by=key)


def _uses_adjacent_rows_in_time(rows: DataFrame, rule: WindowRule) -> bool:
    uses_adjacent_rows = all(
        column.function in ("lag", "lead", "difference")
        and column.argument in (None, 1)
        for column in rule.columns
    )
    first_sort_key = [
        as_column(term.expression) for term in parse_ordering(rule.order_by)[:1]
    ]
    return uses_adjacent_rows and any(
        is_temporal(field.dataType) for field in rows.select(*first_sort_key).schema
    )


def _with_window(
    rows: DataFrame,
    partition_keys: Sequence[Column],
    ordering: Ordering,
    key: Sequence[str],
    builders: dict[str, _Builder],
    read_once: bool = False,
) -> DataFrame:
    """Add each builder's window column, splitting hot keys. Skip builders that return None."""
    sort_keys = build_ascending_keys(rows, ordering)
    ordered = OrderedFunctions(ranked_by=len(sort_keys))
    sliding = SlidingFrames()
    window_columns = {name: build(ordered, sliding) for name, build in builders.items()}
    output_columns = [
        value.alias(name) for name, value in window_columns.items() if value is not None
    ]
    windowed_df = sliding.compute(rows, partition_keys, ordering, key)
    if sliding.is_used and ordered.is_used:
        windowed_df = stage(windowed_df)
    column_refs = _reference_columns_by_name(
        rows, [*partition_keys, *sort_keys], taken=key
    )
    partition_keys, sort_keys = (
        column_refs[: len(partition_keys)],
        column_refs[len(partition_keys) :],
    )
    windowed_df = ordered.compute(
        windowed_df, partition_keys, [*sort_keys, *key], shuffle_first=read_once
    )
    return windowed_df.select(*map(quoted, rows.columns), *output_columns)


def _reference_columns_by_name(
    rows: DataFrame, exprs: Sequence[Column], taken: Sequence[str]
) -> list[str | Column]:
    """Replace plain column references with their names, once each, to avoid shuffling copies."""
    available_names = set(rows.columns) - set(taken)
    column_refs = []
    for expr in exprs:
        (name,) = (projected_df := rows.select(expr)).columns
        is_plain_column = name in available_names and projected_df.sameSemantics(
            rows.select(quoted(name))
        )
        column_refs.append(name if is_plain_column else expr)
        available_names.discard(name)
    return column_refs


def _with_sql_expressions(
    fact_df: DataFrame, rule: WindowRule, key: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the fact with any helper columns added, and a Column for each raw SQL expression.

    Window calls over hot partitions are computed as helper columns where possible.
    """
    sql_exprs = {
        column.name: column.expression for column in rule.columns if not column.function
    }
    calls_by_column = {name: parse_window_calls(sql) for name, sql in sql_exprs.items()}
    call_aliases = {
        call.text: f"_call{n}"
        for n, call in enumerate(sum(calls_by_column.values(), []))
    }
    calls_by_window = defaultdict(dict)
    for call in sum(calls_by_column.values(), []):
        calls_by_window[call.partition_by, call.order_by][
            call_aliases[call.text]
        ] = call
    hot_predicates = {
        keys: _build_hot_partition_predicate(fact_df, keys, key)
        for keys in {keys for keys, _ in calls_by_window}
    }

    rows = fact_df
    for (partition_by, order_by), window_calls in calls_by_window.items():
        if hot_predicates[partition_by] is None:
            continue
        builders = {
            alias: partial(call.split, fact_df) for alias, call in window_calls.items()
        }
        ordering = parse_ordering(order_by, null_is_largest=False)
        rows = rows if rows.columns == fact_df.columns else stage(rows)
        hot_df, regular_df = _apart(rows, partition_by, hot_predicates[partition_by])
        hot_df = _with_window(
            hot_df, [*map(F.expr, partition_by)], ordering, key, builders
        )
        # Use Spark's native window for the rest: it needs one shuffle, while splitting may need several.
        split_fields = (
            field for field in hot_df.schema.toNullable() if field.name in window_calls
        )
        native_columns = {
            f.name: F.expr(window_calls[f.name].text).cast(f.dataType)
            for f in split_fields
        }
        rows = hot_df.unionByName(regular_df.withColumns(native_columns))
        for alias in window_calls.keys() - set(rows.columns):
            log.warning(
                "`%s` leaves a hot partition in one task; give it a frame of rows, or state it "
                "with `function`, `partition_by` and `order_by`",
                window_calls[alias].text,
            )

    for name, column_calls in calls_by_column.items():
        for call in reversed(column_calls):
            if call_aliases[call.text] in rows.columns:
                start, end = call.span
                sql_exprs[name] = (
                    sql_exprs[name][:start]
                    + call_aliases[call.text]
                    + sql_exprs[name][end:]
                )
    return rows, {name: as_column(sql) for name, sql in sql_exprs.items()}


def _build_hot_partition_predicate(
    fact_df: DataFrame, partition_by: Sequence[str], key: Sequence[str]
) -> Column | None:
    """Return a predicate matching the rows of hot partitions, or None if there are none.

    A partition with at most one row per date is bounded in size, so it is never considered hot.
    """
    non_partition_key = [
        name for name in key if name.lower() not in map(bare_column, partition_by)
    ]
    if [fact_df.schema[name].dataType for name in non_partition_key] in (
        [],
        [DateType()],
    ):
        return None
    return hot_key_test(_with_partition(fact_df, partition_by), [_PARTITION])


def _apart(
    rows: DataFrame, partition_by: Sequence[str], is_hot: Column
) -> list[DataFrame]:
    """Split the rows into those in hot partitions and the rest."""
    keyed_df = _with_partition(rows, partition_by)
    return [
        keyed_df.filter(predicate).drop(_PARTITION) for predicate in (is_hot, ~is_hot)
    ]


def _with_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    return rows.withColumn(_PARTITION, struct(lit(0), *map(F.expr, partition_by)))


def _build_window_column(
    column: WindowColumn, ordered: OrderedFunctions, sliding: SlidingFrames
) -> Column:
    function = column.function
    value = as_column(column.expression)
    n = column.argument
    if function in RANKINGS:
        return getattr(ordered, function)
    match function.split("_"):
        case ["ntile"]:
            return ordered.ntile(n)
        case ["nth", "value"]:
            return ordered.nth_value(value, n)
        case ["lag" | "lead"] if n not in (None, 1):
            return sliding.shifted(value, -n if function == "lag" else n)
        case ["running", aggregate]:
            return ordered.aggregate(aggregate, value, Frame.UP_TO_HERE)
        case ["total", aggregate]:
            return ordered.aggregate(aggregate, value, Frame.WHOLE)
        case ["moving" | "trailing" as frame_type, aggregate]:
            return sliding.aggregate(
                aggregate, value, (-n, 0), in_rows=frame_type == "moving"
            )
    return getattr(ordered, function)(value)


def _partition(rule: WindowRule) -> list[Column]:
    return [as_column(expression) for expression in split_list(rule.partition_by)]
