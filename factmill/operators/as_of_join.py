"""As-of join: match each row to the nearest row in time of another table, without join fan-out."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, max_by, struct, when

from factmill.functions.clock import TimeScale
from factmill.functions.expressions import (
    Expression,
    all_not_null,
    as_column,
    validate_choice,
    quoted,
)
from factmill.functions.ordering import (
    Ordering,
    SortTerm,
    build_ascending_keys,
    parse_ordering,
)
from factmill.functions.sql_text import bare_column
from factmill.operators.slices import tie_break_hash, hot_key_test
from factmill.operators.split_window import WindowAggregate, Frame, SplitWindow

DIRECTIONS = ("backward", "forward", "nearest")

_NEAREST_MATCH_SQL = """
    case
        when _later is null then _earlier
        when _earlier is null then _later
        when _ticks - _earlier._ticks < _later._ticks - _ticks then _earlier
        when _ticks - _earlier._ticks > _later._ticks - _ticks then _later
        else if(_earlier._rank >= _later._rank, _earlier, _later)
    end
"""


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str],
    left_time: Expression,
    right_time: Expression,
    left_key: Sequence[str],
    right_on: Sequence[str] | None = None,
    direction: str = "backward",
    within: int | None = None,
    prefer: Ordering = (),
    into: str = "match",
) -> DataFrame:
    """Add the struct ``into`` to each left row: the nearest right row matching ``on``, or null.

    ``backward`` searches at or before the left time, ``forward`` at or after it, and ``nearest``
    in both directions. ``within`` is the inclusive tolerance, in days for dates and seconds
    otherwise. Ties go to the first row in ``prefer`` order. ``on`` may be empty. Null join keys and
    null times never match. ``left_key`` identifies left rows, so that many rows with the same time
    can be split across partitions.

    Both sides are unioned and sorted, and the latest right row is forward-filled. The cost is that
    of a sort, regardless of how many rows share a join key.
    """
    validate_choice("direction", direction, DIRECTIONS)
    time_scale = TimeScale.shared_by((left, left_time), (right, right_time))
    sign = -1 if direction == "forward" else 1
    reversed_terms, helper_cols = _bind_terms_to_row_struct(
        right, [term.reversed() for term in parse_ordering(prefer)]
    )

    # Rename the join key on both sides, or Spark won't recognize that they can be co-partitioned.
    join_key = [f"_equal{index}" for index in range(len(on))]
    candidate_df = right.select(
        *(
            col(quoted(name)).alias(alias)
            for alias, name in zip(join_key, right_on or on, strict=True)
        ),
        (time_scale.ticks(right_time) * sign).alias("_ticks"),
        struct(*map(quoted, right.columns)).alias("_row"),
        *(value.alias(name) for name, value in helper_cols.items()),
    ).filter(all_not_null([*join_key, "_ticks"]))
    rank_fields = (
        key.alias(f"part{i}")
        for i, key in enumerate(build_ascending_keys(candidate_df, reversed_terms))
    )
    is_candidate = isnotnull("_row")
    rank = when(is_candidate, struct(lit(0), *rank_fields))
    candidate = when(is_candidate, struct("_ticks", rank.alias("_rank"), "_row"))
    aggregates = {"_earlier": WindowAggregate("last", candidate, Frame.UP_TO_HERE)}
    if direction == "nearest":
        aggregates["_later"] = WindowAggregate("first", candidate, Frame.AFTER)

    # Only the preferred right row per key and time can match. A lookahead would reach the others
    # first, and without them a daily left side bounds each window by the number of days.
    # Deduplication costs an extra shuffle, so for the latter purpose it only pays off for hot keys.
    def deduplicate_candidates(df: DataFrame) -> DataFrame:
        best_row = max_by(struct("_row", *helper_cols), rank).alias("_best")
        group_cols = [*join_key, "_ticks"]
        return df.groupBy(*group_cols).agg(best_row).select(*group_cols, "_best.*")

    is_daily = (
        bool(on)
        and time_scale is TimeScale.DAYS
        and _is_unique_per_time(left_key, on, left_time)
    )
    if direction == "nearest":
        candidate_df = deduplicate_candidates(candidate_df)
    elif is_daily and (is_hot := hot_key_test(candidate_df, join_key)) is not None:
        candidate_df = candidate_df.filter(~is_hot).unionByName(
            deduplicate_candidates(candidate_df.filter(is_hot))
        )

    # `_probe` is null on right rows, so they sort before left rows with the same time.
    probe_df = left.withColumns(
        {
            "_ticks": time_scale.ticks(left_time) * sign,
            "_probe": tie_break_hash(left_key),
        }
    ).withColumnsRenamed(dict(zip(on, join_key)))
    combined_df = probe_df.unionByName(candidate_df, allowMissingColumns=True)
    order_by = ["_ticks", "_probe", rank]
    matched_df = (
        SplitWindow.over(
            combined_df,
            join_key,
            order_by,
            bounded=is_daily,
            shuffle_first=bool(reversed_terms),
        )
        .fold(**aggregates)
        .rows()
        .filter("_probe is not null")
        .withColumnsRenamed(dict(zip(join_key, on)))
        .withColumn(
            "_match", expr(_NEAREST_MATCH_SQL if direction == "nearest" else "_earlier")
        )
    )
    distance = expr("abs(_ticks - _match._ticks)")
    within_tolerance = (
        distance.isNotNull() if within is None else distance <= time_scale.span(within)
    )
    return matched_df.select(
        *map(quoted, left.columns),
        when(within_tolerance, col("_match._row")).alias(into),
    )


def _bind_terms_to_row_struct(
    right: DataFrame, terms: Sequence[SortTerm]
) -> tuple[list[SortTerm], dict[str, Column]]:
    """Return sort terms with plain columns bound to ``_row``, and helper columns for the rest."""
    fields = {quoted(name.lower()) for name in right.columns}
    bound_terms, helper_cols = [], {}
    for index, term in enumerate(terms):
        name = bare_column(term.expression)
        field = quoted(name) if name else term.expression
        # If a column is named s or t, a reference like `t.x` would resolve to its nested field.
        if (
            isinstance(field, str)
            and field in fields
            and fields.isdisjoint(map(quoted, "st"))
        ):
            bound_terms.append(replace(term, expression=f"_row.{field}"))
        else:
            helper_cols[f"_prefer{index}"] = as_column(term.expression)
            bound_terms.append(replace(term, expression=f"_prefer{index}"))
    return bound_terms, helper_cols


def _is_unique_per_time(
    key: Sequence[str], on: Sequence[str], time_expr: Expression
) -> bool:
    """Return whether ``time_expr`` is a plain column that, with ``on``, covers the whole key."""
    column_match = isinstance(time_expr, str) and re.fullmatch(
        r"(?:\w+\.)?(\w+)", time_expr
    )
    return bool(column_match) and set(key) <= {*on, column_match[1]}
