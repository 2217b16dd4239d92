"""Operations on half-open intervals ``[start, end)``, implemented without self-joins."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from factmill.functions.clock import TimeScale
from factmill.functions.expressions import Expression, as_column
from factmill.operators.split_window import WindowAggregate, Frame, SplitWindow

# Sentinel end date for open-ended intervals, since key columns cannot be null.
OPEN_END = dt.date(2199, 12, 31)

UNCOVERED_FROM = "uncovered_from"


def with_uncovered_from(
    intervals: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    *,
    tie_break: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Add ``uncovered_from``, the time from which no earlier interval of the key overlaps this one.

    The segments ``[uncovered_from, end)`` do not overlap within a key, and each belongs to the
    oldest active interval. See ``SplitWindow.over`` for ``bounded``.
    """
    max_end_df = _with_previous_max_end(
        intervals, key, start, end, tie_break, bounded
    ).rows()
    return max_end_df.withColumn(UNCOVERED_FROM, greatest(start, "_reach")).drop(
        "_reach"
    )


def merge_intervals(
    intervals: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    *,
    gap: int = 0,
    tie_break: Sequence[str] = (),
    bounded: bool = False,
) -> DataFrame:
    """Merge intervals with the same key that overlap, are adjacent or are at most ``gap`` apart.

    Each output row has the key, ``start``, ``end``, ``cnt_intervals`` and ``covered``, the duration
    covered by at least one interval. Durations are in days for dates and seconds otherwise. Empty
    and reversed intervals are ignored. See ``SplitWindow.over`` for ``bounded``.
    """
    scale = TimeScale.shared_by((intervals, start), (intervals, end))
    is_within_gap = scale.ticks(start) - scale.ticks("_reach") <= scale.span(gap)
    merged_start = when(is_within_gap, None).otherwise(F.col(start))
    added_coverage = scale.ticks(end) - scale.ticks(greatest(start, "_reach"))
    aggregates = {
        end: ("max", F.col(end)),
        "cnt_intervals": ("sum", lit(1)),
        "covered": ("sum", greatest(added_coverage, lit(0))),
    }
    window = _with_previous_max_end(intervals, key, start, end, tie_break, bounded)
    merged_df = window.stretches(start, merged_start, aggregates)
    return merged_df.withColumn("covered", F.col("covered") / scale.span(1))


def _with_previous_max_end(
    intervals: DataFrame,
    key: Sequence[str],
    start: str,
    end: str,
    tie_break: Sequence[str],
    bounded: bool,
) -> SplitWindow:
    """Drop empty intervals and add ``_reach``, the max end of the key's preceding intervals."""
    non_empty_df = intervals.filter(F.col(start) < F.col(end))
    window = SplitWindow.over(non_empty_df, key, [start, *tie_break], bounded=bounded)
    return window.fold(_reach=WindowAggregate("max", F.col(end), Frame.BEFORE))


def compute_active_count_deltas(
    df: DataFrame,
    key: Sequence[str],
    bounds_by_col: Mapping[str, tuple[Expression, Expression]],
    time_col: str,
) -> DataFrame:
    """Compute the net change in the number of active intervals per key and ``time_col``.

    ``bounds_by_col`` maps each output column to the ``(start, end)`` interval during which a row is
    active. A running sum of the deltas gives the active count.
    """
    events = []
    for name, bounds in bounds_by_col.items():
        start, end = map(as_column, bounds)
        for endpoint, delta in ((start, 1), (end, -1)):
            deltas = (
                lit(delta if col == name else 0).alias(col) for col in bounds_by_col
            )
            events.append(when(start < end, struct(endpoint.alias(time_col), *deltas)))
    return (
        df.select(*key, inline(array(*events)))
        .filter(isnotnull(time_col))
        .groupBy(*key, time_col)
        .agg(*(F.sum(name).alias(name) for name in bounds_by_col))
    )


def snapshots_to_intervals(
    snapshots: DataFrame, key: Sequence[str], date_col: str, state_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive daily snapshots with equal ``state_cols`` into SCD Type 2 intervals.

    State comparison is null-safe. Each interval spans ``cnt_snapshots`` rows and runs from
    ``date_start`` to ``date_expire``, where the next one starts. The input must have at most one
    snapshot per key and day, which also bounds each window partition by the number of days.
    """
    window = Window.partitionBy(*key).orderBy(date_col)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_state = struct(*state_cols)
    state_changes = snapshots.withColumns(
        {
            "_opens": ~lag(current_state).over(window).eqNullSafe(current_state),
            "_remaining": count("*").over(full_window) - row_number().over(window) + 1,
        }
    ).filter("_opens")
    return state_changes.select(
        *key,
        F.col(date_col).alias("date_start"),
        coalesce(lead(date_col).over(window), lit(OPEN_END)).alias("date_expire"),
        *state_cols,
        (F.col("_remaining") - lead("_remaining", 1, 0).over(window)).alias(
            "cnt_snapshots"
        ),
    )
