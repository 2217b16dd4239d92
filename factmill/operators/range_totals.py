"""Aggregate events over many time ranges using prefix sums instead of a range join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when, xxhash64

from factmill.functions.clock import TimeScale
from factmill.functions.expressions import Expression, all_not_null, as_column, quoted
from factmill.operators.split_window import WindowAggregate, Frame, SplitWindow


def compute_range_totals(
    ranges: DataFrame,
    events: DataFrame,
    *,
    on: Sequence[str],
    key: Sequence[str],
    start: Expression,
    end: Expression,
    time: Expression,
    sums: Mapping[str, Expression],
) -> DataFrame:
    """Return each range's ``key`` and aggregates of the events in it with equal ``on`` columns.

    The aggregates are ``n_events``, each of ``sums`` (integers only), ``first_time`` and
    ``last_time``; all are null for a range with no events. Both bounds are inclusive. Null keys,
    times and bounds never match.

    Each range adds a start row and an end row to the event timeline, and its totals are the
    difference between the running totals at those rows. The cost is therefore independent of how
    much the ranges overlap.
    """
    scale = TimeScale.shared_by((events, time), (ranges, start), (ranges, end))
    measures = {"n_events": lit(1)} | {
        name: as_column(value) for name, value in sums.items()
    }
    event_rows = events.select(
        *map(quoted, on),
        scale.ticks(time).alias("_ticks"),
        lit(0).alias("_edge"),
        as_column(time).alias("_time"),
        *(measure.alias(f"_amount{i}") for i, measure in enumerate(measures.values())),
    ).filter(all_not_null([*on, "_ticks"]))

    lower = scale.ticks(start)
    upper = scale.ticks(end)
    endpoints = [
        struct(when(lower <= upper, bound), lit(sign))
        for bound, sign in ((lower, -1), (upper, 1))
    ]
    boundary_rows = ranges.select(
        *map(quoted, on),
        struct(*map(quoted, key)).alias("_key"),
        inline(array(*endpoints)).alias("_ticks", "_edge"),
    )
    running_totals = {
        f"_total{i}": WindowAggregate("sum", col(f"_amount{i}"), Frame.UP_TO_HERE)
        for i in range(len(measures))
    }
    timeline = boundary_rows.unionByName(event_rows, allowMissingColumns=True)
    boundary_totals = (
        SplitWindow.over(timeline, on, ["_ticks", "_edge", xxhash64("_key")])
        .fold(
            _previous=WindowAggregate("last", col("_time"), Frame.UP_TO_HERE),
            _next=WindowAggregate("first", col("_time"), Frame.AFTER),
            **running_totals,
        )
        .rows()
        .filter("_edge <> 0")
    )
    totals = boundary_totals.groupBy("_key").agg(
        *(
            F.sum(col("_edge") * col(total_col)).alias(name)
            for name, total_col in zip(measures, running_totals)
        ),
        expr("max(if(_edge < 0, _next, null)) as first_time"),
        expr("max(if(_edge > 0, _previous, null)) as last_time"),
    )
    result_cols = (
        when(col("n_events") > 0, col(quoted(c))).alias(c) for c in totals.columns[1:]
    )
    return totals.select("_key.*", *result_cols)
