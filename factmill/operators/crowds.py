"""Keeps the cost of a range join linear when many ranges with the same key overlap.

If only the top-ranked range at each point is needed, most ranges in a dense overlap are never
selected. They are replaced by their upper envelope: short segments, each carrying the range that
ranks first throughout that segment.

Ranges are grouped by their pivot, the instant within them that is a multiple of the highest power
of two. All ranges in a group contain its pivot, so they are nested on either side of it, and a
running maximum gives the top-ranked one. At most one group per power of two covers any instant.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    struct,
    when,
)

from factmill.functions.clock import TimeScale
from factmill.functions.expressions import Expression, as_column, quoted
from factmill.functions.ordering import Ordering, build_ascending_keys, parse_ordering
from factmill.functions.types import is_orderable
from factmill.operators.lookup_join import Lookup
from factmill.operators.split_window import WindowAggregate, Frame, SplitWindow
from factmill.session import shuffle_partitions
from factmill.sources.scratch import stage

RANGE_START = "range_start"
RANGE_END = "range_end"
STANDS_FOR = "stands_for"

# Below this many overlapping ranges, joining them directly is cheaper than computing the envelope.
DENSE_OVERLAP_THRESHOLD = 160

_SAMPLE_ONE_IN = 16

_PIVOT = "_pivot"

# Each half of a range runs from its endpoint up to the pivot; the later half is negated to do so.
_SPLIT_AT_PIVOT_SQL = f"""
    inline(array(
        struct(1 as _side, _first as _edge, {_PIVOT} - 1 as _limit),
        struct(-1 as _side, -_last as _edge, -{_PIVOT} as _limit)
    ))
"""


@dataclass(frozen=True)
class RankingCriterion:
    """Ranks the ranges covering an instant by ``prefer``, breaking ties by greatest key.

    If ``start`` or ``end`` is set, the criterion applies only to that part of each range.
    """

    prefer: Ordering = ()
    start: str | None = None
    end: str | None = None

    def rank(self, ranges: DataFrame) -> Column:
        """Build a sort key that is largest for the top-ranked range."""
        reversed_order = [term.reversed() for term in parse_ordering(self.prefer)]
        return struct(lit(0), *build_ascending_keys(ranges, reversed_order))

    def covers(self, time: Column) -> Column:
        """Check whether a time within a range is also within this criterion's bounds."""
        start, end = (
            expr(bound) if bound else time for bound in (self.start, self.end)
        )
        return (greatest(time, start) == time) & (least(time, end) == time)


def find_dense_overlaps(
    ranges: DataFrame,
    *,
    on: Sequence[str],
    start: Expression,
    end: Expression,
    size: int = DENSE_OVERLAP_THRESHOLD,
) -> DataFrame | None:
    """Return a row with the ``on`` columns per group of about ``size`` or more overlapping ranges.

    Returns None if their total pair count is less than one task's workload. Group sizes are
    estimated from a sample, which affects only the execution strategy, never the join result.
    """
    sampled_df = _with_pivot(ranges.sample(1 / _SAMPLE_ONE_IN, seed=1), start, end)
    groups = sampled_df.groupBy(*map(quoted, on), _PIVOT)
    groups = groups.agg(expr(f"double(count(*)) * {_SAMPLE_ONE_IN} as _size"))
    pair_count_sql = f"sum(_size * _size) filter (where _size >= {size})"
    range_count, pair_count = groups.selectExpr("sum(_size)", pair_count_sql).first()
    if not pair_count or pair_count < range_count / shuffle_partitions(
        ranges.sparkSession
    ):
        return None
    return stage(groups.filter(col("_size") >= size))


def reduce_dense_overlaps(
    ranges: DataFrame,
    *,
    on: Sequence[str],
    key: Sequence[str],
    start: Expression,
    end: Expression,
    contenders: Sequence[RankingCriterion],
) -> DataFrame:
    """Replace densely overlapping ranges with the segments of their upper envelope.

    All output rows have inclusive bounds ``range_start`` and ``range_end``. For each ``on`` value
    and instant, the top-ranked range under each criterion is preserved, possibly more than once.
    ``stands_for`` is the number of ranges a row represents, so its sum is an exact count if the
    criteria's bounds partition each range without overlap.
    """
    reduced_df = try_reduce_dense_overlaps(
        ranges, on=on, key=key, start=start, end=end, contenders=contenders
    )
    return (
        _with_unit_weight(_with_range_bounds(ranges, start, end))
        if reduced_df is None
        else reduced_df
    )


def try_reduce_dense_overlaps(
    ranges: DataFrame,
    *,
    on: Sequence[str],
    key: Sequence[str],
    start: Expression,
    end: Expression,
    contenders: Sequence[RankingCriterion],
) -> DataFrame | None:
    """Like ``reduce_dense_overlaps``, but return None if no ranges are split."""
    bounded_df = _with_range_bounds(ranges, start, end)
    dense_groups = find_dense_overlaps(
        bounded_df, on=on, start=RANGE_START, end=RANGE_END
    )
    # The envelope takes a max over entire rows, and map and variant types are not orderable.
    if dense_groups is None or not is_orderable(ranges.schema):
        return None
    lookup = Lookup(_with_pivot(bounded_df, RANGE_START, RANGE_END), [*on, _PIVOT], key)
    scale = TimeScale.shared_by((bounded_df, RANGE_START), (bounded_df, RANGE_END))
    entries = _explode_by_criterion(
        lookup.join(dense_groups, "left_semi"), ranges.columns, key, contenders, scale
    )
    segments = _compute_upper_envelope(entries, [*on, "_contest"]).select(
        "_entry._row.*",
        scale.time(col("_first")).alias(RANGE_START),
        scale.time(col("_last")).alias(RANGE_END),
        STANDS_FOR,
    )
    return _with_unit_weight(lookup.join(dense_groups, "left_anti").drop(_PIVOT)).union(
        segments
    )


def _with_range_bounds(
    ranges: DataFrame, start: Expression, end: Expression
) -> DataFrame:
    return ranges.withColumns(
        {RANGE_START: as_column(start), RANGE_END: as_column(end)}
    )


def _with_unit_weight(ranges: DataFrame) -> DataFrame:
    return ranges.select("*", lit(1).cast("long").alias(STANDS_FOR))


def _explode_by_criterion(
    ranges: DataFrame,
    columns: Sequence[str],
    key: Sequence[str],
    criteria: Sequence[RankingCriterion],
    scale: TimeScale,
) -> DataFrame:
    """Emit a row per range and criterion, with tick bounds and an ``_entry`` to maximize."""
    subranges, ranks = [], []
    for index, criterion in enumerate(criteria):
        first = greatest(
            scale.ticks(RANGE_START), scale.ticks(criterion.start or RANGE_START)
        )
        last = least(scale.ticks(RANGE_END), scale.ticks(criterion.end or RANGE_END))
        subranges.append(struct(lit(index), first, last))
        ranks.append(when(col("_contest") == index, criterion.rank(ranges)))
    entry = struct(
        *ranks, *map(quoted, key), struct(*map(quoted, columns)).alias("_row")
    )
    exploded_df = ranges.select(
        "*", inline(array(*subranges)).alias("_contest", "_first", "_last")
    )
    return exploded_df.withColumn("_entry", entry)


def _compute_upper_envelope(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return segments ``[_first, _last]`` with their max ``_entry`` and covering range count."""
    partition_cols = [*group_cols, "_side", "_limit"]
    endpoints = (
        _with_pivot(entries, "_first", "_last")
        .select(*map(quoted, group_cols), "_entry", expr(_SPLIT_AT_PIVOT_SQL))
        .filter("_edge <= _limit")
        .groupBy(*map(quoted, partition_cols), "_edge")
        .agg(F.max("_entry").alias("_entry"), count("*").alias(STANDS_FOR))
    )
    aggs = {
        "_entry": WindowAggregate("max", col("_entry"), Frame.UP_TO_HERE),
        STANDS_FOR: WindowAggregate("sum", col(STANDS_FOR), Frame.UP_TO_HERE),
        "_next_edge": WindowAggregate("first", col("_edge"), Frame.AFTER),
    }
    segments = (
        SplitWindow.over(stage(endpoints), partition_cols, ["_edge"])
        .fold(**aggs)
        .rows()
    )
    bounds = expr("_side * _edge"), expr("_side * coalesce(_next_edge - 1, _limit)")
    return segments.withColumns({"_first": least(*bounds), "_last": greatest(*bounds)})


def _with_pivot(ranges: DataFrame, start: Expression, end: Expression) -> DataFrame:
    """Drop empty ranges and add the pivot column."""
    scale = TimeScale.shared_by((ranges, start), (ranges, end))
    first, last = scale.ticks(start), scale.ticks(end)
    return ranges.filter(first <= last).withColumn(_PIVOT, _pivot(first, last))


def _pivot(first: Column, last: Column) -> Column:
    """Clear the bits of ``last`` below the highest bit in which it differs from ``first``."""
    low_bits = length(F.bin(first.bitwiseXOR(last))) - 1
    return call_function(
        "shiftleft", call_function("shiftright", last, low_bits), low_bits
    )
