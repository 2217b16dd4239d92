"""Point-in-interval range join, implemented as an equi-join on time bins (cells)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from factmill.errors import RecipeError
from factmill.functions.clock import TimeScale, floor_to_multiple
from factmill.functions.expressions import Expression, as_column, validate_choice
from factmill.operators.salted_join import salted_join

# A range that would span more bins than this moves to a grid that is coarser by the same factor.
MAX_CELLS = 512

# Widen sparse bins by this factor if the average number of pairs per row stays within the limit.
_CELL_GROWTH_FACTOR = 16
_SPARSE_PAIRS_PER_ROW = 4
_SAMPLE_ONE_IN = 16


class _OverlapStats(NamedTuple):
    """Bounds of the overlap between points and ranges, and max and median range length, in ticks."""

    first: int
    last: int
    longest: int
    median: int


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    *,
    time: Expression,
    start: Expression,
    end: Expression,
    cell: int | None = None,
    condition: Expression | None = None,
    keep: str = "pairs",
    salted_on: Sequence[tuple[Expression, Expression]] | None = None,
    keyed_by: Sequence[tuple[Expression, Expression]] = (),
    cell_as: str | None = None,
) -> DataFrame:
    """Join points to ranges where ``start <= time <= end`` and ``condition`` holds.

    With ``keep="points"`` or ``"ranges"``, run a semi join instead, which returns each matching row
    of that side at least once.

    Given only the inequalities, Spark would compare all rows that share the condition's equi-join
    keys, or all rows if there are none. Here each range is exploded into the bins it spans, so a
    point is compared only with nearby ranges. ``cell`` is the bin width (days for dates, otherwise
    seconds). It affects only performance and defaults to twice the median range length.

    Both sides are first restricted to their overlapping time span. This bounds open-ended ranges
    and keeps historical data out of the shuffle when one side has only recent rows. It costs one
    column-pruned scan of each side, so both should be cheap to read.

    If ``salted_on`` gives the condition's (point, range) join keys, a second pass detects skewed
    bins, which are then salted across all tasks.

    If ``keyed_by`` gives those join keys, a sample determines whether each key's rows are sparse
    enough in time to use wider bins. Very few ranges are then shuffled more than once.

    ``cell_as`` names an added column that has the same value on all pairs of a point. Grouping by
    it and by the point-side join keys reuses the join's partitioning.
    """
    validate_choice("result to keep", keep, ("pairs", "points", "ranges"))
    if cell is not None and cell < 1:
        raise RecipeError("the cell width of a range join must be at least 1")
    scale = TimeScale.shared_by((points, time), (ranges, start), (ranges, end))
    point_ticks = scale.ticks(time)
    lower = scale.ticks(start)
    upper = scale.ticks(end)
    overlap = _compute_overlap_stats(
        points, point_ticks, ranges, lower, upper, with_median=cell is None
    )

    widths = [2 * overlap.median + scale.span(1) if cell is None else scale.span(cell)]
    if (
        keyed_by
        and (coarse_width := widths[0] * _CELL_GROWTH_FACTOR)
        < overlap.last - overlap.first
    ):
        point_key, range_key = zip(*keyed_by)
        sample = _sample_cells(points, point_key, [point_ticks], coarse_width)
        if _are_sparse(
            sample.union(_sample_cells(ranges, range_key, [lower, upper], coarse_width))
        ):
            widths = [coarse_width]
    while widths[-1] * MAX_CELLS < overlap.longest:
        widths.append(widths[-1] * MAX_CELLS)

    binned_points = (
        points.filter(
            as_column(time).between(scale.time(overlap.first), scale.time(overlap.last))
        )
        .withColumn("_point_grid", explode(lit(widths).cast("array<long>")))
        .withColumn("_point_cell", floor_to_multiple(point_ticks, col("_point_grid")))
    )

    clipped_start = greatest(lower, lit(overlap.first))
    clipped_end = least(upper, lit(overlap.last))
    eligible_widths = (
        when(clipped_end - clipped_start <= width * MAX_CELLS, width)
        for width in widths[:-1]
    )
    bin_width = col("_range_grid")
    bins = sequence(
        floor_to_multiple(clipped_start, bin_width),
        greatest(clipped_start, clipped_end),
        bin_width,
    )
    binned_ranges = (
        ranges.filter((lower <= upper) & (clipped_start <= clipped_end))
        .withColumn(
            "_range_grid", coalesce(*eligible_widths, lit(widths[-1])).cast("long")
        )
        .withColumn("_range_cell", explode(bins))
    )

    join_condition = expr("_point_cell = _range_cell and _point_grid = _range_grid")
    join_condition &= point_ticks.between(lower, upper)
    if condition is not None:
        join_condition &= as_column(condition)
    left, right = (
        (binned_ranges, binned_points)
        if keep == "ranges"
        else (binned_points, binned_ranges)
    )
    how = "inner" if keep == "pairs" else "left_semi"
    if salted_on is None:
        joined = left.join(right, join_condition, how)
    else:
        join_keys = [("_point_cell", "_range_cell"), *salted_on]
        join_keys += [("_point_grid", "_range_grid")] if len(widths) > 1 else []
        join_keys = (
            [pair[::-1] for pair in join_keys] if keep == "ranges" else join_keys
        )
        advice = "if each time picks one range, `in_range` with `contenders` needs none"
        joined = salted_join(left, right, join_keys, join_condition, how, advice)
    if cell_as is not None:
        # With multiple grids a point falls into multiple bins, so use a constant instead.
        joined = joined.withColumn(
            cell_as, col("_point_cell") if len(widths) == 1 else lit(0)
        )
    return joined.drop("_point_grid", "_point_cell", "_range_grid", "_range_cell")


def _sample_cells(
    df: DataFrame, key: Sequence[Expression], times: Sequence[Column], width: int
) -> DataFrame:
    """Sample rows and emit a (key, bin) hash for each distinct bin a row's ``times`` fall into."""
    bin_hashes = (
        xxhash64(*map(as_column, key), floor_to_multiple(time, width)) for time in times
    )
    sample = df.sample(1 / _SAMPLE_ONE_IN, seed=len(times))
    return sample.select(explode(array_distinct(array(*bin_hashes))).alias("cell"))


def _are_sparse(sampled_bins: DataFrame) -> bool:
    """Check if bins are sparse. A bin of n points and ranges has at most n / 4 pairs per row."""
    bin_counts = sampled_bins.groupBy("cell").agg(expr("double(count(*)) as n"))
    (avg_neighbours,) = bin_counts.selectExpr(
        "zeroifnull(sum(n * (n - 1)) / sum(n))"
    ).first()
    return avg_neighbours * _SAMPLE_ONE_IN / 4 <= _SPARSE_PAIRS_PER_ROW


def _compute_overlap_stats(
    points: DataFrame,
    point_ticks: Column,
    ranges: DataFrame,
    lower: Column,
    upper: Column,
    with_median: bool,
) -> _OverlapStats:
    combined = points.select(point_ticks.alias("at")).unionByName(
        ranges.select(lower.alias("lower"), upper.alias("upper")),
        allowMissingColumns=True,
    )
    length_sql = "cast(upper as double) - lower"
    first, last, *lengths = combined.selectExpr(
        "zeroifnull(greatest(min(at), min(lower)))",
        "zeroifnull(least(max(at), max(upper)))",
        f"max({length_sql})",
        f"percentile_approx({length_sql}, 0.5, 100)" if with_median else "0",
    ).first()
    return _OverlapStats(
        first,
        last,
        *(max(0, min(int(length or 0), last - first)) for length in lengths),
    )
