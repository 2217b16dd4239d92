"""Skew-tolerant running aggregates over ordered window partitions.

Spark evaluates each window partition in a single task, so a key that holds a third of a table
stalls the job. This module splits such hot keys into slices. It computes a partial aggregate per
slice, accumulates those few partials across slices, and merges that carry-over into each row's
slice-local window result. The result is exact, the rows are shuffled once, and other keys incur no
extra cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    nth_value,
    rank,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DataType

from factmill.functions.expressions import quoted
from factmill.functions.types import add_preserving_precision
from factmill.operators.slices import SLICE, keys_are_whole, slice_hot_keys


class Frame(Enum):
    """The window frame of an aggregate, relative to the current row."""

    BEFORE = auto()
    UP_TO_HERE = auto()
    FROM_HERE = auto()
    AFTER = auto()
    WHOLE = auto()

    @property
    def looks_back(self) -> bool:
        return self in (Frame.BEFORE, Frame.UP_TO_HERE, Frame.WHOLE)


# Upper bound of each frame, starting from `unbounded preceding`. Forward-looking frames are
# evaluated in reverse sort order.
_FRAME_END = {
    Frame.BEFORE: "1 preceding",
    Frame.UP_TO_HERE: "current row",
    Frame.FROM_HERE: "current row",
    Frame.AFTER: "1 preceding",
    Frame.WHOLE: "unbounded following",
}

# Maps each row-level frame to the slice-level frame of the slices it covers in full.
_CROSS_SLICE_FRAMES = {
    Frame.BEFORE: Frame.BEFORE,
    Frame.UP_TO_HERE: Frame.BEFORE,
    Frame.FROM_HERE: Frame.AFTER,
    Frame.AFTER: Frame.AFTER,
    Frame.WHOLE: Frame.WHOLE,
}

# Spark's `first` and `last` aggregates are non-deterministic: they depend on row arrival order.
_POSITIONAL_AGGREGATES = {"first": "min_by", "last": "max_by"}

# Only the first and last peer groups of a slice can extend into other slices.
_CARRIED_RANKS = """
    coalesce(if(_rank = 1, _carry._head_rank, null), _rank + zeroifnull(_carry._before)) as rank,
    _dense + zeroifnull(_carry._groups_before) as dense_rank,
    coalesce(
        if(_through = _carry._size, _carry._tail_through, null),
        _through + zeroifnull(_carry._before)
    ) as through
"""


@dataclass(frozen=True, eq=False)
class WindowAggregate:
    """The ``sum``, ``min``, ``max``, ``first`` or ``last`` of the non-null values in a frame."""

    function: str
    value: Column
    frame: Frame


@dataclass(frozen=True, eq=False)
class SplitWindow:
    """A DataFrame prepared for window functions that share a single shuffle.

    Each function can reference the original input columns. Its partial aggregates are computed
    from ``_input`` to avoid repeating the shuffle of previously applied functions.
    """

    _rows: DataFrame
    _input: DataFrame
    _key: list[str]
    _order: list[str]
    _helpers: list[str]
    _is_sliced: bool

    @classmethod
    def over(
        cls,
        df: DataFrame,
        partition_by: Sequence[str | Column],
        order_by: Sequence[str | Column],
        *,
        bounded: bool = False,
        shuffle_first: bool = False,
    ) -> SplitWindow:
        """Create a window with each partition sorted by ``order_by`` ascending, nulls first.

        Rows that tie on ``order_by`` cannot be split across slices, so end it with a unique
        tiebreaker. Pass ``bounded`` to skip hot key detection when partitions are known to be
        small, such as one row per key and day.

        With ``shuffle_first``, computed sort keys and aggregate inputs are evaluated after the
        shuffle, so they do not increase its size. Spark then runs that shuffle even for a query
        that uses none of the results, so this option suits DataFrames that are read once.
        """
        df, key_cols, key_helpers = _alias_computed_columns(
            df, partition_by, "_partition"
        )
        df, order_cols, order_helpers = _alias_computed_columns(df, order_by, "_order")
        sliced_df = None if bounded else slice_hot_keys(df, key_cols, order_cols)
        helper_cols = [*key_helpers, *order_helpers, SLICE]
        df = df if sliced_df is None else sliced_df
        window = cls(df, df, key_cols, order_cols, helper_cols, sliced_df is not None)
        if not shuffle_first or not window._partition or keys_are_whole():
            return window
        shuffled_df = df.drop(*order_helpers).repartition(
            *map(quoted, window._partition)
        )
        return replace(
            window, _rows=_alias_computed_columns(shuffled_df, order_by, "_order")[0]
        )

    def fold(self, **aggregates: WindowAggregate) -> SplitWindow:
        """Add one column per window aggregate."""
        if not aggregates:
            return self
        input_cols = {_input(name): agg.value for name, agg in aggregates.items()}
        windowed_df = self._rows.withColumns(input_cols).withColumns(
            _build_window_expressions(aggregates, self._partition, self._order)
        )
        if self._is_sliced:
            carry_df = self._carries(self._input.withColumns(input_cols), aggregates)
            windowed_df = self._add_carries(windowed_df, carry_df, aggregates)
        return replace(self, _rows=windowed_df.drop(*input_cols))

    def ranks(self, name: str, ranked_by: int) -> SplitWindow:
        """Add a struct column with the fields ``rank``, ``dense_rank`` and ``through``.

        Peers are rows that tie on the first ``ranked_by`` sort columns. ``through`` is the
        cumulative row count up to and including the current row's last peer.
        """
        rank_keys = [col(quoted(column)) for column in self._order[:ranked_by]] or [
            lit(0)
        ]
        slice_window = Window.partitionBy(*map(quoted, self._partition)).orderBy(
            *rank_keys
        )
        local_ranks = {"_rank": rank(), "_dense": dense_rank(), "_through": count("*")}
        df = self._rows.withColumns(
            {n: f.over(slice_window).cast("long") for n, f in local_ranks.items()}
        )
        rank_sql = "_rank as rank, _dense as dense_rank, _through as through"
        if self._is_sliced:
            df = self._with_carries(df, self._rank_carries(rank_keys))
            rank_sql = _CARRIED_RANKS
        ranked_df = df.withColumn(name, expr(f"struct({rank_sql})"))
        return replace(self, _rows=ranked_df.drop(*local_ranks, "_carry"))

    def nth(self, name: str, value: Column, n: int) -> SplitWindow:
        """Add the ``value`` of the ``n``-th row of each partition."""
        full_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df = self._rows.withColumn(name, nth_value(value, n).over(full_window))
        if not self._is_sliced:
            return replace(self, _rows=df)
        sizes_df = self._by_slice(self._input, count("*").alias("_size"))
        local_position = n - F.sum("_size").over(self._across) + col("_size")
        positions_df = sizes_df.select(
            "_slice_id", "_size", local_position.alias("_carry")
        )
        # For each hot key, reshuffle only the slice that contains the n-th row.
        target_slices_df = positions_df.filter(
            col("_carry").between(1, col("_size"))
        ).drop("_size")
        nth_df = (
            self._with_carries(self._input, target_slices_df, "inner")
            .withColumn("_place", row_number().over(self._within))
            .filter("_place = _carry")
            .select(self._key_id().alias("_key_id"), value.alias("_carry"))
        )
        df = df.join(broadcast(nth_df), self._key_id() == col("_key_id"), "left")
        result = when(isnull(SLICE), col(name)).otherwise(col("_carry"))
        return replace(self, _rows=df.withColumn(name, result).drop(*nth_df.columns))

    def stretches(
        self,
        name: str,
        start_marker: Column,
        aggregates: Mapping[str, tuple[str, Column]],
    ) -> DataFrame:
        """Aggregate segments of consecutive rows, each beginning at a non-null ``start_marker``.

        Returns one row per segment with the key, the start marker as ``name``, and the ``sum``,
        ``min`` or ``max`` of each value in ``aggregates``. Markers must begin on the first row of a
        key and increase in sort order. Both markers and values may reference columns added by
        other window functions.
        """
        key_cols = [*map(quoted, self._key)]
        partition_cols = [*map(quoted, self._partition)]
        running_window = self._within.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        boundary_cols = {
            "_opened": F.max(start_marker).over(running_window),
            "_is_last": lead(lit(False), 1, True).over(self._within),
        }
        partial_aggs = (
            call_function(function, value).alias(n)
            for n, (function, value) in aggregates.items()
        )
        segments = self._rows.withColumns(boundary_cols).groupBy(
            *partition_cols, "_opened"
        )
        segments = segments.agg(F.max("_is_last").alias("_is_last"), *partial_aggs)
        if self._is_sliced:
            # Only the first and last segments of a slice can span slices, so only they are merged.
            local_segment_id = when(isnull(SLICE) | ~col("_is_last"), col("_opened"))
            cross_slice_window = Window.partitionBy(*key_cols, "_apart").orderBy(
                SLICE, "_opened"
            )
            segments = (
                segments.withColumn("_apart", local_segment_id)
                .withColumn("_opened", F.max("_opened").over(cross_slice_window))
                .groupBy(*key_cols, "_apart", "_opened")
                .agg(
                    *(
                        expr(f"{f}({quoted(n)})").alias(n)
                        for n, (f, _) in aggregates.items()
                    )
                )
            )
        return segments.select(
            *key_cols, col("_opened").alias(name), *map(quoted, aggregates)
        )

    def rows(self) -> DataFrame:
        return self._rows.drop(*self._helpers)

    def _carries(
        self, df: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Compute each slice's carry-over per aggregate from the partial aggregates of its key."""
        sort_key = f"struct({', '.join(map(quoted, self._order))})"

        def build_partial_agg(function: str, value: str) -> Column:
            if function in _POSITIONAL_AGGREGATES:
                return expr(
                    f"{_POSITIONAL_AGGREGATES[function]}({value}, if({value} is null, null, {sort_key}))"
                )
            return expr(f"{function}({value})")

        partials_df = self._by_slice(
            df,
            *(
                build_partial_agg(agg.function, _input(n)).alias(_input(n))
                for n, agg in aggregates.items()
            ),
        )
        cross_slice_aggs = {
            name: replace(agg, frame=_CROSS_SLICE_FRAMES[agg.frame])
            for name, agg in aggregates.items()
        }
        carry_df = partials_df.withColumns(
            _build_window_expressions(cross_slice_aggs, self._key, [SLICE])
        )
        return carry_df.select("_slice_id", struct(*aggregates).alias("_carry"))

    def _rank_carries(self, rank_keys: Sequence[Column]) -> DataFrame:
        """Compute each slice's rank offsets and the bounds of peer groups that span slices."""
        peer_groups_df = (
            self._input.filter(isnotnull(SLICE))
            .groupBy(*map(quoted, self._partition), struct(*rank_keys).alias("_peers"))
            .agg(count("*").alias("_size"))
        )
        peer_group = struct("_peers", "_size")
        slice_stats_df = self._by_slice(
            peer_groups_df,
            F.sum("_size").alias("_size"),
            count("*").alias("_groups"),
            F.min(peer_group).alias("_head"),
            F.max(peer_group).alias("_tail"),
        )
        window = self._across
        has_multiple_groups = col("_groups") > 1
        boundaries_df = slice_stats_df.withColumns(
            {
                "_before": F.sum("_size").over(window) - col("_size"),
                "_continues": lag("_tail._peers")
                .over(window)
                .eqNullSafe(col("_head._peers")),
                "_goes_on": lead("_head._peers")
                .over(window)
                .eqNullSafe(col("_tail._peers")),
            }
        )
        tail_offset = when(
            has_multiple_groups | ~col("_continues"),
            expr("_before + _size - _tail._size"),
        )
        head_end = when(
            has_multiple_groups | ~col("_goes_on"), expr("_before + _head._size")
        )
        head_offset = F.max(tail_offset).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        reverse_window = Window.partitionBy(*map(quoted, self._key)).orderBy(
            desc(SLICE)
        )
        tail_end = F.min(head_end).over(
            reverse_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        running_group_count = F.sum(expr("_groups - int(_continues)")).over(window)
        carry = struct(
            "_before",
            "_size",
            (running_group_count - col("_groups")).alias("_groups_before"),
            (when(col("_continues"), head_offset) + 1).alias("_head_rank"),
            when(col("_goes_on"), tail_end).alias("_tail_through"),
        )
        return boundaries_df.select("_slice_id", carry.alias("_carry"))

    @property
    def _partition(self) -> list[str]:
        return [*self._key, SLICE] if self._is_sliced else self._key

    @property
    def _within(self):
        """Window spec over the rows of one slice, or of an entire key if it is not hot."""
        return Window.partitionBy(*map(quoted, self._partition)).orderBy(
            *map(quoted, self._order)
        )

    @property
    def _across(self):
        """Window spec over the per-slice aggregates of a key."""
        return Window.partitionBy(*map(quoted, self._key)).orderBy(SLICE)

    def _by_slice(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        slices = df.filter(isnotnull(SLICE)).groupBy(
            self._slice_id().alias("_slice_id")
        )
        return slices.agg(*aggregates).select("*", "_slice_id.*")

    def _with_carries(
        self, df: DataFrame, carry_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Broadcast join one carry-over per slice; the slice count does not grow with the data."""
        join_condition = self._slice_id() == col("_slice_id")
        return df.join(broadcast(carry_df), join_condition, how).drop("_slice_id")

    def _key_id(self) -> Column:
        return struct(lit(0), *map(quoted, self._key))

    def _slice_id(self) -> Column:
        """Return a null-safe join key for the row's slice, or null if its key is not hot."""
        return when(isnotnull(SLICE), struct(SLICE, *map(quoted, self._key)))

    def _add_carries(
        self,
        windowed_df: DataFrame,
        carry_df: DataFrame,
        aggregates: Mapping[str, WindowAggregate],
    ) -> DataFrame:
        results = {}
        for name, agg in aggregates.items():
            data_type = windowed_df.schema.toNullable()[name].dataType
            local_value = col(name)
            carry = col(f"_carry.{name}")
            if agg.frame is Frame.WHOLE:
                result = coalesce(carry, local_value)
            else:
                partials = (
                    (carry, local_value)
                    if agg.frame.looks_back
                    else (local_value, carry)
                )
                result = merge_aggregates(agg.function, *partials, data_type)
            results[name] = result.cast(data_type)
        return (
            self._with_carries(windowed_df, carry_df)
            .withColumns(results)
            .drop("_carry")
        )


def merge_aggregates(
    function: str, earlier: Column, later: Column, data_type: DataType
) -> Column:
    """Merge the partial aggregates of two adjacent row ranges."""
    if function == "sum":
        return coalesce(
            add_preserving_precision(earlier, later, data_type), earlier, later
        )
    if function == "last":
        return coalesce(later, earlier)
    return {"first": coalesce, "min": least, "max": greatest}[function](earlier, later)


def _build_window_expressions(
    aggregates: Mapping[str, WindowAggregate],
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
) -> dict[str, Column]:
    """Build a native Spark window expression for each aggregate."""

    def build_over_clause(direction: str, frame: str = "") -> str:
        partition_by = (
            f"partition by {', '.join(map(quoted, partition_cols))}"
            if partition_cols
            else ""
        )
        order_by = ", ".join(f"{quoted(name)} {direction}" for name in order_cols)
        return f"over ({partition_by} order by {order_by} {frame})"

    def build_window_sql(agg: WindowAggregate, value: str) -> str:
        function, direction = agg.function, "asc"
        if not agg.frame.looks_back:
            if function == "first":
                next_value = f"lead({value}) ignore nulls {build_over_clause('asc')}"
                return (
                    next_value
                    if agg.frame is Frame.AFTER
                    else f"coalesce({value}, {next_value})"
                )
            # Frames ending at `unbounded following` take quadratic time, so reverse the sort order.
            function = "first" if function == "last" else function
            direction = "desc"
        nulls_clause = "ignore nulls" if function in ("first", "last") else ""
        frame = f"rows between unbounded preceding and {_FRAME_END[agg.frame]}"
        return (
            f"{function}({value}) {nulls_clause} {build_over_clause(direction, frame)}"
        )

    return {
        name: expr(build_window_sql(agg, _input(name)))
        for name, agg in aggregates.items()
    }


def _input(name: str) -> str:
    return f"_input_{name}"


def _alias_computed_columns(
    df: DataFrame, columns: Sequence[str | Column], prefix: str
) -> tuple[DataFrame, list[str], list[str]]:
    """Add expressions as helper columns and return (DataFrame, all names, helper names)."""
    names = [
        c if isinstance(c, str) else f"{prefix}{index}"
        for index, c in enumerate(columns)
    ]
    computed_cols = {
        name: c for name, c in zip(names, columns) if not isinstance(c, str)
    }
    return (
        (df.withColumns(computed_cols) if computed_cols else df),
        names,
        list(computed_cols),
    )
