"""Ranking, analytic and running aggregate window functions, implemented with ``SplitWindow``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    lit,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from factmill.operators.split_window import WindowAggregate, Frame, SplitWindow


class OrderedFunctions:
    """Builds window expressions and tracks the helper columns they require.

    Rows that tie on the first ``ranked_by`` sort columns get the same rank.
    """

    def __init__(self, ranked_by: int):
        self._ranked_by = ranked_by
        self._folds: dict[str, WindowAggregate] = {}
        self._picks: dict[str, tuple[Column, int]] = {}
        self._needs_ranks = False

    @property
    def is_used(self) -> bool:
        return bool(self._folds or self._picks or self._needs_ranks)

    def compute(
        self,
        df: DataFrame,
        partition_by: Sequence[str | Column],
        order_by: Sequence[str | Column],
        *,
        shuffle_first: bool = False,
    ) -> DataFrame:
        """Add the helper columns required by the expressions built so far."""
        if not self.is_used:
            return df
        window = SplitWindow.over(
            df, partition_by, order_by, shuffle_first=shuffle_first
        )
        window = window.fold(**self._folds)
        if self._needs_ranks:
            window = window.ranks("_ranks", self._ranked_by)
        for name, (value, n) in self._picks.items():
            window = window.nth(name, value, n)
        return window.rows()

    @cached_property
    def row_number(self) -> Column:
        return self._fold("sum", lit(1), Frame.UP_TO_HERE)

    @property
    def rank(self) -> Column:
        return self._ranks["rank"]

    @property
    def dense_rank(self) -> Column:
        return self._ranks["dense_rank"]

    @property
    def percent_rank(self) -> Column:
        return (self.rank - 1) / greatest(self._size - 1, lit(1))

    @property
    def cume_dist(self) -> Column:
        return self._ranks["through"] / self._size

    def ntile(self, num_buckets: int) -> Column:
        """Assign rows to consecutive buckets whose sizes differ by at most one, largest first."""
        int_div = partial(call_function, "div")
        row_index = self.row_number - 1
        base_size = int_div(self._size, lit(num_buckets))
        num_large_buckets = self._size % num_buckets
        in_large_bucket = row_index < num_large_buckets * (base_size + 1)
        bucket = when(in_large_bucket, int_div(row_index, base_size + 1))
        return bucket.otherwise(int_div(row_index - num_large_buckets, base_size)) + 1

    def lag(self, value: Column) -> Column:
        return self._fold("last", _wrap_in_struct(value), Frame.BEFORE)["value"]

    def lead(self, value: Column) -> Column:
        return self._fold("first", _wrap_in_struct(value), Frame.AFTER)["value"]

    def difference(self, value: Column) -> Column:
        return value - self.lag(value)

    def first_value(self, value: Column) -> Column:
        return self._fold("first", _wrap_in_struct(value), Frame.UP_TO_HERE)["value"]

    def last_value(self, value: Column) -> Column:
        return self._fold("last", _wrap_in_struct(value), Frame.WHOLE)["value"]

    def nth_value(self, value: Column, n: int) -> Column:
        name = f"_nth{len(self._picks)}"
        self._picks[name] = (value, n)
        return col(name)

    def fill_forward(self, value: Column) -> Column:
        return self._fold("last", value, Frame.UP_TO_HERE)

    def fill_backward(self, value: Column) -> Column:
        return self._fold("first", value, Frame.FROM_HERE)

    def aggregate(self, function: str, value: Column, frame: Frame) -> Column:
        if function == "avg":
            total, count = (self.aggregate(f, value, frame) for f in ("sum", "count"))
            return total.cast("double") / nullifzero(count)
        if function == "count":
            return zeroifnull(self._fold("sum", value.isNotNull().cast("int"), frame))
        return self._fold(function, value, frame)

    @cached_property
    def _size(self) -> Column:
        return self._fold("sum", lit(1), Frame.WHOLE)

    @property
    def _ranks(self) -> Column:
        self._needs_ranks = True
        return col("_ranks")

    def _fold(self, function: str, value: Column, frame: Frame) -> Column:
        name = f"_fold{len(self._folds)}"
        self._folds[name] = WindowAggregate(function, value, frame)
        return col(name)


def _wrap_in_struct(value: Column) -> Column:
    """Wrap a value in a struct to preserve nulls, which window aggregates otherwise ignore."""
    return struct(value.alias("value"))
