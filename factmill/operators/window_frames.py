"""Window functions over bounded frames, implemented with sliding joins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullifzero, struct

from factmill.functions.ordering import Ordering, build_ascending_keys, parse_ordering
from factmill.operators.sliding_join import sliding_join
from factmill.operators.split_window import WindowAggregate, Frame, SplitWindow
from factmill.sources.scratch import stage

_POSITION = "_position"


class SlidingFrames:
    """Builds sliding window expressions and tracks their required aggregates, grouped by frame."""

    def __init__(self):
        self._frames: dict[tuple[bool, int, int], dict[str, tuple[str, Column]]] = (
            defaultdict(dict)
        )
        self._count = 0

    @property
    def is_used(self) -> bool:
        return bool(self._frames)

    def aggregate(
        self, function: str, value: Column, bounds: tuple[int, int], *, in_rows: bool
    ) -> Column:
        """Aggregate over ``bounds``, given as row or time offsets from the current row."""
        if function == "avg":
            total, count = (
                self._add(f, value, (in_rows, *bounds)) for f in ("sum", "count")
            )
            return total.cast("double") / nullifzero(count)
        return self._add(function, value, (in_rows, *bounds))

    def shifted(self, value: Column, offset: int) -> Column:
        """Return the value ``offset`` rows away: positive for lead, negative for lag."""
        return self._add("first", value, (True, offset, offset))

    def compute(
        self,
        fact_df: DataFrame,
        partition_by: Sequence[Column],
        ordering: Ordering,
        key: Sequence[str],
    ) -> DataFrame:
        """Add the helper columns required by the expressions built so far."""
        if not self._frames:
            return fact_df
        if any(in_rows for in_rows, *_ in self._frames):
            window = SplitWindow.over(
                fact_df, partition_by, [*build_ascending_keys(fact_df, ordering), *key]
            )
            row_number_agg = {
                _POSITION: WindowAggregate("sum", lit(1), Frame.UP_TO_HERE)
            }
            fact_df = stage(window.fold(**row_number_agg).rows())
        # A struct makes the join key null-safe, so null keys form one partition as they do in SQL.
        result_df = events_df = fact_df.withColumn(
            "_frame_key", struct(lit(0), *partition_by)
        )
        for (in_rows, start, end), aggregates in self._frames.items():
            order_expr = (
                _POSITION if in_rows else parse_ordering(ordering)[0].expression
            )
            result_df = sliding_join(
                result_df,
                events_df,
                on=["_frame_key"],
                left_time=order_expr,
                right_time=order_expr,
                left_key=key,
                between=(start, end),
                aggregates=aggregates,
            )
        return result_df

    def _add(
        self, function: str, value: Column, frame: tuple[bool, int, int]
    ) -> Column:
        self._count += 1
        name = f"_frame{self._count}"
        self._frames[frame][name] = (function, value)
        return col(name)
