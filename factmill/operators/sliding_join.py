"""Aggregate another table over a sliding time window per row, without materializing row pairs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, zeroifnull

from factmill.errors import RecipeError
from factmill.functions.clock import TimeScale, floor_to_multiple
from factmill.functions.expressions import (
    Expression,
    all_not_null,
    as_column,
    validate_choice,
    quoted,
)
from factmill.operators.slices import tie_break_hash
from factmill.operators.split_window import (
    WindowAggregate,
    Frame,
    SplitWindow,
    merge_aggregates,
)

# `first` and `last` are ordered by time and assume the right rows have no ties in time.
SLIDING_FUNCTIONS = ("count", "sum", "min", "max", "first", "last")


def sliding_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str],
    left_time: Expression,
    right_time: Expression,
    left_key: Sequence[str],
    between: tuple[int, int],
    aggregates: Mapping[str, tuple[str, Expression]],
    closed: str = "both",
) -> DataFrame:
    """Add columns to ``left`` that aggregate the right rows in each left row's window frame.

    ``aggregates`` has the form ``{name: (function, expression)}``. The frame contains the right
    rows with equal ``on`` columns whose time minus the left time lies ``between`` two offsets (days
    for dates, otherwise seconds); ``closed`` specifies which bounds are inclusive. An empty frame
    yields null, or 0 for ``count``. Null keys and null times never match. ``left_key`` identifies
    left rows, so that many rows with the same timestamp can be split across tasks.

    Time is divided into blocks as wide as the frame, so every frame is a suffix of one block plus a
    prefix of the next (van Herk 1992; Gil and Werman 1993). Both are running aggregates, so the
    cost is one shuffle and is independent of the number of rows per frame.
    """
    validate_choice("closed ends", closed, ("both", "left", "right"))
    scale = TimeScale.shared_by((left, left_time), (right, right_time))
    start_offset = scale.span(between[0]) + (closed == "right")
    end_offset = scale.span(between[1]) - (closed == "left")
    width = end_offset - start_offset + 1
    if width < 1:
        raise RecipeError(f"the frame {between} is empty")

    value_cols, window_aggs = {}, {}
    for index, (function, expression) in enumerate(aggregates.values()):
        validate_choice("sliding function", function, SLIDING_FUNCTIONS)
        value = as_column(expression)
        if function == "count":
            function, value = "sum", value.isNotNull().cast("int")
        value_cols[f"_value{index}"] = value
        unshifted, shifted = (
            expr(f"if(_shift = {shift}, _value{index}, null)") for shift in (0, 1)
        )
        window_aggs[f"_head{index}"] = WindowAggregate(
            function, unshifted, Frame.UP_TO_HERE
        )
        window_aggs[f"_tail{index}"] = WindowAggregate(function, shifted, Frame.AFTER)

    # Spark only recognizes that the sides can be co-partitioned if the join key is renamed on both.
    key_cols = [f"_equal{index}" for index in range(len(on))]
    # Emit each right row twice: in its own block for prefixes, and one block later for suffixes.
    events = (
        right.select(
            *(col(quoted(name)).alias(alias) for alias, name in zip(key_cols, on)),
            scale.ticks(right_time).alias("_ticks"),
            *(value.alias(name) for name, value in value_cols.items()),
        )
        .filter(all_not_null([*key_cols, "_ticks"]))
        .withColumn("_shift", expr("explode(array(0L, 1L))"))
        .withColumn("_ticks", expr(f"_ticks + _shift * {width}"))
    )
    # Each left row sorts at the end of its frame, after any right rows with that timestamp.
    probes = left.withColumns(
        {
            "_ticks": scale.ticks(left_time) + end_offset,
            "_probe": tie_break_hash(left_key),
        }
    ).withColumnsRenamed(dict(zip(on, key_cols)))
    timeline = probes.unionByName(events, allowMissingColumns=True)
    aggregated = (
        SplitWindow.over(
            timeline,
            [*key_cols, floor_to_multiple(col("_ticks"), width)],
            ["_ticks", "_probe"],
        )
        .fold(**window_aggs)
        .rows()
        .filter("_probe is not null")
        .withColumnsRenamed(dict(zip(key_cols, on)))
    )

    result_cols = []
    for index, (name, (function, _)) in enumerate(aggregates.items()):
        prefix_col = f"_head{index}"
        suffix_col = f"_tail{index}"
        data_type = aggregated.schema[prefix_col].dataType
        merged = merge_aggregates(
            window_aggs[prefix_col].function,
            col(suffix_col),
            col(prefix_col),
            data_type,
        )
        result_cols.append(
            (zeroifnull(merged) if function == "count" else merged).alias(name)
        )
    return aggregated.select(*map(quoted, left.columns), *result_cols)
