"""Compare as-of, sliding and range joins to brute force, with and without hot-key splitting."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from factmill import RecipeError
from factmill.operators.as_of_join import as_of_join
from factmill.operators.range_join import range_join
from factmill.operators.sliding_join import sliding_join
from tests.support import table, collect_sorted_tuples

SCHEMA = "id int, k string, time int, v decimal(38,10)"
TIME_JOIN_ARGS = {"left_time": "time", "right_time": "time", "left_key": ["id"]}


def make_skewed_rows(seed: int, num_rows: int) -> list[tuple]:
    """Generate rows where most share one join key and about a third share one timestamp."""
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "", None]
    times = [None, *range(-20, 20), *[7] * 20]
    amounts = [None, *(Decimal(n) + Decimal("1e-10") for n in range(-3, 4))]
    return [
        (n, rng.choice(keys), rng.choice(times), rng.choice(amounts))
        for n in range(num_rows)
    ]


LEFT = make_skewed_rows(1, 200)
RIGHT = make_skewed_rows(2, 60)


def offsets(key, left_time, keyed=True):
    """Return ``(time offset, right row)`` for each join candidate of a left row."""
    if left_time is None or (keyed and key is None):
        return []
    return [
        (r[2] - left_time, r)
        for r in RIGHT
        if r[2] is not None and (not keyed or r[1] == key)
    ]


@pytest.mark.parametrize(
    "direction, within, on",
    [
        ("backward", None, ["k"]),
        ("forward", 3, ["k"]),
        ("nearest", None, ["k"]),
        ("backward", 0, []),
        ("nearest", 1, []),
    ],
)
def test_as_of_join_matches_nearest_row(either_spark, direction, within, on):
    tolerance = 99 if within is None else within
    low = 0 if direction == "forward" else -tolerance
    high = 0 if direction == "backward" else tolerance

    def find_nearest_id(key, time):
        candidates = [
            (abs(offset), row[3] is None, row[3] or 0, -row[0])
            for offset, row in offsets(key, time, keyed=bool(on))
            if low <= offset <= high
        ]
        return -min(candidates)[-1] if candidates else None

    left_df = table(either_spark, SCHEMA, LEFT)
    right_df = table(either_spark, SCHEMA, RIGHT)
    joined_df = as_of_join(
        left_df,
        right_df,
        on=on,
        direction=direction,
        within=within,
        prefer="v, id desc",
        **TIME_JOIN_ARGS,
    )
    assert joined_df.columns == [*left_df.columns, "match"]
    assert collect_sorted_tuples(joined_df, "id", "match.id") == [
        (n, find_nearest_id(key, time)) for n, key, time, _ in LEFT
    ]


@pytest.mark.parametrize(
    "between, closed, inside",
    [
        ((-5, 0), "both", range(-5, 1)),
        ((0, 7), "right", range(1, 8)),
        ((-30, 2), "left", range(-30, 2)),
        ((3, 3), "both", [3]),
    ],
)
def test_sliding_join_aggregates_each_frame_exactly(
    either_spark, between, closed, inside
):
    def aggregate_frame(key, time):
        values = [
            row[3] for offset, row in offsets(key, time) if offset in inside and row[3]
        ]
        return (
            (len(values), sum(values), min(values), max(values))
            if values
            else (0, None, None, None)
        )

    agg_funcs = ("count", "sum", "min", "max")
    joined_df = sliding_join(
        table(either_spark, SCHEMA, LEFT),
        table(either_spark, SCHEMA, RIGHT),
        on=["k"],
        between=between,
        closed=closed,
        aggregates={func: (func, "v") for func in agg_funcs},
        **TIME_JOIN_ARGS,
    )
    expected = [(n, *aggregate_frame(key, time)) for n, key, time, _ in LEFT]
    assert collect_sorted_tuples(joined_df, "id", *agg_funcs) == expected


def test_sliding_join_returns_first_and_last_values_by_time(either_spark):
    df = table(either_spark, "id int, time int", [(n, n * n) for n in range(40)])
    aggregates = {"oldest": ("first", "id"), "newest": ("last", "id")}
    joined_df = sliding_join(
        df, df, on=[], between=(-700, 300), aggregates=aggregates, **TIME_JOIN_ARGS
    )
    frames = [[m for m in range(40) if -700 <= m * m - n * n <= 300] for n in range(40)]
    assert collect_sorted_tuples(joined_df, "id", *aggregates) == [
        (n, f[0], f[-1]) for n, f in enumerate(frames)
    ]


def test_sliding_join_rejects_empty_frame(spark):
    df = table(spark, SCHEMA)
    with pytest.raises(RecipeError, match="empty"):
        sliding_join(
            df,
            df,
            on=[],
            between=(0, 0),
            closed="left",
            aggregates={},
            **TIME_JOIN_ARGS,
        )


@pytest.mark.parametrize("cell", [1, 7, 10**6])
def test_range_join_returns_each_pair_once_for_any_bin_size(either_spark, cell):
    rng = random.Random(cell)
    times = [None, -(10**12), 10**12, 600, 300_000, *range(-30, 30)]
    points = [(n, rng.choice(times)) for n in range(150)]
    ranges = [(n, rng.choice(times), rng.choice(times)) for n in range(150)]
    joined_df = range_join(
        table(either_spark, "p int, at bigint", points),
        table(either_spark, "r int, since bigint, until bigint", ranges),
        time="at",
        start="since",
        end="until",
        cell=cell,
        condition="p % 2 = r % 2",
    )
    assert joined_df.columns == ["p", "at", "r", "since", "until"]
    assert collect_sorted_tuples(joined_df, "p", "r") == [
        (point_id, range_id)
        for point_id, time in points
        for range_id, start, end in ranges
        if None not in (time, start, end)
        and start <= time <= end
        and point_id % 2 == range_id % 2
    ]


def test_range_join_compares_timestamps_with_dates_and_accepts_empty_inputs(spark):
    timestamp_rows = [
        (dt.datetime(2020, 1, 2),),
        (dt.datetime(2020, 1, 2, microsecond=1),),
    ]
    points_df = table(spark, "at timestamp_ntz", timestamp_rows)
    ranges_df = table(
        spark, "since date, until date", [(dt.date(2020, 1, 1), dt.date(2020, 1, 2))]
    )
    join_args = {"time": "at", "start": "since", "end": "until", "cell": 3600}
    assert (
        collect_sorted_tuples(range_join(points_df, ranges_df, **join_args), "at")
        == timestamp_rows[:1]
    )
    assert (
        collect_sorted_tuples(range_join(points_df.limit(0), ranges_df, **join_args))
        == []
    )
    assert (
        collect_sorted_tuples(range_join(points_df, ranges_df.limit(0), **join_args))
        == []
    )
