"""Detect hot keys that are too large for one task and range-partition them into slices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from factmill.functions.expressions import quoted
from factmill.session import shuffle_partitions

SLICE = "_slice"

# Session config: keys with fewer rows than this are never worth slicing.
MIN_HOT_ROWS = "spark.factmill.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 5_000

_SLICES_PER_SHARE = 4
_SAMPLES_PER_SLICE = 50
_SEED = 1

_slicing_disabled: ContextVar[bool] = ContextVar("keys_are_whole", default=False)


@contextmanager
def whole_keys(are_whole: bool = True) -> Iterator[None]:
    """Disable hot key detection for plans built in this context.

    Use this when each key's rows are already co-located in one partition. Once the hot keys have
    been separated out, the next largest look skewed relative to the rest. Slicing those would
    reshuffle all rows, and tasks would still have to read each key in full.
    """
    token = _slicing_disabled.set(are_whole)
    try:
        yield
    finally:
        _slicing_disabled.reset(token)


def keys_are_whole() -> bool:
    """Return whether hot key detection is currently disabled by ``whole_keys``."""
    return _slicing_disabled.get()


def slice_hot_keys(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Add ``_slice``, which increases with ``order_by`` within a hot key and is otherwise null.

    A key is hot if it has more than one shuffle partition's share of the rows; an empty ``key``
    treats the whole table as one hot key. Return None if no key is hot.

    Slice boundaries are quantiles of a sample, so slices have similar row counts in dense and
    sparse periods. They affect only how work is distributed, never the result. There are at most
    about four per shuffle partition, regardless of table size. ``rows`` is read two extra times, so
    it should be cheap to scan.
    """
    sort_key = expr(
        f"struct({_key_hash_sql(key)} as key_hash, {', '.join(map(quoted, order_by))})"
    )
    sort_keys_df = rows.select(sort_key.alias("place"))
    split_points = _choose_slice_boundaries(sort_keys_df, is_keyed=bool(key))
    if not split_points:
        return None
    # A single JSON string is much faster to send to Spark than one literal per boundary.
    boundaries_json = lit(
        "[" + ",".join(sorted({point.place for point in split_points})) + "]"
    )
    boundaries = sort_array(
        from_json(boundaries_json, ArrayType(sort_keys_df.schema[0].dataType))
    )
    slice_index = _bisect_right(sort_key, boundaries, len(split_points))
    return rows.withColumn(SLICE, when(_is_sliced_key(key, split_points), slice_index))


def hot_key_test(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate on the ``key`` columns matching hot keys, or None if there are none."""
    split_points = _choose_slice_boundaries(
        rows.selectExpr(f"struct({_key_hash_sql(key)} as key_hash) as place")
    )
    return _is_sliced_key(key, split_points) if split_points else None


def tie_break_hash(key: Sequence[str]) -> Column:
    """Return a hash for splitting rows with the same timestamp. 16 bits allow enough slices."""
    return pmod(xxhash64(*map(quoted, key)), lit(1 << 16))


def min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS, str(DEFAULT_MIN_HOT_ROWS)))


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *map(quoted, key)])})"


def _is_sliced_key(key: Sequence[str], split_points: Sequence[Row]) -> Column:
    hash_literals = sorted({f"{point.key_hash}L" for point in split_points})
    return expr(f"{_key_hash_sql(key)} in ({', '.join(hash_literals)})")


def _choose_slice_boundaries(
    sort_keys_df: DataFrame, *, is_keyed: bool = True
) -> list[Row]:
    """Return evenly spaced quantiles of the sampled sort keys, as JSON, for each hot key."""
    if is_keyed and keys_are_whole():
        return []
    spark = sort_keys_df.sparkSession
    total_rows = sort_keys_df.count()
    min_rows = min_hot_rows(spark) if is_keyed else 1
    threshold = max(total_rows / shuffle_partitions(spark), min_rows)
    if total_rows <= threshold:
        return []
    sample_threshold = min(threshold, _SLICES_PER_SHARE * _SAMPLES_PER_SLICE)
    stride = max(1, int(sample_threshold / _SLICES_PER_SHARE))
    key_window = Window.partitionBy("place.key_hash").orderBy("place")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_boundary = (count("*").over(unbounded_window) > sample_threshold) & (
        row_number().over(key_window) % stride == 0
    )
    return (
        sort_keys_df.sample(sample_threshold / threshold, seed=_SEED)
        .withColumn("is_cut", is_boundary)
        .filter("is_cut")
        .selectExpr("place.key_hash", "to_json(place) as place")
        .collect()
    )


def _bisect_right(value: Column, boundaries: Column, max_size: int) -> Column:
    """Count the sorted ``boundaries`` (at most ``max_size``) <= ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return when(
            try_element_at(boundaries, next_index) <= value, next_index
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(max_size.bit_length()))]
    # A non-nullable result lets Spark filter for hot-key rows without evaluating the search.
    return coalesce(aggregate(lit(steps), lit(0), advance), lit(0))
