"""Normalize raw table column types to the smaller set of types used by fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, format_number, lit, translate, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CalendarIntervalType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from factmill.functions.expressions import EXACT_DECIMAL_TYPE, quoted


def normalize_types(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    float_type: str = EXACT_DECIMAL_TYPE,
    wall_clock: bool = True,
) -> DataFrame:
    """Normalize the data types of ``columns`` (all by default), preserving names and order.

    Booleans become 0 or 1, tinyints become smallints and binary values become ``\\x`` followed by
    hex digits. Floats are cast to ``float_type`` so that sums are exact and independent of
    partitioning; unrepresentable values become null. With ``wall_clock``, timestamps are cast to
    ``timestamp_ntz``. All other types, including nested types, pass through unchanged.
    """
    return df.selectExpr(
        *(
            (
                f"{_build_conversion_expr(field, float_type, wall_clock)} as {quoted(field.name)}"
                if columns is None or field.name in columns
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def _build_conversion_expr(
    field: StructField, float_type: str, wall_clock: bool
) -> str:
    column = quoted(field.name)
    match field.dataType:
        case BooleanType():
            return f"cast({column} as int)"
        case ByteType():
            return f"cast({column} as smallint)"
        case FloatType() | DoubleType():
            return f"try_cast({column} as {float_type})"
        case BinaryType():
            return rf"concat(r'\x', lower(hex({column})))"
        case TimestampType() if wall_clock:
            return f"cast({column} as timestamp_ntz)"
    return column


def is_temporal(data_type: DataType) -> bool:
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark supports sorting and ``max`` on this data type."""
    match data_type:
        case ArrayType():
            return is_orderable(data_type.elementType)
        case StructType():
            return all(is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType, CalendarIntervalType))


def add_preserving_precision(
    left: Column, right: Column, data_type: DataType
) -> Column:
    """Add two columns of ``data_type``, preserving the type's full range and scale.

    When adding precision-38 decimals, Spark drops a decimal place to make room for the carry. To
    avoid this, add them in a narrower type if they fit, and otherwise as unscaled integers.
    """
    if not isinstance(data_type, DecimalType) or data_type.precision < 38:
        return left + right
    scale = data_type.scale
    unscaled = [translate(format_number(x, scale), ",.", "") for x in (left, right)]
    unscaled_sum = unscaled[0].cast("decimal(38,0)") + unscaled[1].cast("decimal(38,0)")
    rescaled_sum = concat(unscaled_sum.cast("string"), lit(f"E-{scale}")).cast(
        data_type
    )
    if scale == 38:
        return rescaled_sum
    narrower_type = DecimalType(37, scale)
    total = coalesce(
        left.try_cast(narrower_type) + right.try_cast(narrower_type), rescaled_sum
    )
    return when(left.isNotNull() & right.isNotNull(), total)
