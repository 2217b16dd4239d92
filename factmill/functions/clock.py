"""Convert dates, timestamps and integers to integer ticks so time joins handle them uniformly."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType, TimestampType

from factmill.errors import RecipeError
from factmill.functions.expressions import Expression, as_column

_MICROS_PER_SECOND = 1_000_000


class TimeScale(Enum):
    """Unit for durations: days for dates, seconds if any value is a timestamp, or plain integers."""

    DAYS = "days"
    SECONDS = "seconds"
    NUMBERS = "numbers"

    @classmethod
    def shared_by(cls, *time_columns: tuple[DataFrame, Expression]) -> TimeScale:
        """Infer a common scale for comparing the given ``(df, time expression)`` pairs."""
        data_types = [
            df.select(as_column(expr)).schema[0].dataType for df, expr in time_columns
        ]
        for scale, accepted_types in (
            (cls.NUMBERS, IntegralType),
            (cls.DAYS, DateType),
            (cls.SECONDS, (DateType, TimestampType, TimestampNTZType)),
        ):
            if all(isinstance(data_type, accepted_types) for data_type in data_types):
                return scale
        type_names = ", ".join(data_type.simpleString() for data_type in data_types)
        raise RecipeError(
            f"times must all be dates or timestamps, or all integers; got {type_names}"
        )

    def ticks(self, time_expr: Expression) -> Column:
        """Convert a time expression to integer ticks."""
        value = as_column(time_expr)
        if self is TimeScale.SECONDS:
            return unix_micros(value.cast("timestamp"))
        return (unix_date(value) if self is TimeScale.DAYS else value).cast("long")

    def span(self, duration: int) -> int:
        """Convert a duration to ticks."""
        return duration * _MICROS_PER_SECOND if self is TimeScale.SECONDS else duration

    def time(self, ticks: Column | int) -> Column:
        """Convert ticks back to a time value (the inverse of ``ticks``)."""
        value = lit(ticks)
        if self is TimeScale.SECONDS:
            return timestamp_micros(value)
        return (
            date_from_unix_date(value.cast("int")) if self is TimeScale.DAYS else value
        )


def floor_to_multiple(ticks: Column, width: Column | int) -> Column:
    """Round ``ticks`` down (toward negative infinity) to a multiple of ``width``."""
    return ticks - pmod(ticks, lit(width))
