"""Sort specifications in ORDER BY syntax. By default, nulls sort as the largest value."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    concat,
    isnan,
    lit,
    translate,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
    YearMonthIntervalType,
)

from factmill.errors import RecipeError
from factmill.functions.expressions import Expression, as_column, split_list

_SORT_TERM_PATTERN = re.compile(
    r"(?P<value>.+?)(?:\s+(?P<direction>asc|desc))?(?:\s+nulls\s+(?P<nulls>first|last))?",
    re.IGNORECASE | re.DOTALL,
)
_HEX_DIGITS = "0123456789ABCDEF"
# Spark rounds decimals to this precision on negation, so wider ones are split into two sort keys.
_NEGATED_DIGITS = 34


@dataclass(frozen=True, eq=False)
class SortTerm:
    """A sort expression with its direction and null ordering."""

    expression: Expression
    descending: bool = False
    nulls_first: bool = False

    def reversed(self) -> SortTerm:
        return SortTerm(self.expression, not self.descending, not self.nulls_first)

    def sort_order(self) -> Column:
        column = as_column(self.expression)
        if self.descending:
            return (
                column.desc_nulls_first()
                if self.nulls_first
                else column.desc_nulls_last()
            )
        return column.asc_nulls_first() if self.nulls_first else column.asc_nulls_last()


Ordering = str | Sequence[str | SortTerm]


def parse_ordering(
    ordering: Ordering, *, null_is_largest: bool = True
) -> list[SortTerm]:
    """Parse an ordering into sort terms; ``F.expr("x desc")`` would treat ``desc`` as an alias."""
    return [
        term if isinstance(term, SortTerm) else _parse_sort_term(term, null_is_largest)
        for term in split_list(ordering)
    ]


def _parse_sort_term(text: str, null_is_largest: bool) -> SortTerm:
    match = _SORT_TERM_PATTERN.fullmatch(text.strip())
    if not match:
        raise RecipeError("an ordering has an empty term")
    descending = (match["direction"] or "").lower() == "desc"
    default_nulls_first = descending == null_is_largest
    nulls_first = (
        match["nulls"].lower() == "first" if match["nulls"] else default_nulls_first
    )
    return SortTerm(match["value"], descending, nulls_first)


def build_ascending_keys(df: DataFrame, ordering: Ordering) -> list[Column]:
    """Build sort keys whose ascending order is equivalent to ``ordering``.

    Unlike sort orders, these can be packed in a struct, compared, and passed to ``max_by``.
    """
    sort_keys = []
    for term in parse_ordering(ordering):
        column = as_column(term.expression)
        if not term.nulls_first:
            sort_keys.append(column.isNull())
        if term.descending:
            sort_keys.extend(
                _invert_sort_key(column, df.select(column).schema[0].dataType)
            )
        else:
            sort_keys.append(column)
    return sort_keys


def _invert_sort_key(column: Column, data_type: DataType) -> list[Column]:
    match data_type:
        case IntegralType():
            return [bitwise_not(column)]
        case FloatType() | DoubleType():
            return [when(column.isNotNull(), ~isnan(column)), -column]
        case DecimalType() if data_type.precision > _NEGATED_DIGITS:
            divisor = lit(f"1E{data_type.precision - data_type.scale - 18}").cast(
                data_type
            )
            return [
                bitwise_not(call_function("div", column, divisor)),
                -(column % divisor),
            ]
        case DecimalType() | DayTimeIntervalType() | YearMonthIntervalType():
            return [-column]
        case BooleanType():
            return [~column]
        case DateType():
            return [bitwise_not(unix_date(column))]
        case TimestampType() | TimestampNTZType():
            return [bitwise_not(unix_micros(column.cast("timestamp")))]
        case StringType() | BinaryType():
            # The "~" terminator sorts after every hex digit, so a prefix sorts after longer values.
            return [
                concat(
                    translate(F.hex(column), _HEX_DIGITS, _HEX_DIGITS[::-1]), lit("~")
                )
            ]
    raise RecipeError(
        f"cannot order by a {data_type.simpleString()} in descending order here"
    )
