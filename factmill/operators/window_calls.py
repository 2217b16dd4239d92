"""Parse ``f(...) over (...)`` calls in SQL expressions so that hot keys can be split."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import DataType, DoubleType

from factmill.functions.expressions import split_list
from factmill.functions.sql_text import match_masked_sql, mask_sql
from factmill.operators.split_window import Frame
from factmill.operators.window_frames import SlidingFrames
from factmill.operators.window_functions import OrderedFunctions

RANKINGS = ("row_number", "rank", "dense_rank", "percent_rank", "cume_dist")

_OVER = re.compile(r"\)\s*(?P<skips>ignore\s+nulls\s+)?over\s*\(", re.IGNORECASE)
_WINDOW = (
    r"(?:partition\s+by\b(?P<partition>.+?))?(?:\border\s+by\b(?P<order>.+?))?"
    r"(?:\b(?P<unit>rows|range)\s+(?:between\s+)?(?P<first>.+?)(?:\sand\s(?P<last>.+))?)?"
)
_UNBOUNDED_FRAMES = {
    (-math.inf, -1): Frame.BEFORE,
    (-math.inf, 0): Frame.UP_TO_HERE,
    (0, math.inf): Frame.FROM_HERE,
    (1, math.inf): Frame.AFTER,
    (-math.inf, math.inf): Frame.WHOLE,
}


@dataclass(frozen=True)
class WindowCall:
    """A parsed window function call.

    ``frame`` holds the start and end row offsets, or None if the frame is not row-based.
    """

    span: tuple[int, int]
    text: str
    function: str
    arguments: tuple[str, ...]
    skips_nulls: bool
    partition_by: tuple[str, ...]
    order_by: tuple[str, ...]
    frame: tuple[float, float] | None

    def split(
        self, fact_df: DataFrame, ordered: OrderedFunctions, sliding: SlidingFrames
    ) -> Column | None:
        """Return a skew-tolerant column with the same value and type, or None if unsupported."""
        result = self._by_position(ordered, sliding)
        if result is None:
            result = self._by_frame(fact_df, ordered, sliding)
        return (
            None
            if result is None
            else result.cast(_infer_expression_type(fact_df, self.text))
        )

    def _by_position(
        self, ordered: OrderedFunctions, sliding: SlidingFrames
    ) -> Column | None:
        match self.function, self.arguments:
            case function, () if function in RANKINGS:
                return getattr(ordered, function)
            case "ntile", (num_buckets,) if num_buckets.isdecimal():
                return ordered.ntile(int(num_buckets))
            case "lag" | "lead", (value,) | (value, "1") if not self.skips_nulls:
                return getattr(ordered, self.function)(expr(value))
            case "lag" | "lead", (value, offset) if (
                offset.isdecimal() and not self.skips_nulls
            ):
                sign = -1 if self.function == "lag" else 1
                return sliding.shifted(expr(value), sign * int(offset))
        return None

    def _by_frame(
        self, fact_df: DataFrame, ordered: OrderedFunctions, sliding: SlidingFrames
    ) -> Column | None:
        is_bounded = self.frame is not None and all(map(math.isfinite, self.frame))
        if len(self.arguments) != 1 or not (
            is_bounded or self.frame in _UNBOUNDED_FRAMES
        ):
            return None

        def aggregate(function: str, value: Column) -> Column:
            if is_bounded:
                return sliding.aggregate(function, value, self.frame, in_rows=True)
            return ordered.aggregate(function, value, _UNBOUNDED_FRAMES[self.frame])

        function = self.function.removesuffix("_value")
        value = lit(1) if self.arguments == ("*",) else expr(self.arguments[0])
        if function in ("first", "last") and not self.skips_nulls:
            return aggregate(function, struct(value.alias("value")))["value"]
        if function in ("count", "sum", "min", "max", "first", "last"):
            return aggregate(function, value)
        if (
            function == "avg"
            and _infer_expression_type(fact_df, self.text) == DoubleType()
        ):
            return aggregate(function, value.cast("double"))
        return None


def parse_window_calls(expression: object) -> list[WindowCall]:
    """Return the window calls in order of appearance, or an empty list for non-string input."""
    masked_sql = (
        mask_sql(expression, nested=True) if isinstance(expression, str) else None
    )
    paren_pairs = _match_parentheses(masked_sql or "")
    calls = []
    for over_match in _OVER.finditer(masked_sql or ""):
        args_start = paren_pairs.get(over_match.start())
        spec_end = paren_pairs.get(over_match.end() - 1)
        name_match = (
            args_start is not None
            and spec_end
            and re.search(r"(\w+)\s*$", masked_sql[:args_start])
        )
        window_spec = name_match and match_masked_sql(
            _WINDOW, expression[over_match.end() : spec_end]
        )
        if window_spec:
            calls.append(
                WindowCall(
                    span=(name_match.start(), spec_end + 1),
                    text=expression[name_match.start() : spec_end + 1],
                    function=name_match[1].lower(),
                    arguments=tuple(
                        split_list(expression[args_start + 1 : over_match.start()])
                    ),
                    skips_nulls=bool(over_match["skips"]),
                    partition_by=tuple(split_list(window_spec["partition"])),
                    order_by=tuple(split_list(window_spec["order"])),
                    frame=_frame(window_spec),
                )
            )
    return calls


def _frame(window_spec: dict[str, str]) -> tuple[float, float] | None:
    full_frame = (-math.inf, math.inf)
    if not window_spec["unit"]:
        return None if window_spec["order"] else full_frame
    bounds = (
        _parse_frame_offset(window_spec["first"]),
        _parse_frame_offset(window_spec["last"] or "current row"),
    )
    is_row_frame = window_spec["unit"].lower() == "rows" and None not in bounds
    return bounds if is_row_frame or bounds == full_frame else None


def _parse_frame_offset(bound: str) -> float | None:
    match bound.lower().split():
        case ["current", "row"]:
            return 0
        case [size, "preceding" | "following" as direction] if (
            size == "unbounded" or size.isdecimal()
        ):
            offset = math.inf if size == "unbounded" else int(size)
            return -offset if direction == "preceding" else offset
    return None


def _match_parentheses(masked_sql: str) -> dict[int, int]:
    paren_pairs, stack = {}, []
    for index, character in enumerate(masked_sql):
        if character == "(":
            stack.append(index)
        elif character == ")" and stack:
            paren_pairs[index] = stack.pop()
            paren_pairs[paren_pairs[index]] = index
    return paren_pairs


def _infer_expression_type(fact_df: DataFrame, expression: str) -> DataType:
    return fact_df.selectExpr(expression).schema.toNullable()[0].dataType
