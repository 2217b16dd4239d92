"""Recipe expressions: Spark SQL strings or Columns, with an optional alias and data type."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from factmill.errors import RecipeError

Expression = str | Column

EXACT_DECIMAL_TYPE = "decimal(38,10)"

# Database type names that Spark does not support or, like a bare `numeric`, would give scale 0.
_TYPE_SYNONYMS = {
    "bool": "boolean",
    "int2": "smallint",
    "int4": "int",
    "int8": "bigint",
    "float4": "float",
    "float8": "double",
    "double precision": "double",
    "numeric": EXACT_DECIMAL_TYPE,
    "text": "string",
    "varchar": "string",
    "timestamptz": "timestamp",
}

# An alias is inferred for `x`, `s.x`, `x::type` and `f(...)`; anything else needs an explicit one.
_IMPLICIT_ALIAS_PATTERN = re.compile(
    r"(?:\w+\.)*([^\W\d]\w*)\s*(?:\(.*\))?\s*(?:::.+)?", re.DOTALL
)
_QUOTED_OR_PUNCTUATION = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|[(\[)\],]"""
)


@dataclass(frozen=True, eq=False)
class NamedExpression:
    """An expression with an output column name and an optional cast type."""

    name: str
    expression: Expression
    data_type: str | None = None

    @classmethod
    def of(
        cls,
        expression: Expression,
        alias: str | None = None,
        data_type: str | None = None,
    ) -> NamedExpression:
        if not alias:
            match = isinstance(expression, str) and _IMPLICIT_ALIAS_PATTERN.fullmatch(
                expression.strip()
            )
            if not match:
                raise RecipeError(f"expression {expression!r} needs an alias")
            alias = match[1]
        return cls(normalize_column_name(alias), expression, data_type)

    def value(self) -> Column:
        column = as_column(self.expression)
        if not self.data_type:
            return column
        return column.cast(
            _TYPE_SYNONYMS.get(normalize_column_name(self.data_type), self.data_type)
        )

    def column(self) -> Column:
        return self.value().alias(self.name)


NamedExpressions = (
    Mapping[str, Expression] | Sequence[NamedExpression | str | Mapping[str, str]]
)


def parse_named_expressions(entries: NamedExpressions) -> list[NamedExpression]:
    """Parse ``{alias: expression}``, or a list of expressions and ``{expression, alias}`` dicts."""
    if isinstance(entries, Mapping):
        named_exprs = [
            NamedExpression.of(expression, alias)
            for alias, expression in entries.items()
        ]
    else:
        named_exprs = [_named(entry) for entry in split_list(entries)]
    require_unique_names(entry.name for entry in named_exprs)
    return named_exprs


def to_aliased_columns(entries: NamedExpressions) -> list[Column]:
    return [entry.column() for entry in parse_named_expressions(entries)]


def parse_positional_expressions(entries: NamedExpressions) -> list[NamedExpression]:
    """Like ``parse_named_expressions``, but name list entries by position so none needs an alias."""
    if isinstance(entries, Mapping):
        return parse_named_expressions(entries)
    return [
        _named(entry, f"column{index}")
        for index, entry in enumerate(split_list(entries))
    ]


def _named(
    entry: NamedExpression | str | Mapping[str, str], alias: str | None = None
) -> NamedExpression:
    if isinstance(entry, NamedExpression):
        return entry
    if not isinstance(entry, Mapping):
        return NamedExpression.of(entry, alias)
    if "expression" not in entry or set(entry) - {"expression", "alias", "data_type"}:
        raise RecipeError(
            f"expected expression, alias and data_type, got {dict(entry)}"
        )
    return NamedExpression.of(
        entry["expression"], alias or entry.get("alias"), entry.get("data_type")
    )


def as_column(expression: Expression) -> Column:
    """Convert to a Column: strings are Spark SQL; numbers, e.g. from JSON recipes, are literals."""
    return expr(expression) if isinstance(expression, str) else lit(expression)


def all_of(predicates: Iterable[Expression]) -> Column:
    """Combine predicates with AND, parsing each separately so an ``or`` keeps its grouping."""
    conditions = [as_column(predicate) for predicate in predicates]
    return reduce(and_, conditions) if conditions else lit(True)


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return all_of(f"{quoted(name)} is not null" for name in names)


def normalize_column_name(name: str) -> str:
    """Trim and lowercase a column name."""
    return name.strip().lower()


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def require_unique_names(names: Iterable[str]) -> None:
    """Raise ``RecipeError`` if there are duplicate column names."""
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise RecipeError(
            f"more than one column would be named {', '.join(duplicates)}"
        )


def validate_choice(option_name: str, value: str, allowed: Iterable[str]) -> str:
    """Return ``value`` if it is allowed; otherwise raise ``RecipeError`` listing the choices."""
    if value not in allowed:
        raise RecipeError(
            f"unknown {option_name} {value!r}; use one of {', '.join(allowed)}"
        )
    return value


def split_list(items: str | Sequence) -> list:
    """Split a string on commas outside quotes and brackets. Return other sequences as a list."""
    if not isinstance(items, str):
        return list(items)
    parts, start, depth = [], 0, 0
    for token in _QUOTED_OR_PUNCTUATION.finditer(items):
        depth += (token[0] in ("(", "[")) - (token[0] in (")", "]"))
        if token[0] == "," and depth == 0:
            parts.append(items[start : token.start()])
            start = token.end()
    return [part.strip() for part in (*parts, items[start:]) if part.strip()]


def parse_column_names(names: str | Sequence[str]) -> list[str]:
    """Return normalized column names from a list or a comma-separated string."""
    return [normalize_column_name(name) for name in split_list(names)]
