"""Lightweight pattern matching on SQL text to recognise a few common expression forms.

Evaluating and rewriting SQL is left to Spark. Expressions that cannot be recognised with certainty
are left unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

_LITERAL_PATTERN = re.compile(r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\"""", re.DOTALL)
_COMMENT_PATTERN = re.compile(r"--|/\*")
_IDENTIFIER_PATTERN = re.compile(r"(?<![\w.`])(`[^`]*`|[^\W\d]\w*)(\s*[.(])?")


def mask_sql(sql: str, *, nested: bool = False) -> str | None:
    """Mask string literals, quoted identifiers and, unless ``nested``, the contents of brackets.

    The length is preserved. Return None if the SQL has a comment, which makes matching unreliable.
    """
    masked_sql = _LITERAL_PATTERN.sub(lambda literal: "'" * len(literal[0]), sql)
    if _COMMENT_PATTERN.search(masked_sql):
        return None
    masked_sql = re.sub(
        "`[^`]*`", lambda identifier: "`" * len(identifier[0]), masked_sql
    )
    if nested:
        return masked_sql
    masked_chars, depth = [], 0
    for char in masked_sql:
        depth -= char in ")]"
        masked_chars.append("_" if depth else char)
        depth += char in "(["
    return "".join(masked_chars)


def match_masked_sql(pattern: str, sql: str) -> dict[str, str] | None:
    """Match the entire masked SQL, ignoring case, and return named groups from the original SQL."""
    sql = strip_outer_parentheses(sql)
    masked_sql = mask_sql(sql)
    match = masked_sql is not None and re.fullmatch(
        pattern, masked_sql, re.IGNORECASE | re.DOTALL
    )
    if not match:
        return None
    return {name: sql[slice(*match.span(name))].strip() for name in match.groupdict()}


def strip_outer_parentheses(sql: str) -> str:
    """Strip surrounding whitespace and any parentheses that enclose the entire expression."""
    sql = sql.strip()
    while re.fullmatch(r"\(_*\)", mask_sql(sql) or ""):
        sql = sql[1:-1].strip()
    return sql


def is_same_expression(left: str, right: str) -> bool:
    """Return whether two expressions are equal, ignoring whitespace and case outside literals."""

    def normalize(sql: str) -> tuple:
        sql = strip_outer_parentheses(sql)
        return _LITERAL_PATTERN.findall(sql), re.findall(
            r"\w+|\S", _LITERAL_PATTERN.sub("?", sql).lower()
        )

    return normalize(left) == normalize(right)


def bare_column(expression: object) -> str | None:
    """Return the lowercase column name for ``name``, ``s.name`` or ``t.name``; otherwise None."""
    match = isinstance(expression, str) and re.fullmatch(
        r"(?:[st]\.)?([^\W\d]\w*)", strip_outer_parentheses(expression), re.IGNORECASE
    )
    return match[1].lower() if match else None


def find_referenced_tables(
    expression: object, table_columns: Mapping[str, Collection[str]]
) -> set[str]:
    """Return the tables in ``table_columns`` that the expression may reference."""
    tables = set()
    for name, suffix in _IDENTIFIER_PATTERN.findall(_get_expression_text(expression)):
        name, suffix = name.strip("`").lower(), suffix.strip()
        if name in table_columns and suffix == ".":
            tables.add(name)
        elif suffix != "(":
            tables |= {
                table
                for table, columns in table_columns.items()
                if name in map(str.lower, columns)
            }
    return tables


def _get_expression_text(expression: object) -> str:
    """Return SQL with string literals emptied, or a Column's repr, which names its input columns."""
    return (
        _LITERAL_PATTERN.sub("''", expression)
        if isinstance(expression, str)
        else repr(expression)
    )
