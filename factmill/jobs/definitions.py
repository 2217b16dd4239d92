"""Independent DuckDB reference queries that the tests use to verify job results.

Each file in ``sql/`` is one query over the raw tables, written for clarity rather than speed. A
query may depend on other files, which it declares on its first line as ``-- uses: a, b``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).resolve().parent / "sql"


def build_definition_query(name: str) -> str:
    """Build a self-contained query for ``name``, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} as (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"with {ctes}\nselect * from {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    sql = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.*)", sql)
    ctes: dict[str, str] = {}
    for dependency in uses_match[1].split(", ") if uses_match else ():
        ctes |= _resolve_ctes(dependency)
    return ctes | {name: sql}
