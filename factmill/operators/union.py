"""Union multiple source facts into a batch for one target fact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from factmill.errors import RecipeError
from factmill.functions.expressions import (
    Expression,
    NamedExpression,
    NamedExpressions,
    parse_named_expressions,
    validate_choice,
    parse_positional_expressions,
)
from factmill.model import Keyed
from factmill.operators.columns import generate_rows, keep, project
from factmill.operators.dedup import Deduplication, deduplicate
from factmill.operators.stamps import SCOPES, add_stamp


@dataclass(frozen=True)
class Branch:
    """The columns selected from one source fact, which is aliased as ``s`` in expressions."""

    fact_id: str
    columns: NamedExpressions
    lateral: str | None = None


@dataclass(frozen=True)
class UnionRule:
    """A union of branches by column position, using the column names of the first branch.

    Listing the same fact in multiple branches unpivots its columns into rows.
    """

    branches: Sequence[Branch]
    filters: Sequence[Expression] = ()
    deduplication: Deduplication | None = None
    scope: str = "delta"

    def __post_init__(self):
        validate_choice("scope", self.scope, SCOPES)
        if len({len(columns) for columns in self.branch_columns()}) != 1:
            raise RecipeError(
                "a union needs one or more branches with equally many columns"
            )

    def branch_columns(self) -> list[list[NamedExpression]]:
        return [
            (
                parse_positional_expressions(branch.columns)
                if index
                else parse_named_expressions(branch.columns)
            )
            for index, branch in enumerate(self.branches)
        ]


def collect_union(
    facts: Mapping[str, Keyed | DataFrame], rule: UnionRule, run_id: int = 0
) -> DataFrame:
    """Union the in-scope rows of each branch, then filter, deduplicate and add the run id."""

    def build_branch_df(branch: Branch, columns: list[NamedExpression]) -> DataFrame:
        fact = Keyed.of(facts[branch.fact_id])
        df = fact.written_by(run_id) if rule.scope == "delta" else fact.rows
        return project(generate_rows(df, branch.lateral).alias("s"), columns)

    union_df = reduce(
        DataFrame.union, map(build_branch_df, rule.branches, rule.branch_columns())
    )
    return add_stamp(
        deduplicate(keep(union_df, rule.filters), rule.deduplication), run_id
    )
