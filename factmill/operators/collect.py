"""Transforms a raw table into a batch of fact rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit, when

from factmill.functions.expressions import (
    EXACT_DECIMAL_TYPE,
    Expression,
    NamedExpressions,
    as_column,
)
from factmill.functions.types import normalize_types
from factmill.model import Run
from factmill.operators.coarsen import Coarsening, coarsen
from factmill.operators.columns import (
    derive,
    generate_rows,
    filter_to_run_range,
    keep,
    project,
)
from factmill.operators.dedup import Deduplication, deduplicate
from factmill.operators.stamps import add_stamp, stamp

QUARANTINE_REASON = "quarantine_reason"


@dataclass(frozen=True)
class CollectRule:
    """Configuration for collecting a fact. The steps run in this order:

    1. ``raw_range_on``: filter to the run range on a raw column, pushed down to the scan.
    2. Normalize the raw types, casting floats to ``float_type``.
    3. ``quarantine``: exclude rows that match any ``{reason: predicate}`` entry.
    4. ``lateral``: expand rows with a lateral join to a table function.
    5. ``columns``: select only these expressions.
    6. ``derived``: add columns derived from the selected ones.
    7. ``filters``: keep rows that satisfy every predicate.
    8. ``range_on``: filter to the run range on a computed column.
    9. ``deduplication``: deduplicate within this run's rows only.
    10. ``coarsening``: aggregate to the fact's grain.
    """

    columns: NamedExpressions
    derived: NamedExpressions = ()
    filters: Sequence[Expression] = ()
    range_on: Expression | None = None
    deduplication: Deduplication | None = None
    coarsening: Coarsening | None = None
    raw_range_on: Expression | None = None
    quarantine: Mapping[str, Expression] = field(default_factory=dict)
    lateral: str | None = None
    float_type: str = EXACT_DECIMAL_TYPE


def collect_fact(raw_df: DataFrame, rule: CollectRule, run: Run = Run()) -> DataFrame:
    """Apply ``rule`` to a raw table and return the fact rows, stamped with the run ID."""
    df = _filter_and_normalize(raw_df, rule, run)
    if rule.quarantine:
        df = df.filter(_quarantine_reason(rule).isNull())
    df = derive(project(generate_rows(df, rule.lateral), rule.columns), rule.derived)
    df = filter_to_run_range(keep(df, rule.filters), rule.range_on, run)
    return add_stamp(
        coarsen(deduplicate(df, rule.deduplication), rule.coarsening), run.id
    )


def get_quarantined_rows(
    raw_df: DataFrame, rule: CollectRule, run: Run = Run()
) -> DataFrame:
    """Return the raw rows that ``collect_fact`` quarantines, with the first matching reason."""
    df = _filter_and_normalize(raw_df, rule, run).withColumn(
        QUARANTINE_REASON, _quarantine_reason(rule)
    )
    return stamp(df.filter(isnotnull(QUARANTINE_REASON)), run.id)


def _filter_and_normalize(raw_df: DataFrame, rule: CollectRule, run: Run) -> DataFrame:
    return normalize_types(
        filter_to_run_range(raw_df, rule.raw_range_on, run), float_type=rule.float_type
    )


def _quarantine_reason(rule: CollectRule) -> Column:
    reasons = (
        when(as_column(predicate), reason)
        for reason, predicate in rule.quarantine.items()
    )
    return coalesce(*reasons, lit(None).cast("string"))
