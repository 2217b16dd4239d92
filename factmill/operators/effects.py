"""Estimates per-entity effects on a measure while controlling for a second entity type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from factmill.errors import FactmillError
from factmill.functions.expressions import Expression, as_column
from factmill.operators.lookup_join import Lookup
from factmill.sources.scratch import stage


def fit_adjusted_effects(
    df: DataFrame,
    *,
    subject: str,
    control: str,
    measure: Expression,
    penalty: float,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """Fit ``measure - mean = subject effect + control effect`` by ridge regression.

    Returns each ``subject`` with its ``cnt_rows`` and ``effect``, which is guaranteed to be within
    ``tolerance`` of the exact solution. ``penalty`` is the L2 regularization weight for all
    effects. ``subject``, ``control`` and ``measure`` must not contain nulls.

    Both entity sets can be too large for one machine, so all vectors are kept as DataFrames. The
    control effects are eliminated from the normal equations, and the reduced system is solved by
    the preconditioned conjugate gradient method. Each iteration takes two joins on the distinct
    subject-control pairs; convergence typically takes a few iterations.
    """
    pairs = stage(
        df.groupBy(col(subject).alias("subject"), col(control).alias("control")).agg(
            count("*").alias("n"), F.sum(as_column(measure)).alias("total")
        )
    )
    by_subject = Lookup(pairs, ["subject"], spread_by=["control"])
    by_control = Lookup(pairs, ["control"], spread_by=["subject"])
    state = _initial_state(pairs, by_control, penalty)
    for _ in range(max_iterations):
        state = stage(_with_matvec_product(state, by_subject, by_control, penalty))
        error_bound, sq_norm, curvature, cross_term, matvec_sq_norm = state.selectExpr(
            # The system is diagonally dominant by `margin`, so the residuals give an error bound.
            "max(abs(residual) / margin)",
            "sum(residual * residual / diagonal)",
            "sum(direction * image)",
            "sum(residual * image / diagonal)",
            "sum(image * image / diagonal)",
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state.select(col("subject").alias(subject), "cnt_rows", "effect")
        step = sq_norm / curvature
        next_sq_norm = max(
            sq_norm - 2 * step * cross_term + step * step * matvec_sq_norm, 0.0
        )
        residual = col("residual") - step * col("image")
        state = state.withColumns(
            {
                "effect": col("effect") + step * col("direction"),
                "residual": residual,
                "direction": residual / col("diagonal")
                + next_sq_norm / sq_norm * col("direction"),
            }
        ).drop("image")
    raise FactmillError(f"the effects did not converge in {max_iterations} iterations")


def _initial_state(pairs: DataFrame, by_control: Lookup, penalty: float) -> DataFrame:
    """Build each subject's equation terms and initial residual, with all effects set to zero."""
    mean = pairs.selectExpr("zeroifnull(sum(total) / sum(n))").first()[0]
    n, penalized_count = col("n"), col("shrunk")
    centered_total = col("total") - n * mean
    controls = pairs.groupBy("control").agg(
        (F.sum(n) + penalty).alias("shrunk"),
        F.sum(centered_total).alias("control_total"),
    )
    subjects = (
        by_control.join(controls)
        .groupBy("subject")
        .agg(
            F.sum(n).alias("cnt_rows"),
            (F.sum(n - n / penalized_count * n) + penalty).alias("diagonal"),
            (F.sum(n / penalized_count * penalty) + penalty).alias("margin"),
            F.sum(centered_total - n / penalized_count * col("control_total")).alias(
                "residual"
            ),
        )
    )
    return stage(
        subjects.selectExpr("*", "0D as effect", "residual / diagonal as direction")
    )


def _with_matvec_product(
    state: DataFrame, by_subject: Lookup, by_control: Lookup, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the reduced system's matrix and ``direction``."""
    control_terms = (
        by_subject.join(state.select("subject", "direction"))
        .groupBy("control")
        .agg((expr("sum(n * direction)") / (F.sum("n") + penalty)).alias("absorbed"))
    )
    corrections = by_control.join(control_terms).groupBy("subject")
    corrections = corrections.agg(expr("sum(n * absorbed)").alias("returned"))
    matvec = (col("cnt_rows") + penalty) * col("direction") - col("returned")
    return (
        state.join(corrections, "subject").withColumn("image", matvec).drop("returned")
    )
