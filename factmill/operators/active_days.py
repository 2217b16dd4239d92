"""Prune a long history to the days that a change can affect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit, unix_date, zeroifnull

from factmill.functions.expressions import Expression, as_column
from factmill.model import DayRange
from factmill.operators.lookup_join import lookup_join
from factmill.sources.scratch import stage


def days_around(
    df: DataFrame, changed_days: DataFrame, entity: str, day: Expression, reach: int
) -> DataFrame:
    """Return each entity's active days within ``reach`` active days of a changed day.

    A day is active if ``df`` has a row for it. ``changed_days`` and the result have the columns
    ``entity`` and ``day``, and the result also has ``distance``. This bounds what a change can
    affect through lag and lead lookups, regardless of the gaps between active days.
    """
    active_days = df.select(entity, as_column(day).alias("day"), lit(1).alias("active"))
    changed_entities = stage(changed_days.select(entity).distinct())
    calendar = (
        lookup_join(
            active_days, changed_entities, [entity], "left_semi", spread_by=["day"]
        )
        .unionByName(
            changed_days.withColumn("touched", lit(True)), allowMissingColumns=True
        )
        .groupBy(entity, "day")
        .agg(
            zeroifnull(F.max("active")).alias("active"),
            F.max("touched").alias("touched"),
        )
    )
    # With one row per entity and day, window partition size is bounded by the number of days.
    asc_window = Window.partitionBy(entity).orderBy("day")
    desc_window = Window.partitionBy(entity).orderBy(desc("day"))
    distance_to_prev = col("position") - expr("max(if(touched, position, null))").over(
        asc_window
    )
    next_change_pos = expr("min(if(touched, position + 1 - active, null))").over(
        desc_window
    )
    distance_to_next = next_change_pos - col("position")
    return (
        calendar.withColumn("position", F.sum("active").over(asc_window))
        .withColumn("distance", least(distance_to_prev, distance_to_next))
        .filter((col("active") == 1) & (col("distance") <= reach))
        .select(entity, "day", "distance")
    )


def get_day_range(
    df: DataFrame, start: Expression, end: Expression | None = None
) -> DayRange:
    """Return the range from the earliest ``start`` to the latest ``end`` (default: ``start``)."""
    bounds = (start, start if end is None else end)
    start_day, end_day = (unix_date(as_column(bound).cast("date")) for bound in bounds)
    return DayRange(*df.agg(F.min(start_day), F.max(end_day)).first())
