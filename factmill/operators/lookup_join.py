"""Skew-tolerant joins from a large DataFrame to a lookup table with about one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, when

from factmill.functions.expressions import quoted
from factmill.functions.types import is_orderable
from factmill.operators.slices import hot_key_test
from factmill.session import shuffle_partitions

MAX_SALTS = 1024

_SALT = "_salt"


class Lookup:
    """Joins ``rows`` to lookup tables using the join key ``on``.

    A lookup table is broadcast if Spark knows it is below the broadcast threshold, so stage it
    first if it may be small. Otherwise, hot keys are salted across many partitions, and only their
    lookup rows are replicated for each salt. The salt is a hash of the ``spread_by`` columns, which
    should distinguish rows with the same key.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], spread_by: Sequence[str] | None = None
    ):
        self._rows, self._on = rows, list(on)
        self._spread_by = spread_by or [
            f.name for f in rows.schema if is_orderable(f.dataType)
        ]

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner or left join, keeping the left columns first and in their original order."""
        df, on = self._rows, self._on
        if (
            not is_broadcastable(table)
            and self._hashes_alike(table)
            and self._is_hot is not None
        ):
            num_salts = min(shuffle_partitions(df.sparkSession) * 4, MAX_SALTS)
            row_salt = pmod(F.hash(*map(quoted, self._spread_by)), lit(num_salts))
            lookup_salts = sequence(
                lit(0), when(self._is_hot, num_salts - 1).otherwise(0)
            )
            df = df.withColumn(_SALT, when(self._is_hot, row_salt).otherwise(0))
            table = table.withColumn(_SALT, explode(lookup_salts))
            on = [*on, _SALT]
        joined = df.join(table, on, how).drop(_SALT)
        return joined.select(
            *map(quoted, dict.fromkeys([*self._rows.columns, *joined.columns]))
        )

    @cached_property
    def _is_hot(self) -> Column | None:
        return hot_key_test(self._rows, self._on)

    def _hashes_alike(self, table: DataFrame) -> bool:
        """Check that the join key types match, so equal values are hashed and salted the same."""
        left_types = dict(self._rows.dtypes)
        right_types = dict(table.dtypes)
        return all(left_types[name] == right_types[name] for name in self._on)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run one ``Lookup`` join. If ``table`` is large, finding hot keys rescans ``rows`` twice."""
    return Lookup(rows, on, spread_by).join(table, how)


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for the table is within the auto-broadcast threshold."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()
