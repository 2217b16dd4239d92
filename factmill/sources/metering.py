"""Collects a run's read and write metrics for each stored fact."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factmill.model import FactSpec
from factmill.session import run_concurrently
from factmill.sources.store import FactStore


class IOMetrics(NamedTuple):
    """I/O row counts for one fact.

    ``rows_read`` counts all rows of each opened partition once, although Parquet still skips the
    columns and row groups that a step does not need.
    ``rows_written`` includes unchanged rows in the same partition as a changed row.
    """

    fact_id: str
    rows_read: int
    rows_written: int
    rows_changed: int
    rows_stored: int


class MeteredStore(FactStore):
    """A fact store that tracks the files it reads and writes."""

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark, namespace)
        self._opened: dict[str, set[str]] = defaultdict(set)
        self._written: dict[str, set[str]] = defaultdict(set)

    def read_files(
        self, spec: FactSpec, schema: StructType, paths: Collection[str]
    ) -> DataFrame:
        self._opened[spec.id].update(paths)
        return super().read_files(spec, schema, paths)

    def write_files(self, df: DataFrame, spec: FactSpec, path: str) -> None:
        super().write_files(df, spec, path)
        self._written[spec.id].add(path)

    def traffic(self, run_id: int) -> list[IOMetrics]:
        """Return per-fact counts of rows read and written so far, and changed by ``run_id``."""
        unmetered_store = FactStore(self.spark, self.namespace)

        def compute_metrics(fact_id: str) -> IOMetrics:
            fact = unmetered_store.fact(fact_id)
            reader = self.spark.read.schema(fact.rows.schema).option(
                "recursiveFileLookup", True
            )
            rows_read, rows_written = (
                reader.parquet(*paths).count() if paths else 0
                for paths in (self._opened[fact_id], self._written[fact_id])
            )
            rows_changed = fact.written_by(run_id).count()
            return IOMetrics(
                fact_id, rows_read, rows_written, rows_changed, fact.rows.count()
            )

        return run_concurrently(self.spark, compute_metrics, self.fact_ids())
