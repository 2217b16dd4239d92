"""Staging of intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from factmill.errors import FactmillError
from factmill.functions.expressions import quoted
from factmill.session import shuffle_partitions, run_concurrently
from factmill.sources.files import TemporaryFolder

# Compression codec for staged tables and stored facts.
COMPRESSION = "zstd"

_staged_in_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "staged", default=None
)
_held_in_scope: ContextVar[ExitStack | None] = ContextVar("held", default=None)

_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in one process falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise FactmillError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="factmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/factmill"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back, using ``spark`` if given.

    The result survives executor loss, and later scans benefit from column pruning. Spark also gets
    accurate size statistics: a join broadcasts the table only if it is below the broadcast
    threshold, and otherwise uses a plain shuffle whose skewed partitions AQE can split.
    The table lasts until the enclosing ``staging_scope`` ends or, without one, the application.
    """
    spark = spark or rows.sparkSession
    staging_dir = TemporaryFolder(spark, f"{get_scratch_dir(spark)}/staged")
    if (staging_dirs := _staged_in_scope.get()) is not None:
        staging_dirs.append(staging_dir)
    rows.write.mode("append").parquet(staging_dir.path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(staging_dir.path)


def stage_all(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, stage, dfs) if dfs else []


def has_persist_scope() -> bool:
    """Return whether a ``holding_scope`` is active to unpersist cached DataFrames."""
    return _held_in_scope.get() is not None


def hold(rows: DataFrame) -> DataFrame:
    """Eagerly cache ``rows`` with their current partitioning until the ``holding_scope`` exits.

    Nothing is written to disk. Partitions that do not fit in memory are recomputed from the last
    shuffle.
    """
    _held_in_scope.get().callback(rows.unpersist)
    rows.persist(StorageLevel.MEMORY_ONLY).count()
    return rows


def persist_copartitioned(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    """Co-partition and cache DataFrames so joins and groupings that include ``keys`` avoid a shuffle.

    This requires letting Spark join on a superset of the partition keys. Elsewhere that could undo
    the salting of a skewed key, so the setting is restored when the ``holding_scope`` exits.
    """
    spark = dfs[0].sparkSession
    if spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF) == "true":
        _held_in_scope.get().callback(
            spark.conf.set, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "true"
        )
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
    num_partitions = shuffle_partitions(spark)
    return run_concurrently(
        spark, hold, [df.repartition(num_partitions, *map(quoted, keys)) for df in dfs]
    )


@contextmanager
def holding_scope() -> Iterator[None]:
    """On exit, unpersist DataFrames cached by ``hold`` in the block. Staged tables are kept."""
    with ExitStack() as stack:
        stack.callback(_held_in_scope.reset, _held_in_scope.set(stack))
        yield


@contextmanager
def staging_scope() -> Iterator[None]:
    """Open a ``holding_scope`` that also deletes the tables staged inside it on success.

    The tables are kept on failure, because the exception may carry a DataFrame that reads them.
    """
    staging_dirs: list[TemporaryFolder] = []
    token = _staged_in_scope.set(staging_dirs)
    try:
        with holding_scope():
            yield
    finally:
        _staged_in_scope.reset(token)
    for staging_dir in staging_dirs:
        staging_dir.remove()
