"""Stores facts as Parquet under a namespace directory, on any file system Spark can write to.

Parquet files are immutable, and overwriting a directory is not atomic. Changes are therefore
copy-on-write: each writes the affected period partitions to a new directory, then publishes a small
JSON manifest that maps every period to its current directory::

    <namespace>/<fact id>/data/<write id>/_period=2020-03-01/*.parquet
    <namespace>/<fact id>/quarantine/<write id>/*.parquet
    <namespace>/<fact id>/versions/00000002.json

Until the manifest is published, readers see the complete previous snapshot, even if the writer
fails. Nothing is ever deleted. Each fact is expected to have a single writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc
from pyspark.sql.types import StructType

from factmill.errors import (
    ConcurrentWriteError,
    FactKeyError,
    RecipeError,
    UnknownFactError,
)
from factmill.functions.expressions import all_not_null, quoted
from factmill.functions.types import is_temporal
from factmill.model import (
    FACT_ID,
    ROW_ID,
    DayRange,
    Fact,
    FactSpec,
    check_fact_id,
    get_superseded_rows,
)
from factmill.operators.changes import (
    Change,
    Rewrite,
    Update,
    Upsert,
    cast_to_schema,
    with_keys,
)
from factmill.operators.checks import (
    PROBLEM,
    inspect_keys,
    find_key_violations,
    may_violate_key,
)
from factmill.operators.lookup_join import is_broadcastable
from factmill.operators.sieve import candidates, split_by_bloom_filter
from factmill.operators.stamps import assign_row_ids, written_by
from factmill.session import configure, shuffle_partitions
from factmill.sizing import tune_task_size
from factmill.sources.files import Folder
from factmill.sources.scratch import COMPRESSION, has_persist_scope, stage

_PERIOD_COLUMN = "_period"
_MANIFEST_NAME_PATTERN = re.compile(r"\d{8}\.json")
_PERIOD_DAYS = {"day": 1, "week": 7}
_PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}

# Each task writes one file per period in its data. Above this limit, the files get too small.
_MAX_PERIODS_PER_TASK = 16

# High enough that periods rarely share a partition. AQE coalesces small ones and splits large ones.
_MIN_WRITE_PARTITIONS = 512

# A sparse update adds a file to each period. Above this limit, a full shuffle compacts them.
_MAX_FILES_PER_PERIOD = 16


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one version of a fact. Paths are relative to the fact, so a namespace can move.

    ``run_bounds`` holds the minimum and maximum possible run id of each period's rows.
    ``before_run`` maps the periods that the latest run superseded to their paths before that run.
    """

    spec: FactSpec
    schema: StructType
    version: int = 0
    periods: dict[str, str] = field(default_factory=dict)
    quarantine_by_step: dict[str, str] = field(default_factory=dict)
    last_row_id: int = 0
    last_run_id: int | None = None
    step_times: dict[str, float] = field(default_factory=dict)
    run_bounds: dict[str, list[int]] = field(default_factory=dict)
    before_run: dict[str, str] = field(default_factory=dict)
    run_retracted: bool = False

    def runs_in(self, period: str) -> range:
        min_run_id, max_run_id = self.run_bounds.get(
            period, (-(1 << 63), (1 << 63) - 1)
        )
        return range(min_run_id, max_run_id + 1)

    def entering(self, run_id: int) -> _Manifest:
        """Return the manifest for ``run_id``, resetting any per-run state from a different run."""
        if self.last_run_id == run_id:
            return self
        return replace(
            self, last_run_id=run_id, step_times={}, before_run={}, run_retracted=False
        )

    @property
    def file_name(self) -> str:
        return f"{self.version:08d}.json"

    def to_json(self) -> str:
        return json.dumps(
            asdict(replace(self, schema=self.schema.jsonValue())), indent=1
        )

    @classmethod
    def from_json(cls, text: str) -> _Manifest:
        fields = json.loads(text)
        spec = FactSpec(**fields["spec"] | {"entity": tuple(fields["spec"]["entity"])})
        return cls(
            **fields | {"spec": spec, "schema": StructType.fromJson(fields["schema"])}
        )


class StoredFact(Fact):
    """A snapshot of a stored fact that reads only the period partitions a query needs."""

    def __init__(self, store: FactStore, manifest: _Manifest):
        super().__init__(manifest.spec, None)
        self._store, self._manifest = store, manifest

    @cached_property
    def rows(self) -> DataFrame:
        return self._in(self._manifest.periods)

    @property
    def version(self) -> int:
        return self._manifest.version

    @property
    def columns(self) -> list[str]:
        return self._manifest.schema.names

    def without_rows(self) -> DataFrame:
        return self._in(())

    def written_by(self, run_id: int) -> DataFrame:
        manifest = self._manifest
        periods = [
            period for period in manifest.periods if run_id in manifest.runs_in(period)
        ]
        return written_by(self._in(periods), run_id)

    def wholly_written_by(self, run_id: int) -> bool:
        run_ranges = [
            self._manifest.runs_in(period) for period in self._manifest.periods
        ]
        if all(run_ids == range(run_id, run_id + 1) for run_ids in run_ranges):
            return True
        return all(
            run_id in run_ids for run_ids in run_ranges
        ) and super().wholly_written_by(run_id)

    def displaced_by(self, run_id: int) -> DataFrame | None:
        manifest = self._manifest.entering(run_id)
        if not manifest.before_run:
            return None
        before_df = StoredFact(
            self._store, replace(manifest, periods=manifest.before_run)
        ).rows
        if manifest.run_retracted:
            return get_superseded_rows(
                before_df, self._in(manifest.before_run), self.key, run_id
            )
        written_df = self.written_by(run_id)
        return with_keys(
            candidates(before_df, written_df, self.key), written_df, self.key
        )

    def on_days(self, column: str, days: DayRange) -> DataFrame:
        periods = [
            period
            for period in self._manifest.periods
            if None not in days
            and (
                column != self.spec.date
                or _period_overlaps_days(period, self.spec, days)
            )
        ]
        return self._in(periods).filter(days.hold(col(quoted(column))))

    def matching(self, lookup_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return rows that match ``lookup_df`` on ``join_keys``, pruning periods with no match.

        Unless the date is a join key, finding those periods takes an extra scan of the key columns.
        """
        if self.spec.date in join_keys:
            keys_df = lookup_df.filter(
                _period_start_column(lookup_df, self.spec).isin(*self._manifest.periods)
            )
        else:
            keys_df = with_keys(self.rows, lookup_df, join_keys)
        # Outside a staging scope, each lookup would leak its staged table.
        if not has_persist_scope():
            return with_keys(
                self._in(_periods_in(keys_df, self.spec)), lookup_df, join_keys
            )
        # Most keys in a batch are new. Staging the few remaining ones lets Spark broadcast them.
        keys_df = stage(
            keys_df.select(*map(quoted, dict.fromkeys([*join_keys, *self.key])))
        )
        return with_keys(self._in(_periods_in(keys_df, self.spec)), keys_df, join_keys)

    def _in(self, periods: Collection[str]) -> DataFrame:
        return self._store._scan(self._manifest, periods)


class FactStore:
    """Reads and writes the facts in one namespace."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = configure(spark)
        self.namespace = str(namespace).rstrip("/")

    def fact_ids(self) -> list[str]:
        names = Folder(self.spark, self.namespace).names()
        return [name for name in names if FACT_ID.fullmatch(name) and self.exists(name)]

    def exists(self, fact_id: str) -> bool:
        return self._find(fact_id) is not None

    def fact(self, fact_id: str) -> StoredFact:
        """Return the current snapshot of a fact. Later commits do not affect its rows."""
        return StoredFact(self, self._require(fact_id))

    def read(self, fact_id: str) -> DataFrame:
        return self.fact(fact_id).rows

    def quarantined(self, fact_id: str) -> DataFrame:
        """Return the quarantined raw rows of all runs. Rerunning a run's step replaces its rows."""
        quarantine_dirs = self._require(fact_id).quarantine_by_step.values()
        if not quarantine_dirs:
            raise UnknownFactError(
                f"no recipe for fact {fact_id!r} has a quarantine rule"
            )
        paths = [self._path(fact_id, directory) for directory in quarantine_dirs]
        return self.spark.read.option("mergeSchema", True).parquet(*paths)

    def committed_at(self, fact_id: str, step: str) -> float:
        """Return the commit time of ``step`` in the last run to change the fact, or 0 if absent."""
        manifest = self._find(fact_id)
        return manifest.step_times.get(step, 0) if manifest else 0

    def unused_paths(self, fact_id: str) -> list[str]:
        """List paths from superseded or incomplete writes, for a retention job to delete when idle.

        Data superseded by the latest run is retained until the next run, for change detection.
        """
        manifest = self._require(fact_id)
        in_use = {*manifest.periods.values(), *manifest.quarantine_by_step.values()}
        in_use |= {*manifest.before_run.values(), f"versions/{manifest.file_name}"}
        paths = self._children(fact_id, "versions") + self._children(
            fact_id, "quarantine"
        )
        for write_dir in self._children(fact_id, "data"):
            period_dirs = self._written_periods(fact_id, write_dir).values()
            paths += period_dirs if in_use.intersection(period_dirs) else [write_dir]
        return [self._path(fact_id, path) for path in paths if path not in in_use]

    def commit(self, change: Change, step: str | None = None) -> None:
        """Apply a change atomically, recording it as ``step`` of its run.

        Null or duplicate keys raise ``FactKeyError`` before anything is written.
        """
        current = self._manifest_for(change).entering(change.run_id)
        is_joined = isinstance(change, Update) and self._is_joined_to(current, change)
        change = replace(
            change, spec=current.spec, rows=cast_to_schema(change.rows, current.schema)
        )
        if isinstance(change, Update) and not is_joined:
            change = replace(
                change, rows=_partition_by_key(change.rows, current.spec), joined=None
            )
        if isinstance(change, Rewrite):
            updated = self._rewrite_all(current, change)
        elif is_joined:
            period_sets = (
                _checked_periods(df, current.spec, df.columns)
                for df in change.joined.keys
            )
            updated = self._rewrite(current, change, set().union(*period_sets))
        else:
            with _cached(change.rows):
                is_ungrouped = isinstance(change, Upsert) and not change.is_grouped
                keys_verified = is_ungrouped and not may_violate_key(
                    change.rows, current.spec.key
                )
                periods = (_periods_in if keys_verified else _checked_periods)(
                    change.rows, current.spec
                )
                write_fn = self._upsert if isinstance(change, Upsert) else self._rewrite
                updated = write_fn(current, change, periods)
        if isinstance(change, Upsert) and change.quarantined is not None:
            updated = self._set_aside(
                updated, change.quarantined, step or str(change.run_id)
            )
        step_times = current.step_times | ({step: time.time()} if step else {})
        self._publish(
            replace(updated, version=current.version + 1, step_times=step_times)
        )

    def read_files(
        self, spec: FactSpec, schema: StructType, paths: Collection[str]
    ) -> DataFrame:
        """Read period partitions. Columns added after a partition was written are null in it."""
        if not paths:
            return empty_table(self.spark, schema)
        return tune_task_size(self.spark.read.schema(schema).parquet(*paths))

    def write_files(self, rows: DataFrame, spec: FactSpec, path: str) -> None:
        """Write rows to a new directory, partitioned by period and sorted by date within files."""
        (
            rows.withColumn(_PERIOD_COLUMN, _period_start_column(rows, spec))
            .sortWithinPartitions(_PERIOD_COLUMN, quoted(spec.date))
            .write.partitionBy(_PERIOD_COLUMN)
            .parquet(path, compression=COMPRESSION)
        )

    def _manifest_for(self, change: Change) -> _Manifest:
        spec = change.spec
        if isinstance(change, Upsert):
            current = self._find(spec.id) or _Manifest(
                spec, change.rows.schema.toNullable()
            )
        else:
            current = self._require(spec.id)
        if set(spec.key) != set(current.spec.key):
            raise RecipeError(
                f"fact {spec.id!r} is keyed by {current.spec.key}, not by {spec.key}"
            )
        if missing := [name for name in spec.key if name not in change.rows.columns]:
            raise RecipeError(
                f"the rows for fact {spec.id!r} lack the key columns {missing}"
            )
        return current

    def _is_joined_to(self, current: _Manifest, change: Update) -> bool:
        """Return whether the update's rows are already joined to this exact version of the fact."""
        if change.joined is None or change.joined.rows is not change.rows:
            return False
        return change.joined.before.sameSemantics(self._scan(current, current.periods))

    def _upsert(
        self, current: _Manifest, change: Upsert, periods: set[str]
    ) -> _Manifest:
        spec = current.spec
        if change.retracted is not None and current.periods:
            periods = periods | _periods_in(change.retracted, spec)
            current = replace(current, run_retracted=True)
        if spec.row_ids:
            numbered_df = assign_row_ids(
                change.rows, spec.key, after=current.last_row_id
            )
            change = replace(change, rows=numbered_df)
        updated = self._rewrite(current, change, periods)
        if spec.row_ids:
            max_row_id = self._scan(updated, periods).agg(F.max(ROW_ID)).first()[0]
            updated = replace(
                updated, last_row_id=max(max_row_id or 0, current.last_row_id)
            )
        return updated

    def _rewrite_all(self, current: _Manifest, change: Rewrite) -> _Manifest:
        spec, periods = current.spec, set(current.periods)
        if change.period not in (None, spec.period):
            spec = replace(spec, period=change.period)
            periods |= _periods_in(self._scan(current, periods), spec)
        return self._rewrite(
            replace(current, spec=spec), replace(change, spec=spec), periods
        )

    def _rewrite(
        self, current: _Manifest, change: Change, periods: Collection[str]
    ) -> _Manifest:
        """Rewrite ``periods`` with the change applied and return the new, unpublished manifest."""
        fact_id = current.spec.id
        period_dirs = {
            period: path
            for period, path in current.periods.items()
            if period not in periods
        }
        with self._applied(current, change, periods) as rows:
            if periods:
                write_dir = f"data/{uuid.uuid4().hex}"
                output_df = self._sparsely_updated(current, change, periods)
                if output_df is None:
                    output_df = _repartition_for_write(rows, change, len(periods))
                self.write_files(
                    output_df, current.spec, self._path(fact_id, write_dir)
                )
                period_dirs |= self._written_periods(fact_id, write_dir)
        updated = replace(current, schema=rows.schema.toNullable(), periods=period_dirs)
        return _record_run(current, updated, change, periods)

    def _sparsely_updated(
        self, current: _Manifest, change: Change, periods: Collection[str]
    ) -> DataFrame | None:
        """Return the updated rows of ``periods`` if most can skip the shuffle, otherwise None."""
        if not isinstance(change, Update) or change.joined is not None:
            return None
        stored_df = self._scan(current, periods)
        num_writers = shuffle_partitions(self.spark)
        if len(stored_df.inputFiles()) > _MAX_FILES_PER_PERIOD * max(
            len(periods), num_writers
        ):
            return None
        if (
            split := split_by_bloom_filter(
                stored_df, change.rows.select("*"), current.spec.key
            )
        ) is None:
            return None
        updated_df = _repartition_for_write(
            change.applied_to(split.candidates), change, len(periods)
        )
        return updated_df.unionByName(split.others, allowMissingColumns=True)

    @contextmanager
    def _applied(
        self, current: _Manifest, change: Change, periods: Collection[str]
    ) -> Iterator[DataFrame]:
        """Yield the rows of ``periods`` with the change applied.

        Only rows in an existing period can replace stored rows. When loading new periods, those are
        a few late-arriving rows, whose keys Spark broadcasts once it knows their size.
        """
        if isinstance(change, Update) and change.joined is not None:
            updated_df = change.joined.after
            yield updated_df.filter(
                _period_start_column(updated_df, current.spec).isin(*periods)
            )
            return
        stored_df = self._scan(current, periods)
        existing_periods = current.periods.keys() & periods
        if not isinstance(change, Upsert) or not existing_periods:
            yield change.applied_to(stored_df)
            return
        late_df = change.rows.filter(
            _period_start_column(change.rows, current.spec).isin(*existing_periods)
        )
        with _cached(keys := late_df.select(*map(quoted, current.spec.key))):
            keys.count()
            yield change.applied_to(stored_df, replacing=keys)

    def _set_aside(
        self, current: _Manifest, quarantined_df: DataFrame, step: str
    ) -> _Manifest:
        quarantine_dir = f"quarantine/{uuid.uuid4().hex}"
        quarantined_df.write.parquet(self._path(current.spec.id, quarantine_dir))
        return replace(
            current,
            quarantine_by_step=current.quarantine_by_step | {step: quarantine_dir},
        )

    def _publish(self, manifest: _Manifest) -> None:
        versions_dir = Folder(self.spark, self._path(manifest.spec.id, "versions"))
        if not versions_dir.publish_text(manifest.file_name, manifest.to_json()):
            raise ConcurrentWriteError(
                f"another writer has changed fact {manifest.spec.id!r}"
            )

    def _scan(self, manifest: _Manifest, periods: Collection[str]) -> DataFrame:
        existing_periods = sorted(manifest.periods.keys() & periods)
        paths = [
            self._path(manifest.spec.id, manifest.periods[period])
            for period in existing_periods
        ]
        return self.read_files(manifest.spec, manifest.schema, paths)

    def _find(self, fact_id: str) -> _Manifest | None:
        versions_dir = Folder(self.spark, self._path(fact_id, "versions"))
        latest = max(
            filter(_MANIFEST_NAME_PATTERN.fullmatch, versions_dir.names()), default=None
        )
        return latest and _Manifest.from_json(versions_dir.read_text(latest))

    def _require(self, fact_id: str) -> _Manifest:
        manifest = self._find(fact_id)
        if manifest is None:
            raise UnknownFactError(f"there is no fact {fact_id!r} in {self.namespace}")
        return manifest

    def _written_periods(self, fact_id: str, write_dir: str) -> dict[str, str]:
        prefix = f"{write_dir}/{_PERIOD_COLUMN}="
        period_dirs = (
            path
            for path in self._children(fact_id, write_dir)
            if path.startswith(prefix)
        )
        return {path.removeprefix(prefix): path for path in period_dirs}

    def _children(self, fact_id: str, relative_path: str) -> list[str]:
        names = Folder(self.spark, self._path(fact_id, relative_path)).names()
        return [f"{relative_path}/{name}" for name in names]

    def _path(self, fact_id: str, relative_path: str) -> str:
        return f"{self.namespace}/{check_fact_id(fact_id)}/{relative_path}"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets Spark optimize away the joins and unions that use it."""
    null_columns = (
        lit(None).cast(f.dataType).alias(f.name) for f in schema.toNullable()
    )
    return spark.range(0).select(*null_columns).filter("false")


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Cache rows for both validation and the write. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


def _partition_by_key(updates_df: DataFrame, spec: FactSpec) -> DataFrame:
    """Repartition by key once for both validation and the join.

    The partitioning from a blend's last step is reused as is.
    """
    return updates_df.repartition(
        shuffle_partitions(updates_df.sparkSession), *map(quoted, spec.key)
    )


def _repartition_for_write(rows: DataFrame, change: Change, periods: int) -> DataFrame:
    """Shuffle the rows by period only if each task would otherwise write many small files.

    A broadcast update preserves the input partitioning of the stored rows, so it needs no shuffle.
    """
    is_broadcast_update = isinstance(change, Update) and is_broadcastable(
        change.rows.select("*")
    )
    if periods <= _MAX_PERIODS_PER_TASK or is_broadcast_update:
        return rows
    num_partitions = max(shuffle_partitions(rows.sparkSession), _MIN_WRITE_PARTITIONS)
    with_period_df = rows.withColumn(
        _PERIOD_COLUMN, _period_start_column(rows, change.spec)
    )
    return with_period_df.hint("rebalance", num_partitions, _PERIOD_COLUMN).drop(
        _PERIOD_COLUMN
    )


def _record_run(
    before: _Manifest, after: _Manifest, change: Change, periods: Collection[str]
) -> _Manifest:
    run_bounds = dict(before.run_bounds)
    superseded = {
        period: before.periods[period] for period in periods if period in before.periods
    }
    for period in periods:
        run_range = before.runs_in(period)
        keeps_run_ids = period in superseded and not isinstance(change, Rewrite)
        run_ids = [
            change.run_id,
            *([run_range.start, run_range.stop - 1] if keeps_run_ids else []),
        ]
        run_bounds[period] = [min(run_ids), max(run_ids)]
    return replace(
        after,
        run_bounds={
            period: bounds
            for period, bounds in run_bounds.items()
            if period in after.periods
        },
        before_run=superseded | before.before_run,
    )


def _period_overlaps_days(period: str, spec: FactSpec, days: DayRange) -> bool:
    """Return whether a period may overlap ``days``. Always true outside Python's date range."""
    try:
        start = dt.date.fromisoformat(period)
        months = start.month - 1 + _PERIOD_MONTHS.get(spec.period, 0)
        end = start.replace(year=start.year + months // 12, month=months % 12 + 1)
    except ValueError:
        return True
    start_day, end_day = ((day - dt.date(1970, 1, 1)).days for day in (start, end))
    return start_day <= days.last and days.first < end_day + _PERIOD_DAYS.get(
        spec.period, 0
    )


def _checked_periods(
    rows: DataFrame, spec: FactSpec, by: Sequence[str] = ()
) -> set[str]:
    """Validate the keys of ``rows`` and return their distinct periods in a single pass.

    To count keys without a shuffle, ``by`` may list them with their functionally dependent columns.
    """
    keys = inspect_keys(rows, by or spec.key)
    violations_by_period = dict(
        keys.groupBy(_period_start_column(keys, spec)).agg(count(PROBLEM)).collect()
    )
    if violation_count := sum(violations_by_period.values()):
        raise FactKeyError(
            f"refusing to change fact {spec.id!r}: {violation_count} values of its key "
            f"({', '.join(spec.key)}) are null or repeated",
            find_key_violations(rows, spec.key),
        )
    return set(violations_by_period)


def _periods_in(keys: DataFrame, spec: FactSpec) -> set[str]:
    periods_df = (
        keys.filter(all_not_null(spec.key))
        .select(_period_start_column(keys, spec))
        .distinct()
    )
    return {period for (period,) in periods_df.collect()}


def _period_start_column(rows: DataFrame, spec: FactSpec) -> Column:
    """Return each row's period start date. A non-temporal date column maps to a single period."""
    if not is_temporal(rows.schema[spec.date].dataType):
        return lit("all")
    day = col(quoted(spec.date)).cast("date")
    return (day if spec.period == "day" else trunc(day, spec.period)).cast("string")
