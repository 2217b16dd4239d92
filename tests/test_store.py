"""Tests for the fact store: keyed changes, schema evolution and write atomicity."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr

from factmill import (
    ConcurrentWriteError,
    FactKeyError,
    FactmillError,
    FactSpec,
    FactStore,
    RecipeError,
    UnknownFactError,
)
from factmill.operators.changes import Rewrite, Update, Upsert
from factmill.operators.stamps import stamp
from factmill.sources.scratch import get_scratch_dir, stage, staging_scope
from tests.support import table, collect_sorted_tuples

SPEC = FactSpec("sales", ("shop",), "day")
SCHEMA = "shop string, day date, n int"
JAN, FEB, MAR = (dt.date(2020, month, 15) for month in (1, 2, 3))
INITIAL_LOAD = [("a", JAN, 1, 1), ("a", FEB, 2, 1), ("b", FEB, 3, 1)]


def make_upsert(store, rows, run_id=2, schema=SCHEMA, spec=SPEC, **kwargs) -> Upsert:
    return Upsert(
        spec, stamp(table(store.spark, schema, rows), run_id), run_id, **kwargs
    )


@pytest.fixture
def loaded(store) -> FactStore:
    store.commit(make_upsert(store, [row[:3] for row in INITIAL_LOAD], run_id=1))
    return store


def get_input_paths(rows) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in rows.inputFiles()}


def test_empty_first_batch_creates_readable_fact(store):
    store.commit(make_upsert(store, []))
    assert store.fact_ids() == ["sales"]
    assert store.fact("sales").spec == SPEC
    assert store.read("sales").columns == ["shop", "day", "n", "run_id"]
    assert collect_sorted_tuples(store.read("sales")) == []


def test_upsert_rewrites_only_affected_partitions(loaded):
    before_df = loaded.read("sales")
    loaded.commit(make_upsert(loaded, [("a", FEB, 20), ("c", MAR, 30)]))
    after_df = loaded.read("sales")
    assert collect_sorted_tuples(after_df) == [
        INITIAL_LOAD[0],
        ("a", FEB, 20, 2),
        INITIAL_LOAD[2],
        ("c", MAR, 30, 2),
    ]
    assert collect_sorted_tuples(before_df) == INITIAL_LOAD

    unchanged_dirs = {
        file.parent for file in get_input_paths(before_df) & get_input_paths(after_df)
    }
    superseded_dirs = {
        file.parent for file in get_input_paths(before_df) - get_input_paths(after_df)
    }
    first_version = Path(loaded.namespace, "sales", "versions", "00000001.json")
    assert [path.name for path in unchanged_dirs] == ["_period=2020-01-01"]
    assert set(map(Path, loaded.unused_paths("sales"))) == {first_version}
    loaded.commit(make_upsert(loaded, [], run_id=3))
    old_versions = {first_version, first_version.with_name("00000002.json")}
    assert (
        set(map(Path, loaded.unused_paths("sales"))) == superseded_dirs | old_versions
    )


def test_fact_tracks_rows_written_and_removed_by_latest_run(loaded):
    assert loaded.fact("sales").wholly_written_by(1)
    loaded.commit(make_upsert(loaded, [("a", FEB, 20), ("c", MAR, 30)]))
    fact = loaded.fact("sales")
    assert not fact.wholly_written_by(1) and not fact.wholly_written_by(2)
    assert collect_sorted_tuples(fact.written_by(1)) == [
        INITIAL_LOAD[0],
        INITIAL_LOAD[2],
    ]
    assert collect_sorted_tuples(fact.written_by(2)) == [
        ("a", FEB, 20, 2),
        ("c", MAR, 30, 2),
    ]
    assert not any("2020-01-01" in file for file in fact.written_by(2).inputFiles())
    assert (
        collect_sorted_tuples(fact.displaced_by(2)) == [INITIAL_LOAD[1]]
        and fact.displaced_by(1) is None
    )

    retracted_df = table(loaded.spark, "shop string, day date", [("a", JAN)])
    loaded.commit(make_upsert(loaded, [], retracted=retracted_df))
    assert (
        collect_sorted_tuples(loaded.fact("sales").displaced_by(2)) == INITIAL_LOAD[:2]
    )


def test_upsert_aligns_by_name_preserves_types_and_adds_columns(loaded):
    reordered_schema = "note string, n string, day date, shop string"
    loaded.commit(make_upsert(loaded, [("x", "7", FEB, "a")], schema=reordered_schema))
    loaded.commit(
        make_upsert(loaded, [("b", FEB)], run_id=3, schema="shop string, day date")
    )
    assert collect_sorted_tuples(loaded.read("sales")) == [
        ("a", JAN, 1, 1, None),
        ("a", FEB, 7, 2, "x"),
        ("b", FEB, None, 3, None),
    ]


def test_update_modifies_only_matched_rows(loaded):
    rows = [("b", FEB, None, "x"), ("z", MAR, 9, "y")]
    updates_df = table(loaded.spark, f"{SCHEMA}, note string", rows)
    loaded.commit(Update(SPEC, updates_df, run_id=2))
    assert collect_sorted_tuples(loaded.read("sales")) == [
        ("a", JAN, 1, 1, None),
        ("a", FEB, 2, 1, None),
        ("b", FEB, None, 2, "x"),
    ]


def test_upsert_deletes_retracted_rows_unless_reinserted(loaded):
    retracted_df = table(
        loaded.spark, "shop string, day date", [("a", JAN), ("a", FEB), (None, None)]
    )
    loaded.commit(make_upsert(loaded, [("a", FEB, 5)], retracted=retracted_df))
    assert collect_sorted_tuples(loaded.read("sales")) == [
        ("a", FEB, 5, 2),
        ("b", FEB, 3, 1),
    ]


def test_rejects_batch_with_null_or_duplicate_keys_before_writing(loaded):
    rows = [("fine", JAN, 1), ("a", None, 1), ("b", FEB, 1), ("b", FEB, 1)]
    with pytest.raises(FactKeyError) as exc_info:
        loaded.commit(make_upsert(loaded, rows))
    violations = [("a", None, "null_key", 1), ("b", FEB, "repeated_key", 2)]
    assert collect_sorted_tuples(exc_info.value.violations) == violations
    assert collect_sorted_tuples(loaded.read("sales")) == INITIAL_LOAD
    assert loaded.unused_paths("sales") == []


def test_validates_keys_after_casting_to_stored_types(loaded):
    same_day_rows = [("c", dt.datetime(2020, 1, 1, hour)) for hour in (1, 2)]
    with pytest.raises(FactKeyError):
        loaded.commit(
            make_upsert(loaded, same_day_rows, schema="shop string, day timestamp")
        )


def test_failed_write_leaves_fact_unchanged(loaded):
    failing_expr = expr("if(shop = 'b', raise_error('disk full'), n + 1)")
    with pytest.raises(Exception, match="disk full"):
        loaded.commit(
            Rewrite(SPEC, loaded.read("sales").withColumn("n", failing_expr), run_id=2)
        )
    assert collect_sorted_tuples(loaded.read("sales")) == INITIAL_LOAD


def test_cache_eviction_does_not_change_rows_or_row_ids(store, tmp_path):
    class CacheEvictingStore(FactStore):
        def write_files(self, rows, spec, path):
            self.spark.catalog.clearCache()
            super().write_files(rows, spec, path)

    evicting_store = CacheEvictingStore(store.spark, str(tmp_path / "other"))
    change = make_upsert(
        store, [(str(n), JAN, n) for n in range(50)], spec=replace(SPEC, row_ids=True)
    )
    store.commit(change)
    evicting_store.commit(replace(change, rows=change.rows.repartition(3)))
    assert collect_sorted_tuples(evicting_store.read("sales")) == collect_sorted_tuples(
        store.read("sales")
    )


def test_concurrent_write_rejects_later_commit(loaded):
    class ConflictingStore(FactStore):
        def write_files(self, rows, spec, path):
            super().write_files(rows, spec, path)
            loaded.commit(make_upsert(loaded, [("quick", JAN, 0)]))

    with pytest.raises(ConcurrentWriteError):
        ConflictingStore(loaded.spark, loaded.namespace).commit(
            make_upsert(loaded, [("slow", JAN, 0)])
        )
    assert collect_sorted_tuples(loaded.read("sales")) == [
        *INITIAL_LOAD,
        ("quick", JAN, 0, 2),
    ]


def test_row_ids_are_never_reused(store):
    spec = replace(SPEC, row_ids=True)

    def upsert_shops(shops, **kwargs) -> dict[str, int]:
        store.commit(
            make_upsert(store, [(shop, JAN, 0) for shop in shops], spec=spec, **kwargs)
        )
        return dict(collect_sorted_tuples(store.read("sales"), "shop", "row_id"))

    initial_ids = upsert_shops("abcdefgh")
    assert len(set(initial_ids.values())) == 8 and min(initial_ids.values()) > 0
    min_id_shop = min(initial_ids, key=initial_ids.get)
    remaining_ids = upsert_shops(
        [], retracted=store.read("sales").filter(col("shop") != min_id_shop)
    )
    assert remaining_ids == {min_id_shop: initial_ids[min_id_shop]}
    assert min(upsert_shops([min_id_shop, "z"]).values()) > max(initial_ids.values())


def test_supports_numeric_date_column(store):
    for run_id in (1, 2):
        store.commit(
            make_upsert(store, [("a", 7)], run_id, schema="shop string, day int")
        )
    assert collect_sorted_tuples(store.read("sales")) == [("a", 7, 2)]


def test_rejects_invalid_fact_ids_and_key_columns(loaded):
    with pytest.raises(UnknownFactError):
        loaded.read("refunds")
    with pytest.raises(RecipeError, match="fact id"):
        loaded.read("../sales")
    with pytest.raises(RecipeError, match="is keyed by"):
        loaded.commit(make_upsert(loaded, [], spec=replace(SPEC, entity=("n",))))
    with pytest.raises(RecipeError, match="lack the key"):
        loaded.commit(make_upsert(loaded, [], schema="shop string"))


def test_staged_tables_remain_in_scratch_dir_until_scope_exits(spark):
    outer_paths = get_input_paths(stage(spark.range(3)))
    with staging_scope():
        inner_paths = get_input_paths(stage(spark.range(3)))
        assert all(file.exists() for file in inner_paths)
    assert not any(file.exists() for file in inner_paths)
    scratch_dir = urlparse(get_scratch_dir(spark)).path
    assert outer_paths and all(
        file.exists() and file.is_relative_to(scratch_dir) for file in outer_paths
    )


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(FactmillError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)
