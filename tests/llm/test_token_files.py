"""Round-trip tests for Elias-Fano encoding and token files."""

from __future__ import annotations

import shutil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factmill import FactmillError
from factmill.llm import elias_fano
from factmill.llm.token_files import TokenShard, read_token_files, write_token_files
from factmill.llm.tokenizing import vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples

# Rows are listed in the expected storage order.
ROWS = [
    (None, "no id"),
    (-(1 << 63), "lowest id"),
    *enumerate(EDGE_CASE_TEXTS),
    (50, "same id, first text"),
    (50, "same id, second text"),
    (50, "same id, second text"),
    (60, generate_text(0, 30_000)),
    *((100 + 7 * n, generate_text(n, n)) for n in range(60)),
    ((1 << 63) - 1, "highest id"),
]


def write(docs, output_dir, **options):
    path = vocabulary_path("byte_bpe_50k.json")
    return write_token_files(docs, path, str(output_dir), end_id=2, **options)


@pytest.fixture(scope="module")
def expected() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in ROWS
    ]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.lists(st.one_of(st.integers(0, 40), st.integers(0, (1 << 64) - 1))).map(sorted)
)
def test_elias_fano_round_trip(values):
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert encoded.take(np.arange(len(values))).tolist() == values


@pytest.mark.parametrize("gap, bits", [(1, 2.2), (1000, 12.2)])
def test_elias_fano_overhead_is_about_two_bits_per_offset(gap, bits):
    values = np.cumsum(np.random.default_rng(0).pareto(3, 50_000) * 2 * gap).astype(
        np.uint64
    )
    encoded = elias_fano.encode(values)
    indices = np.random.default_rng(1).permutation(len(values))
    assert 8 * len(encoded) < bits * len(values)
    assert (elias_fano.EliasFano(encoded).take(indices) == values[indices]).all()


def test_rejects_unsorted_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        elias_fano.encode([2, 1])
    with pytest.raises(IndexError):
        elias_fano.EliasFano(elias_fano.encode([1, 2]))[2]


def test_documents_round_trip_in_id_order_across_shards_and_tasks(
    spark, tmp_path, expected
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = add_conflicting_columns(
        table(session, SCHEMA, reversed(ROWS)), "start", "file"
    )
    manifest = collect_sorted_tuples(write(docs, tmp_path, shard_tokens=300))
    assert len(manifest) > 8
    # Simulate an orphaned shard from a lost executor. It is not in the manifest, so reads skip it.
    shutil.copy(tmp_path / manifest[0][0], tmp_path / "000000-0000-abandoned.tokens")

    stored = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    assert stored == [
        (start, doc_id, len(ids), np.array(ids, "<u4").tobytes())
        for start, (doc_id, _), ids in zip(starts, ROWS, expected)
    ]


def test_shard_supports_random_access_and_detects_truncation(spark, tmp_path, expected):
    write(table(spark, SCHEMA, ROWS), tmp_path)
    (path,) = tmp_path.glob("*.tokens")
    with TokenShard(str(path)) as shard:
        assert [shard[n].tolist() for n in range(len(shard))] == expected
        assert shard.find((1 << 63) - 1).tolist() == expected[-1]
        assert shard.find(51) is None
    assert np.fromfile(path, "<u2", len(expected[0])).tolist() == expected[0]
    path.write_bytes(path.read_bytes()[2:])
    with pytest.raises(FactmillError, match="not a whole"):
        TokenShard(str(path))


def test_writes_empty_table_and_rejects_existing_output(spark, tmp_path):
    write(table(spark, SCHEMA), tmp_path)
    assert collect_sorted_tuples(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(FactmillError, match="already holds"):
        write(table(spark, SCHEMA), tmp_path)
