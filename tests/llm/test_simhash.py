"""Tests for SimHash fingerprints, Golay keys and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from xxhash import xxh64_intdigest

from factmill.llm import components, golay
from factmill.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_golay_keys_match_codewords_of_one_bit_neighbours(spark):
    words = random.Random(0).sample(range(1 << 23), 200)
    rows = [
        (word ^ mask,)
        for word in words
        for mask in [0, *(1 << bit for bit in range(23))]
    ]
    keys_df = table(spark, "word long", rows).select(
        "word", golay.nearby_codewords(col("word"))
    )
    keys = dict(collect_sorted_tuples(keys_df))
    assert {len(indices) for indices in keys.values()} == {1, 6}
    for word in words:
        data_bits = keys[word][0] << 11
        assert ((data_bits | golay.syndrome(data_bits)) ^ word).bit_count() <= 3
        assert {keys[word ^ 1 << bit][0] for bit in range(23)} == set(keys[word])


@pytest.mark.parametrize("max_distance", [1, 2])
def test_hamming_edges_connect_close_fingerprints_including_dense_clusters(
    strained_spark, max_distance
):
    rng, fingerprints = random.Random(1), set()
    for bits in [*combinations(range(64), 2), *combinations(range(64), 1)]:
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in bits),
            base ^ 0b111 << rng.randrange(62),
        }
    for bit_positions, n_flips in ((range(0, 64, 4), 4), (range(42, 64), 6)):
        centre = rng.getrandbits(64)
        for _ in range(900):
            fingerprints.add(
                centre
                ^ sum({1 << bit for bit in rng.choices(bit_positions, k=n_flips)})
            )
    values = np.array(sorted(fingerprints), np.uint64)
    nodes = values.view(np.int64).tolist()
    close_pairs = [
        (nodes[a], nodes[b])
        for a, value in enumerate(values)
        for b in np.flatnonzero(np.bitwise_count(values[:a] ^ value) <= max_distance)
    ]
    edges = collect_sorted_tuples(
        find_hamming_edges(
            table(strained_spark, "fingerprint long", zip(nodes)), max_distance
        )
    )
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, close_pairs)


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    step_spy = Mock(wraps=components._lowest_neighbours)
    monkeypatch.setattr(components, "_lowest_neighbours", step_spy)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 300)]
    graph = table(spark, "a long, b long", [*edges, (5, 4), (999, 999), (None, 1)])
    grouped = components.connected_components(graph).groupBy("component")
    assert collect_sorted_tuples(
        grouped.agg(F.min("node"), F.max("node"), count("*")).drop("component")
    ) == [
        (-299, -1, 299),
        (0, 300, 301),
    ]
    assert step_spy.call_count <= 12


def test_near_duplicate_groups_match_brute_force(spark):
    base = generate_text(5, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(6, 20_000),
        *[base] * 30,
        base.upper(),
        "one two three four",
    ]
    texts += [f"{base} {generate_text(n, n)}" for n in range(1, 40)]
    fingerprints = [reference_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    close_pairs = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    group_ids = reference_connected_components(range(len(texts)), close_pairs)
    assert len(set(group_ids.values())) < len(set(fingerprints))
    docs = add_conflicting_columns(documents(spark, texts), "fingerprint", "component")
    groups = find_near_duplicate_groups(docs)
    assert collect_sorted_tuples(groups) == [
        (n, to_signed_int64(value), group_ids[n])
        for n, value in enumerate(fingerprints)
    ]


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d, e = (generate_text(seed, 80) for seed in range(5))
    rows = [
        (3, a),
        (1, a),
        (None, a),
        (4, b),
        (4, b),
        (4, c),
        (5, c),
        (None, d),
        (None, d),
        (6, e),
    ]
    docs = add_conflicting_columns(
        table(spark, SCHEMA, [*rows, (7, None), (8, " ")]), "fingerprint", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text"
    ) == collect_sorted_tuples([(1, a), (4, b), (4, c), (None, d), (6, e), (7, None)])


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    assert collect_sorted_tuples(drop_near_duplicates(table(spark, SCHEMA))) == []
    with pytest.raises(ValueError, match="bits apart"):
        find_hamming_edges(table(spark, "fingerprint long"), 3)
