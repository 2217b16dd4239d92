"""Tests for sequence packing: subset-sum against brute force, and document reconstruction."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factmill.llm.packing import (
    Piece,
    assemble_sequences,
    find_best_fit,
    pack_sequences,
    pack_documents,
    compute_padding,
)
from factmill.llm.tokenizing import vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples

CAPACITY = 96
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 30_000),
    *(generate_text(seed, seed % 40) for seed in range(150)),
]


def pack(docs, **options):
    path = vocabulary_path("word_bpe_49k.json")
    return pack_documents(
        docs, path, end_id=2, capacity=CAPACITY, max_slack=2, **options
    )


def get_packed_lengths(lengths, capacity, max_slack, max_stock=1000) -> list[list[int]]:
    pieces = [Piece(n, 0, length, np.zeros(length)) for n, length in enumerate(lengths)]
    packed = pack_sequences(pieces, capacity, max_slack, max_stock)
    return [[len(piece.ids) for piece in sequence] for sequence in packed]


@pytest.fixture(scope="module")
def pieces(spark):
    return pack(
        add_conflicting_columns(documents(spark, TEXTS), "ids", "pool", "start"),
        pool_size=50,
    ).cache()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 7), max_size=4),
    st.integers(0, 90),
)
def test_best_fit_matches_brute_force(length_counts, capacity):
    selected = find_best_fit(length_counts.items(), capacity)
    choices = product(
        *(
            [length * n for n in range(count + 1)]
            for length, count in length_counts.items()
        )
    )
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(
        sum(choice) for choice in choices if sum(choice) <= capacity
    )


def test_finds_exact_packing_missed_by_greedy_best_fit():
    assert get_packed_lengths([5, 4, 3, 3, 3, 2], 10, max_slack=10) == [
        [5, 2, 3],
        [4, 3, 3],
    ]


def test_splits_pieces_only_when_max_slack_is_exceeded():
    assert get_packed_lengths([6] * 5, 10, max_slack=10) == [[6]] * 5
    assert [
        sum(sequence) for sequence in get_packed_lengths([6] * 5, 10, max_slack=1)
    ] == [10, 10, 10]


def test_packs_incrementally_when_pool_exceeds_buffer_limit():
    assert [
        sum(sequence)
        for sequence in get_packed_lengths([3, 7] * 50, 10, 0, max_stock=4)
    ] == [10] * 50


def test_powers_of_two_are_not_padded():
    assert [compute_padding(n, 4096) for n in (1, 3, 2048, 4095, 4096)] == [
        0,
        4093,
        0,
        1,
        0,
    ]


def test_every_token_belongs_to_exactly_one_piece(pieces):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in TEXTS
    ]
    restored = [[] for _ in TEXTS]
    for doc_id, start, length, total, *_, ids in collect_sorted_tuples(pieces):
        assert (start, total) == (len(restored[doc_id]), len(expected[doc_id]))
        assert len(ids) == 4 * length
        restored[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert restored == expected


def test_sequences_are_contiguous_near_capacity_and_padded_on_assembly(pieces):
    sequence_bytes = defaultdict(bytes)
    for sequence_id, offset, ids in collect_sorted_tuples(
        pieces, "sequence_id", "offset", "ids"
    ):
        assert 4 * offset == len(sequence_bytes[sequence_id])
        sequence_bytes[sequence_id] += ids
    lengths = sorted(len(ids) // 4 for ids in sequence_bytes.values())
    assert lengths[-1] == CAPACITY and lengths[4] >= CAPACITY - 2
    pad = (7).to_bytes(4, "little")
    assert dict(
        collect_sorted_tuples(
            assemble_sequences(pieces, pad_id=7), "sequence_id", "ids"
        )
    ) == {
        seq_id: ids + pad * compute_padding(len(ids) // 4, CAPACITY)
        for seq_id, ids in sequence_bytes.items()
    }


def test_output_is_independent_of_partitioning(spark, pieces):
    assert collect_sorted_tuples(
        pack(documents(spark, TEXTS).repartition(3), pool_size=50)
    ) == collect_sorted_tuples(pieces)


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    packed = pack(table(spark, SCHEMA, [(None, "a"), (1, "a b"), (1, "a b")]))
    assert collect_sorted_tuples(packed, "doc_id", "length") == [
        (None, 2),
        (1, 3),
        (1, 3),
    ]
    assert collect_sorted_tuples(pack(table(spark, SCHEMA))) == []
