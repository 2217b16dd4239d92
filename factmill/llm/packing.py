"""Packs tokenized documents into fixed-capacity sequences using minimum bin slack.

Each document is split into full sequences and one remainder. The remainders are hash-partitioned
into pools of a few thousand, and each pool is packed independently: the longest remainder starts a
sequence, and a subset-sum search over the available lengths fills it as tightly as possible.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from factmill.llm.arrays import RaggedArray
from factmill.llm.frames import column, prepare_workers, sanitize_text_column
from factmill.llm.tokenizing import JsonTokenizer

_PIECE_COLUMNS = ("doc_id", "start", "doc_tokens")
_PACKED_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "padding",
)

_BATCH_TOKENS = 4 << 20


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 4096,
    max_slack: int = 16,
    pool_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    The columns are doc_id, start (token offset in the document), length, doc_tokens, sequence_id,
    offset (in the sequence, contiguous from 0), padding (of the sequence) and ids, as
    little-endian unsigned 32-bit integers. Other input columns are ignored.

    ``end_id`` is appended to every document, so null or empty text yields a single-token piece.
    Rows with a null or duplicate id are packed like any other. If the best subset leaves more than
    ``max_slack`` positions unused, the longest available piece is split to fill them; set it to
    ``capacity`` to split only documents longer than a sequence. Sequence ids are unique but not
    consecutive. Ties are broken by document id, and the result is independent of input partitioning.
    """
    if capacity < 1 or pool_size < 1 or max_slack < 0:
        raise ValueError(
            "capacity and pool_size must be positive, and max_slack not negative"
        )
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer = JsonTokenizer(tokenizer_path)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    end_token = np.array([end_id], tokenizer.id_type)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenized_docs = (
            (doc_id, np.concatenate([ids, end_token]))
            for doc_id, ids in broadcast_tokenizer.value.documents(batches)
        )
        pieces = (
            (doc_id, start, len(ids), ids[start : start + capacity])
            for doc_id, ids in tokenized_docs
            for start in range(0, len(ids), capacity)
        )
        return _to_batches(pieces, _PIECE_COLUMNS, end_token.dtype, capacity)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_rows = (
            row
            for pool_id, pieces in groupby(
                _from_batches(batches, end_token.dtype), itemgetter(0)
            )
            for sequence_index, sequence in enumerate(
                pack_sequences(
                    map(itemgetter(1), pieces), capacity, max_slack, 2 * pool_size
                )
            )
            for row in _sequence_to_rows(
                sequence, pool_id << 32 | sequence_index, capacity
            )
        )
        return _to_batches(packed_rows, _PACKED_COLUMNS, np.dtype("<u4"), capacity)

    num_pools = max(1, -(-docs.count() // pool_size))
    return (
        docs.select(
            column(id_col).cast("long").alias("doc_id"),
            sanitize_text_column(text_col).alias("text"),
        )
        .mapInArrow(tokenize_and_split, _build_schema(_PIECE_COLUMNS))
        .withColumn("pool", pmod(xxhash64(*_PIECE_COLUMNS), lit(num_pools)))
        .repartition("pool")
        .sortWithinPartitions("pool", *_PIECE_COLUMNS, "ids")
        .mapInArrow(pack_partition, _build_schema(_PACKED_COLUMNS))
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Concatenate pieces into padded sequences: sequence_id, ids and the pieces' start offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.max("padding").cast("int").alias("padding")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding_ids = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), "padding"))
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding_ids).alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def compute_padding(length: int, capacity: int) -> int:
    """Return the padding needed to reach ``capacity``, or 0 if ``length`` is a power of two."""
    return 0 if length & (length - 1) == 0 else capacity - length


def find_best_fit(
    length_counts: Iterable[tuple[int, int]], free_space: int
) -> Counter[int]:
    """Return how many pieces of each length to take to fill ``free_space`` with minimum slack.

    Bit ``r`` of the bitset is set if some subset leaves a slack of exactly ``r``. Pieces of equal
    length are added in groups of 1, 2, 4 and so on. Lengths listed earlier are preferred, and the
    search stops at the first exact fit.
    """
    slack_bitset, steps = 1 << free_space, []
    for length, count in length_counts:
        group_size = 1
        while count and group_size * length <= free_space:
            steps.append((slack_bitset, length, group_size))
            slack_bitset |= slack_bitset >> (group_size * length)
            count -= group_size
            group_size = count if count < 2 * group_size else 2 * group_size
        if slack_bitset & 1:
            break
    slack = (slack_bitset & -slack_bitset).bit_length() - 1
    selected_counts = Counter()
    for previous_bitset, length, group_size in reversed(steps):
        if slack == free_space:
            break
        if not previous_bitset >> slack & 1:
            selected_counts[length] += group_size
            slack += group_size * length
    return selected_counts


def pack_sequences(
    pieces: Iterable[Piece], capacity: int, max_slack: int, max_buffered: int
) -> Iterator[list[Piece]]:
    """Pack a stream of pieces into sequences, buffering at most ``max_buffered`` pieces."""
    pool = _PiecePool()
    for piece in pieces:
        if len(piece.ids) == capacity:
            yield [piece]
            continue
        pool.add(piece._replace(ids=piece.ids.copy()))
        if pool.size > max_buffered:
            yield pool.take_sequence(capacity, max_slack)
    while pool.size:
        yield pool.take_sequence(capacity, max_slack)


class _PiecePool:
    """Buffer of pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self) -> None:
        self.size = 0
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        if len(piece.ids) not in self._pieces:
            insort(self._lengths, len(piece.ids))
        self._pieces.setdefault(len(piece.ids), []).append(piece)
        self.size += 1

    def take_sequence(self, capacity: int, max_slack: int) -> list[Piece]:
        free_space = capacity - self._lengths[-1]
        sequence = [self._take(self._lengths[-1])]
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, free_space)]
        )
        for length in find_best_fit(
            ((n, len(self._pieces[n])) for n in candidate_lengths), free_space
        ).elements():
            sequence.append(self._take(length))
            free_space -= length
        if free_space > max_slack and self.size:
            head, tail = self._take(self._lengths[-1]).cut(free_space)
            sequence.append(head)
            self.add(tail)
        return sequence

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length], self._lengths[bisect_left(self._lengths, length)]
        self.size -= 1
        return piece


def _sequence_to_rows(
    sequence: list[Piece], sequence_id: int, capacity: int
) -> Iterator[tuple]:
    offset = 0
    padding = compute_padding(sum(len(piece.ids) for piece in sequence), capacity)
    for doc_id, start, doc_tokens, ids in sequence:
        yield doc_id, start, len(ids), doc_tokens, sequence_id, offset, padding, ids
        offset += len(ids)


def _build_schema(numeric_cols: tuple[str, ...]) -> str:
    return "".join(f"`{name}` long, " for name in numeric_cols) + "ids binary"


def _to_batches(
    rows: Iterator[tuple],
    numeric_cols: tuple[str, ...],
    id_type: np.dtype,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, max(1, _BATCH_TOKENS // max(capacity, 256)))):
        *columns, ids = zip(*batch)
        ragged_ids = RaggedArray.of_lengths(
            np.concatenate(ids, dtype=id_type), [*map(len, ids)]
        )
        arrays = [pa.array(values, pa.int64()) for values in columns]
        yield pa.record_batch(
            [*arrays, ragged_ids.to_bytes().cast(pa.binary())], [*numeric_cols, "ids"]
        )


def _from_batches(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple[int, Piece]]:
    for batch in batches:
        ids = RaggedArray.of_bytes(batch["ids"], id_type).rows()
        pieces = map(Piece, *(batch[name].to_pylist() for name in _PIECE_COLUMNS), ids)
        yield from zip(batch["pool"].to_pylist(), pieces)
