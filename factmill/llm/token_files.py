"""Binary token files: concatenated token ids with Elias-Fano encoded document boundaries.

A directory contains shard files and a Parquet ``manifest`` that lists them in order. Shard layout:

1. little-endian token ids, 2 bytes each (4 for a large vocabulary), starting at byte 0 so that a
   data loader can memory-map them;
2. each document's start offset, followed by the total token count, Elias-Fano encoded;
3. document ids relative to the first id, Elias-Fano encoded;
4. a fixed-size footer with the size of each section.

Each task attempt writes to unique file names and only files listed in the manifest are read, so
losing an executor mid-write cannot corrupt or duplicate a shard.
"""

from __future__ import annotations

import re
import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from factmill.errors import FactmillError
from factmill.llm import elias_fano
from factmill.llm.arrays import RaggedArray
from factmill.llm.frames import column, prepare_workers, sanitize_text_column
from factmill.llm.tokenizing import JsonTokenizer
from factmill.sources.files import Folder
from factmill.sources.scratch import stage

MANIFEST = "manifest"

# Byte sizes of the three sections, first document id, bytes per token id, magic bytes.
_FOOTER = struct.Struct("<QIIqB7s")
_MAGIC_BYTES = b"FMTOK01"

_SHARD_DOCUMENTS = 1 << 19
_READ_DOCUMENTS = 1 << 13
_READ_TOKENS = 1 << 21
_MAX_READ_TASKS = 100_000

_WRITTEN_SHARD_SCHEMA = "file string, part long, number long, n_documents long, n_tokens long, index_bytes long"


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    *,
    end_id: int,
    shard_tokens: int = 1 << 27,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, write them to a new ``folder`` in ascending id order, and return the manifest.

    The folder must be accessible to all executors through ``pyarrow.fs``. A shard is closed once it
    reaches ``shard_tokens``; documents are never split across shards. ``end_id`` is appended to
    every document, so null or empty text is stored as just that token. Null ids sort first, and
    rows with duplicate ids are all kept, ordered by text. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    if Folder(spark, folder).holds(MANIFEST):
        raise FactmillError(f"{folder} already holds token files")
    prepare_workers(spark)
    tokenizer = JsonTokenizer(tokenizer_path)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    eos = np.array([end_id], tokenizer.id_type)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = broadcast_tokenizer.value.documents(batches)
        partition_id = TaskContext.get().partitionId()
        for shard_index, first_doc in enumerate(documents):
            file_name = (
                f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.tokens"
            )
            stats = _write_shard(
                folder, file_name, chain([first_doc], documents), eos, shard_tokens
            )
            entry = {
                "file": file_name,
                "part": partition_id,
                "number": shard_index,
                **stats,
            }
            yield pa.RecordBatch.from_pylist([entry])

    shards_df = stage(
        docs.select(
            column(id_col).cast("long").alias("doc_id"),
            sanitize_text_column(text_col).alias("text"),
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _WRITTEN_SHARD_SCHEMA)
    )
    _with_start_offsets(shards_df).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: doc_id, start, n_tokens and ids.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    prepare_workers(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{folder}/{entry['file']}") as shard:
                yield from shard.batches(entry["start"])

    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}").select("file", "start")
    num_partitions = min(max(manifest_df.count(), 1), _MAX_READ_TASKS)
    return manifest_df.repartition(num_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for one shard. Only the encoded indexes are held in memory."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._file = filesystem.open_input_file(path)
        body_size = self._file.size() - _FOOTER.size
        footer = (
            self._file.read_at(_FOOTER.size, body_size)
            if body_size >= 0
            else bytes(_FOOTER.size)
        )
        tokens_size, offsets_size, doc_ids_size, self._first_id, width, magic = (
            _FOOTER.unpack(footer)
        )
        if (
            magic != _MAGIC_BYTES
            or tokens_size + offsets_size + doc_ids_size != body_size
        ):
            self._file.close()
            raise FactmillError(f"{uri} is not a whole token shard")
        self._id_type = np.dtype(f"<u{width}")
        self._starts = elias_fano.EliasFano(
            self._file.read_at(offsets_size, tokens_size)
        )
        self._doc_ids = elias_fano.EliasFano(
            self._file.read_at(doc_ids_size, tokens_size + offsets_size)
        )
        self._unnamed = len(self) - len(self._doc_ids)

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return len(self._starts) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        return self._tokens(self._starts[index], self._starts[index + 1])

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with ``doc_id``, or None if not found."""
        index = bisect_left(self._doc_ids, doc_id - self._first_id)
        if (
            index < len(self._doc_ids)
            and self._doc_ids[index] == doc_id - self._first_id
        ):
            return self[self._unnamed + index]
        return None

    def batches(self, token_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in record batches of a few megabytes."""
        batch_start = 0
        while batch_start < len(self):
            indices = np.arange(
                batch_start, min(batch_start + _READ_DOCUMENTS, len(self)) + 1
            )
            starts = self._starts.take(indices).astype(np.int64)
            batch_size = max(
                1, int(np.searchsorted(starts, starts[0] + _READ_TOKENS, "right")) - 1
            )
            starts = starts[: batch_size + 1]
            tokens = self._tokens(int(starts[0]), int(starts[-1])).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": self._ids_of(indices[:batch_size]),
                    "start": starts[:-1] + token_offset,
                    "n_tokens": np.diff(starts),
                    "ids": RaggedArray(tokens, starts - starts[0])
                    .to_bytes()
                    .cast(pa.binary()),
                }
            )
            batch_start += batch_size

    def _tokens(self, start: int, end: int) -> np.ndarray:
        width = self._id_type.itemsize
        content = self._file.read_at((end - start) * width, start * width)
        return np.frombuffer(content, self._id_type)

    def _ids_of(self, indices: np.ndarray) -> pa.Array:
        has_id = indices >= self._unnamed
        id_offsets = np.zeros(len(indices), np.uint64)
        id_offsets[has_id] = self._doc_ids.take(indices[has_id] - self._unnamed)
        return pa.array(id_offsets.view(np.int64) + self._first_id, mask=~has_id)


def _write_shard(
    folder: str,
    file_name: str,
    documents: Iterator[tuple[int | None, np.ndarray]],
    eos: np.ndarray,
    shard_tokens: int,
) -> dict[str, int]:
    """Write documents until the shard is full, leaving the rest of the iterator unconsumed."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    starts, doc_ids = [0], []
    with filesystem.open_output_stream(
        f"{path}/{file_name}", buffer_size=1 << 20
    ) as file:
        for doc_id, token_ids in documents:
            file.write(np.concatenate([token_ids, eos]))
            starts.append(starts[-1] + len(token_ids) + 1)
            if doc_id is not None:
                doc_ids.append(doc_id)
            if starts[-1] >= shard_tokens or len(starts) > _SHARD_DOCUMENTS:
                break
        first_id = doc_ids[0] if doc_ids else 0
        indexes = [
            elias_fano.encode(starts),
            elias_fano.encode([i - first_id for i in doc_ids]),
        ]
        sizes = [starts[-1] * eos.itemsize, *map(len, indexes)]
        file.write(
            b"".join(
                [*indexes, _FOOTER.pack(*sizes, first_id, eos.itemsize, _MAGIC_BYTES)]
            )
        )
    return {
        "n_documents": len(starts) - 1,
        "n_tokens": starts[-1],
        "index_bytes": sum(sizes[1:]),
    }


def _with_start_offsets(shards_df: DataFrame) -> DataFrame:
    """Add each shard's global token offset. The only unpartitioned window has one row per write task."""
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    partitions_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partitions_df = partitions_df.select(
        "part", F.sum("total").over(preceding_rows.orderBy("part")).alias("earlier")
    )
    offset_in_partition = F.sum("n_tokens").over(
        preceding_rows.partitionBy("part").orderBy("number")
    )
    start = zeroifnull("earlier") + zeroifnull(offset_in_partition)
    return shards_df.join(partitions_df, "part").select(
        "file", start.alias("start"), "n_documents", "n_tokens", "index_bytes"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
