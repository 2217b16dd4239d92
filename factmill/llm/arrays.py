"""Views of Arrow arrays as flat numpy buffers, for the work that happens inside a task."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 14

_WHITESPACE_PATTERN = re.compile(rb"\s")


class RaggedArray(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype=np.uint8) -> RaggedArray:
        """The content of a string or binary array, read as items of ``dtype``."""
        array = array.cast(pa.large_binary())
        _, offsets, content = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """The content of a list array, in which a null list is an empty one."""
        lengths = pc.list_value_length(array).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(array)), np.asarray(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """For each value, the row that holds it."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def to_bytes(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Consecutive ranges of rows within both limits. A longer text gets a range to itself.

    Texts may also be given as lists of token ids, each of which counts as a byte.
    """
    is_encoded = isinstance(texts, (pa.ListArray, pa.LargeListArray))
    offsets = np.asarray((texts if is_encoded else RaggedArray.of_bytes(texts)).offsets)
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, int(offsets[start]) + max_bytes, "right")) - 1
        )
        end = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def stretches(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``CHUNK_BYTES``, cut only at ASCII white space."""
    start = 0
    while gap := _WHITESPACE_PATTERN.search(text, start + CHUNK_BYTES):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def iter_text_segments(texts: pa.Array) -> Iterator[pa.Array]:
    """A chunk as it is or, if it is a single text, each of that text's stretches in its place."""
    if len(texts) != 1:
        yield texts
        return
    for stretch in stretches(texts.cast(pa.large_binary())[0].as_py()):
        yield pa.array([stretch], pa.string())


def to_code_points(texts: pa.Array) -> RaggedArray:
    wide = str(RaggedArray.of_bytes(texts).values, "utf-8").encode("utf-32-le")
    return RaggedArray.of_lengths(
        np.frombuffer(wide, "<u4"), np.asarray(pc.utf8_length(texts))
    )


def to_normalized_code_points(texts: pa.Array) -> RaggedArray:
    """Code points with letters in lower case, and 0 for all but letters, digits and marks.

    Each row also starts and ends with a 0, so that no word runs from one text into the next.
    """
    space = pa.scalar(" ", texts.type)
    nothing = pa.scalar("", texts.type)
    padded = to_code_points(pc.binary_join_element_wise(space, texts, space, nothing))
    return RaggedArray(_build_normalization_table().take(padded.values), padded.offsets)


@cache
def is_letter() -> np.ndarray:
    """For each code point, whether Unicode counts it as a letter."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


@cache
def _build_normalization_table() -> np.ndarray:
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = points.view("<U1")
    table = np.where(np.char.isalnum(characters), points, 0)
    marks = [
        point
        for point in range(0x300, 0x20000)
        if unicodedata.category(chr(point))[0] == "M"
    ]
    table[marks] = marks
    for point in np.flatnonzero(np.char.isupper(characters) & (table > 0)):
        table[point] = ord(chr(point).lower()[0])
    return table
