"""Elias-Fano encoding of a non-decreasing sequence, with random access.

Encoding ``n`` values up to ``u`` takes about ``2 + log2(u / n)`` bits per value. The low bits are
packed contiguously. The high part of value ``i`` sets bit ``high + i`` of a bit vector and is
recovered by selecting the ``i``-th set bit. A rank index with one 32-bit count per 512-bit block
speeds up select queries.
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count, low bits per value, block count of the high bit vector.
_HEADER = struct.Struct("<IBI")
_BLOCK_BYTES = 64

_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BITS.sum(axis=1, dtype=np.int16)
# Entry [b, k] is the position of the k-th set bit in byte b, for k < popcount(b).
_SELECT_IN_BYTE = np.argsort(1 - _BITS, axis=1, kind="stable")


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, "<u8")
    if (values[1:] < values[:-1]).any():
        raise ValueError("Elias-Fano coding needs values that never decrease")
    if not len(values):
        return _HEADER.pack(0, 0, 0)
    low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    high_positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
        len(values)
    )
    high = np.zeros(
        (high_positions[-1] // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES), bool
    )
    high.ravel()[high_positions] = True
    block_popcounts = high.sum(axis=1)
    return b"".join(
        [
            _HEADER.pack(len(values), low_bits, len(high)),
            (np.cumsum(block_popcounts) - block_popcounts).astype("<u4").tobytes(),
            np.packbits(high, bitorder="little").tobytes(),
            np.packbits(bits[:, :low_bits], bitorder="little").tobytes(),
        ]
    )


class EliasFano:
    """Random-access reader that decodes only the requested values of an encoded sequence."""

    def __init__(self, encoded: bytes):
        self._count, self._low_bits, num_blocks = _HEADER.unpack_from(encoded)
        self._ones_before = np.frombuffer(encoded, "<u4", num_blocks, _HEADER.size)
        payload = np.frombuffer(encoded, np.uint8)[
            _HEADER.size + self._ones_before.nbytes :
        ]
        self._high = payload[: num_blocks * _BLOCK_BYTES].reshape(
            num_blocks, _BLOCK_BYTES
        )
        self._low = payload[num_blocks * _BLOCK_BYTES :]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.take(np.array([index]))[0])

    def take(self, indices: np.ndarray) -> np.ndarray:
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"there are {self._count} values")
        high = (self._select(indices) - indices).astype(np.uint64)
        bit_offsets = indices[:, None] * self._low_bits + np.arange(self._low_bits)
        bits = (self._low[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(np.uint64)
        low = (bits << np.arange(self._low_bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return high << np.uint64(self._low_bits) | low

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the set-bit position for each rank, searching by block, then byte, then bit."""
        block_idx = (
            np.searchsorted(self._ones_before, ranks.astype(np.uint32), "right") - 1
        )
        ranks = ranks - self._ones_before[block_idx]
        blocks = self._high[block_idx]
        cumulative_popcounts = np.cumsum(_BYTE_POPCOUNT[blocks], axis=1, dtype=np.int16)
        byte_idx = (cumulative_popcounts <= ranks[:, None]).sum(axis=1)
        row_idx = np.arange(len(ranks))
        byte_values = blocks[row_idx, byte_idx]
        ranks = (
            ranks
            - cumulative_popcounts[row_idx, byte_idx]
            + _BYTE_POPCOUNT[byte_values]
        )
        return (block_idx * _BLOCK_BYTES + byte_idx) * 8 + _SELECT_IN_BYTE[
            byte_values, ranks
        ]
