"""Batched Viterbi segmentation of words into the pieces of a SentencePiece vocabulary.

Words of equal length are stacked into a matrix and processed one character at a time. Substring
hashes are looked up in a sorted index of the pieces, and the best-scoring piece length determines
the backpointer.

A unigram model selects the highest-scoring path. A BPE model must reproduce the result of its
merges, which is the unique path on which every adjacent pair, encoded in isolation, yields the same
two pieces. BPE therefore uses the same search with all other transitions disallowed.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from factmill.llm.arrays import RaggedArray

NO_PIECE = -1

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MASK = (1 << 64) - 1
# Unknown characters score this much below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_BATCH_CHARACTERS = 1 << 17
_MERGE_CACHE_BITS = 20


class PieceLattice:
    """Viterbi segmenter. ``vocab`` maps piece strings to ids, and ``scores`` is indexed by id."""

    def __init__(
        self,
        vocab: Mapping[str, int],
        scores: np.ndarray,
        unknown_id: int,
        is_bpe: bool,
    ):
        self._unknown = unknown_id
        self._keys = _SuffixHashIndex(vocab)
        self._merges = _BpePairValidator(vocab, scores) if is_bpe else None
        # NO_PIECE (-1) indexes the appended last entry.
        self._scores = np.append(
            self._merges.step_scores if is_bpe else scores, -np.inf
        )
        min_score = min((scores[piece_id] for piece_id in vocab.values()), default=0.0)
        self._scores[unknown_id] = 0.0 if is_bpe else min_score - _UNKNOWN_PENALTY

    def segment(self, words: RaggedArray) -> np.ndarray:
        """Return the id of the piece ending at each code point of the words, or ``NO_PIECE``."""
        piece_ids = np.empty(len(words.values), np.int32)
        lengths = words.lengths
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = words.offsets[:-1][lengths == length]
            batch_size = max(1, _BATCH_CHARACTERS // length)
            for batch_start in range(0, len(starts), batch_size):
                positions = (
                    starts[batch_start : batch_start + batch_size]
                    + np.arange(length)[:, None]
                )
                piece_ids[positions] = self._viterbi(words.values[positions])
        return piece_ids

    def _viterbi(self, code_points: np.ndarray) -> np.ndarray:
        """Segment equal-length words. Input and output have shape (word length, number of words)."""
        length, num_words = code_points.shape
        word_indices = np.arange(num_words)
        candidates = self._keys.pieces_ending(code_points)
        candidates[0][candidates[0] == NO_PIECE] = self._unknown
        best_scores = np.zeros((length + 1, num_words))
        last_piece = np.full((length + 1, num_words), self._unknown, np.int32)
        backpointers = np.zeros((length + 1, num_words), np.int32)
        for end in range(1, length + 1):
            candidate_ids = candidates[:end, end - 1]
            path_scores = (
                best_scores[end - 1 :: -1][: len(candidate_ids)]
                + self._scores[candidate_ids]
            )
            if self._merges:
                length_index, word_index = np.nonzero(path_scores > -np.inf)
                previous_ids = last_piece[end - 1 - length_index, word_index]
                would_merge = ~self._merges.stay_apart(
                    previous_ids, candidate_ids[length_index, word_index]
                )
                path_scores[length_index[would_merge], word_index[would_merge]] = (
                    -np.inf
                )
            best_index = len(path_scores) - 1 - path_scores[::-1].argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_index, word_indices],
                candidate_ids[best_index, word_indices],
            )
            backpointers[end] = end - 1 - best_index

        piece_ids = np.full(code_points.shape, NO_PIECE, np.int32)
        positions = np.full(num_words, length)
        while len(word_indices):
            piece_ids[positions - 1, word_indices] = last_piece[positions, word_indices]
            positions = backpointers[positions, word_indices]
            word_indices = word_indices[positions > 0]
            positions = positions[positions > 0]
        return piece_ids


class _SuffixHashIndex:
    """Sorted hash index of pieces and their suffixes, so a lookup can stop at the first miss.

    Each hit must also extend the hit for the suffix one character shorter, ruling out collisions.
    """

    def __init__(self, vocab: Mapping[str, int]):
        suffixes = {piece[start:] for piece in vocab for start in range(len(piece))}
        hashes = {suffix: _hash(suffix) for suffix in suffixes}
        sorted_suffixes = sorted(suffixes, key=hashes.get)
        slots = {suffix: slot for slot, suffix in enumerate(sorted_suffixes)}
        self._hashes = np.array(
            [hashes[suffix] for suffix in sorted_suffixes], np.uint64
        )
        self._shorter = np.array(
            [slots.get(suffix[1:], -1) for suffix in sorted_suffixes], np.int32
        )
        self._pieces = np.array(
            [vocab.get(suffix, NO_PIECE) for suffix in sorted_suffixes], np.int32
        )
        if len(set(hashes.values())) < len(hashes):
            raise ValueError("two pieces of this vocabulary have the same hash")

    def pieces_ending(self, code_points: np.ndarray) -> np.ndarray:
        """Return piece ids, or ``NO_PIECE``, indexed by (piece length - 1, end position, word)."""
        flat_codes = code_points.ravel() + np.uint64(1)
        num_words = code_points.shape[1]
        layers = []
        ends = np.arange(len(flat_codes))
        hashes = np.zeros(len(flat_codes), np.uint64)
        slots = np.full(len(flat_codes), -1)
        while len(ends):
            hashes = (
                hashes * np.uint64(_HASH_BASE)
                + flat_codes[ends - len(layers) * num_words]
            )
            candidate_slots = np.searchsorted(self._hashes[:-1], hashes)
            is_hit = (self._hashes[candidate_slots] == hashes) & (
                self._shorter[candidate_slots] == slots
            )
            layers.append(np.full(len(flat_codes), NO_PIECE, np.int32))
            layers[-1][ends[is_hit]] = self._pieces[candidate_slots[is_hit]]
            active = np.flatnonzero(is_hit & (ends >= len(layers) * num_words))
            ends = ends[active]
            hashes = hashes[active]
            slots = candidate_slots[active]
        return np.stack(layers).reshape(len(layers), *code_points.shape)


class _BpePairValidator:
    """Checks whether BPE encodes the concatenation of two pieces as exactly those two pieces.

    Each piece has a merge history: the score of every merge that builds it, and its first and last
    symbols before that merge. Two histories are replayed together, highest score first and leftmost
    on ties, until both end or the two symbols at the boundary would merge first.
    """

    def __init__(self, vocab: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        score_by_piece = {
            piece: float(scores[piece_id]) for piece, piece_id in vocab.items()
        }
        histories = [[(-np.inf, piece_id, piece_id)] for piece_id in range(self._size)]
        self.step_scores = np.full(self._size, -np.inf)
        for piece, piece_id in vocab.items():
            if history := _compute_merge_history(piece, score_by_piece):
                histories[piece_id] = [
                    (score, vocab[first], vocab[last]) for score, first, last in history
                ]
                self.step_scores[piece_id] = 0.0
        states = np.array([state for history in histories for state in history])
        self._first_state = np.cumsum([0, *map(len, histories)])
        self._next_score = states[:, 0].copy()
        self._head, self._tail = states[:, 1:].T.astype(np.int64)
        merge_pairs = sorted(
            (vocab[piece[:split]] * self._size + vocab[piece[split:]], score)
            for piece, score in score_by_piece.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        )
        self._seams = np.array(
            [*(pair_key for pair_key, _ in merge_pairs), self._size**2]
        )
        self._seam_scores = np.array([*(score for _, score in merge_pairs), -np.inf])
        self._verdicts: np.ndarray | None = None

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that have no BPE merge across their boundary.

        Results are stored in a fixed-size cache, where a collision evicts the older entry.
        """
        if self._verdicts is None:
            self._verdicts = np.full(1 << _MERGE_CACHE_BITS, -1)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = pair_keys.view(np.uint64) * np.uint64(_HASH_BASE) >> np.uint64(
            64 - _MERGE_CACHE_BITS
        )
        entries = self._verdicts[slots.view(np.int64)]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left = self._first_state[left]
        right = self._first_state[right]
        while len(pair_indices):
            boundary_keys = self._tail[left] * self._size + self._head[right]
            slots = np.searchsorted(self._seams, boundary_keys)
            boundary_scores = np.where(
                self._seams[slots] == boundary_keys, self._seam_scores[slots], -np.inf
            )
            left_scores = self._next_score[left]
            right_scores = self._next_score[right]
            would_merge = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_valid[pair_indices[would_merge]] = False
            active = ~would_merge & (np.maximum(left_scores, right_scores) > -np.inf)
            left = left + (left_scores >= right_scores)
            right = right + (left_scores < right_scores)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
        return is_valid


def _compute_merge_history(
    piece: str, scores: Mapping[str, float]
) -> list[tuple[float, str, str]]:
    """Return (next merge score, first symbol, last symbol) for each BPE step that builds ``piece``.

    The list is empty if BPE cannot build the piece.
    """
    symbols, history = list(piece), []
    if not all(symbol in scores for symbol in symbols):
        return []
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, -np.inf)
            for left, right in zip(symbols, symbols[1:])
        ]
        if (score := max(pair_scores)) == -np.inf:
            return []
        history.append((score, symbols[0], symbols[-1]))
        merge_index = pair_scores.index(score)
        symbols[merge_index : merge_index + 2] = [
            symbols[merge_index] + symbols[merge_index + 1]
        ]
    return [*history, (-np.inf, piece, piece)]


def _hash(text: str) -> int:
    value = 0
    for character in reversed(text):
        value = (value * _HASH_BASE + ord(character) + 1) & _HASH_MASK
    return value
