"""Encode texts as token ids, caching results so each distinct word is tokenized only once."""

from __future__ import annotations

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from factmill.errors import FactmillError
from factmill.llm.arrays import RaggedArray, iter_chunk_slices

# Larger chunks deduplicate better, but encoding needs about 20x the chunk size in memory.
TOKEN_CHUNK_BYTES = 4_500_000

_MEMO_BYTES = 48 << 20
_WORDS_PER_CALL = 2048

# Pre-tokenizer patterns that never merge a word with a trailing space or a letter with punctuation.
_WORD_PATTERNS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
# Normalizers that process each side of a word boundary independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# Lead bytes of multi-byte UTF-8 characters, excluding C2 and E1 to E3, which can start whitespace.
_NON_SPACE_LEAD_BYTES = bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_ENDS_WORD, _IS_STOP, _OPENS_WORD = (
    bytes(byte in byte_class for byte in range(256))
    for byte_class in (
        _ALPHANUMERIC,
        b" \n.,;:!?#$%&*)",
        _ALPHANUMERIC + _NON_SPACE_LEAD_BYTES,
    )
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FactmillError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


class WordEncoder(ABC):
    """Base encoder that splits texts at boundaries no token can span and caches ids per word.

    The cache is bounded: once full, it is reset to the words of the current chunk.
    """

    def __init__(self, vocabulary_size: int):
        self.id_type = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
        self._words = self._ids = pa.array([], pa.large_binary())

    @abstractmethod
    def word_starts(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of the UTF-8 bytes before which a text can safely be split."""

    @abstractmethod
    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word, encoded as a standalone text."""

    def encode(self, texts: pa.Array) -> RaggedArray:
        content, text_offsets = RaggedArray.of_bytes(texts)
        is_start = np.append(self.word_starts(content), True)
        is_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_start)
        words = RaggedArray(content, word_offsets).to_bytes().dictionary_encode()
        ids = RaggedArray.of_bytes(
            self._recall(words.dictionary).take(words.indices), self.id_type
        )
        # Otherwise Arrow's memory pool retains every chunk's hash tables and old cache buffers.
        pa.default_memory_pool().release_unused()
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def documents(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield (doc_id, token ids) for each row in batches of (doc_id, text)."""
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], TOKEN_CHUNK_BYTES):
                encoded = self.encode(batch["text"][chunk_slice])
                yield from zip(batch["doc_id"][chunk_slice].to_pylist(), encoded.rows())

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        match_indices = np.asarray(
            pc.index_in(self._words, distinct_words).fill_null(-1)
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = distinct_words.take(cache_misses)
            ids, offsets = self.encode_words(new_words.cast(pa.large_string()))
            encoded = RaggedArray(ids.astype(self.id_type), offsets).to_bytes()
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, encoded])
        token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._words, self._ids = distinct_words, token_ids
        return token_ids


class JsonTokenizer(WordEncoder):
    """Encoder that loads a ``tokenizers`` JSON file and produces exactly that library's ids.

    No special tokens, truncation or padding are applied. The file's content is serialized with
    the object, so executors need no access to the path. Texts are split into words only if the
    tokenizer is known to split at the same boundaries; otherwise they are encoded whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        tokenizer = Tokenizer.from_str(self._definition)
        super().__init__(max(tokenizer.get_vocab().values(), default=0) + 1)
        self._splits_words = _splits_words(json.loads(self._definition))

    def word_starts(self, content: np.ndarray) -> np.ndarray:
        return (
            _find_word_starts(content)
            if self._splits_words
            else np.zeros(len(content), bool)
        )

    def encode_words(self, words: pa.Array) -> RaggedArray:
        chunks = []
        for chunk_slice in iter_chunk_slices(words, max_rows=_WORDS_PER_CALL):
            texts = words[chunk_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return RaggedArray.of_lists(pa.chunked_array(chunks))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of split points: spaces that precede a word and delimiters that follow one."""
    raw = content.tobytes()
    ends_word, is_delimiter, starts_word = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_ENDS_WORD, _IS_STOP, _OPENS_WORD)
    )
    is_boundary = np.zeros(len(content), bool)
    is_boundary[:-1] = (content[:-1] == ord(" ")) & starts_word[1:]
    is_boundary[1:] |= ends_word[:-1] & is_delimiter[1:]
    return is_boundary


def _splits_words(config: dict) -> bool:
    """Return whether the tokenizer also splits at every boundary ``_find_word_starts`` finds."""
    pre_tokenizers = _get_component_steps(config["pre_tokenizer"], "pretokenizers")
    patterns = [
        _get_split_pattern(step)
        for step in pre_tokenizers
        if not _is_byte_mapping_only(step)
    ]
    return (
        len(patterns) == 1
        and patterns[0] in _WORD_PATTERNS
        and not _is_byte_mapping_only(pre_tokenizers[0])
        and all(
            s in _LOCAL_NORMALIZERS
            for s in _get_component_steps(config["normalizer"], "normalizers")
        )
        and all(map(_is_never_split, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _is_byte_mapping_only(step: dict) -> bool:
    return _get_split_pattern(step) is not None and not step.get("use_regex", True)


def _get_split_pattern(step: dict) -> str | None:
    """Return the regex a pre-tokenizer step uses to match words, or None if it does more."""
    if step["type"] == "ByteLevel" and not step["add_prefix_space"]:
        return _WORD_PATTERNS[0]
    keeps_matches = (step.get("behavior"), step.get("invert")) in (
        ("Isolated", False),
        ("Removed", True),
    )
    return (
        step["pattern"].get("Regex")
        if step["type"] == "Split" and keeps_matches
        else None
    )


def _is_never_split(token: dict) -> bool:
    prefixed = np.frombuffer(f" {token['content']}".encode(), np.uint8)
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not (
        is_context_sensitive
        or _IS_STOP[prefixed[1]]
        or _find_word_starts(prefixed).any()
    )
