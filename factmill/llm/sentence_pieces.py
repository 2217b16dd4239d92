"""Encode and decode text with a unigram or BPE SentencePiece model.

Segmentation uses the batched Viterbi search in ``piece_lattice``. The ``sentencepiece`` package is
only used to parse the model file and apply its normalization rules, if any.
"""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from factmill.llm.arrays import RaggedArray, iter_chunk_slices, to_code_points
from factmill.llm.frames import column, make_text_udf, sanitize_text_column
from factmill.llm.piece_lattice import NO_PIECE, PieceLattice
from factmill.llm.tokenizing import TOKEN_CHUNK_BYTES, WordEncoder

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

_PieceType = ModelProto.SentencePiece


def encode_pieces(
    docs: DataFrame, model_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's piece ids, without BOS or EOS tokens.

    Null or empty text yields no ids. Out-of-vocabulary characters are encoded as UTF-8 bytes if the
    model supports byte fallback; otherwise each run of them becomes a single unknown piece. Ties
    between unigram paths are broken in favor of the longer final piece.
    """
    kernel = PieceEncoder(_read_model(model_path)).id_lists
    encode_udf = make_text_udf(
        docs.sparkSession, kernel, "array<int>", TOKEN_CHUNK_BYTES
    )
    # Mark as nondeterministic so Spark doesn't re-encode for each Python UDF that reads the ids.
    return docs.withColumn(
        "ids", encode_udf.asNondeterministic()(sanitize_text_column(text_col))
    )


def decode_pieces(
    docs: DataFrame, model_path: str, *, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each array of ids.

    Null or empty arrays and control pieces decode to an empty string. Null or out-of-vocabulary ids
    are treated as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decode_udf = make_text_udf(
        docs.sparkSession, PieceDecoder(_read_model(model_path)).texts, "string"
    )
    return docs.withColumn("decoded", decode_udf(column(ids_col)))


def round_trip_pieces(
    docs: DataFrame, model_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode_pieces`` and ``decode_pieces`` to use one Python worker per task, not two."""
    model = _read_model(model_path)
    kernel = partial(_round_trip, PieceEncoder(model), PieceDecoder(model))
    round_trip_udf = make_text_udf(
        docs.sparkSession, kernel, "ids array<int>, decoded string", TOKEN_CHUNK_BYTES
    )
    result = round_trip_udf(sanitize_text_column(text_col))
    return docs.withColumns({name: result[name] for name in ("ids", "decoded")})


class PieceEncoder(WordEncoder):
    def __init__(self, model: ModelProto):
        super().__init__(len(model.pieces))
        vocab = {
            piece.piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == _PieceType.NORMAL
        }
        scores = np.array([piece.score for piece in model.pieces])
        is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._unknown = _ids_of(model, _PieceType.UNKNOWN)[0]
        self._byte_ids = np.array(_ids_of(model, _PieceType.BYTE), np.int32)
        self._lattice = PieceLattice(vocab, scores, self._unknown, is_bpe)

        rules = model.normalizer_spec
        self._prefix = " " * rules.add_dummy_prefix
        has_rules = rules.precompiled_charsmap or rules.remove_extra_whitespaces
        self._model_with_rules = model.SerializeToString() if has_rules else None

        # A character boundary is a safe split point if no piece contains the byte pair spanning it.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece_text in vocab for pair in zip(piece_text, piece_text[1:])
        }:
            self._may_cut[left.encode()[-1], right.encode()[0]] = False

    def id_lists(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(self._normalized(texts))
        if not len(self._byte_ids):
            rows = ids.row_numbers()
            is_unknown = ids.values == self._unknown
            keep_mask = np.ones(len(rows), bool)
            keep_mask[1:] = ~(
                is_unknown[1:] & is_unknown[:-1] & (rows[1:] == rows[:-1])
            )
            lengths = np.bincount(rows[keep_mask], minlength=len(texts))
            ids = RaggedArray.of_lengths(ids.values[keep_mask], lengths)
        return RaggedArray(ids.values.astype(np.int32), ids.offsets).to_lists()

    def word_starts(self, content: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(content), bool)
        starts[1:] = self._may_cut.ravel()[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        return starts

    def encode_words(self, words: pa.Array) -> RaggedArray:
        code_points = to_code_points(words)
        piece_ids_by_end = self._lattice.segment(code_points)
        # Align piece ids to UTF-8 bytes so unknown characters can fall back to one id per byte.
        content, offsets = RaggedArray.of_bytes(words)
        is_lead_byte = content & 0xC0 != 0x80
        piece_ids_by_byte = piece_ids_by_end[np.cumsum(is_lead_byte) - 1]
        ids = np.where(is_lead_byte, piece_ids_by_byte, NO_PIECE)
        if len(self._byte_ids):
            ids = np.where(
                piece_ids_by_byte == self._unknown, self._byte_ids[content], ids
            )
        positions = np.flatnonzero(ids != NO_PIECE)
        return RaggedArray(ids[positions], np.searchsorted(positions, offsets))

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._model_with_rules:
            normalized = [
                self._normalizer.normalize(text).encode() for text in texts.to_pylist()
            ]
        else:
            prefix = self._prefix.encode()
            normalized = [
                text and prefix + text for text in texts.cast(pa.binary()).to_pylist()
            ]
        return pa.array(
            [text.replace(SPACE_MARK.encode(), b" ") for text in normalized],
            pa.binary(),
        )

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model_with_rules)


class PieceDecoder:
    def __init__(self, model: ModelProto):
        self._size = len(model.pieces)
        self._unknown = _ids_of(model, _PieceType.UNKNOWN)[0]
        rules = model.normalizer_spec
        space_piece = SPACE_MARK if rules.remove_extra_whitespaces else None
        self._speaks = np.array(
            [
                piece.type != _PieceType.CONTROL and piece.piece != space_piece
                for piece in model.pieces
            ]
        )
        dummy_prefix = SPACE_MARK * (
            rules.add_dummy_prefix or rules.remove_extra_whitespaces
        )
        # Decoded bytes for every piece: all mid-text forms, followed by all start-of-text forms.
        self._spellings = pa.array(
            [
                _piece_to_bytes(model, piece, prefix)
                for prefix in ("", dummy_prefix)
                for piece in model.pieces
            ],
            pa.large_binary(),
        )

    def texts(self, id_lists: pa.Array) -> pa.Array:
        ids = RaggedArray.of_lists(id_lists)
        in_vocab = (ids.values >= 0) & (ids.values < self._size)
        piece_ids = np.where(in_vocab, ids.values, self._unknown).astype(np.int32)
        content_positions = np.append(
            np.flatnonzero(self._speaks[piece_ids]), len(piece_ids)
        )
        content_starts = content_positions[
            np.searchsorted(content_positions, ids.offsets[:-1])
        ]
        for start, end in zip(
            ids.offsets, np.minimum(content_starts + 1, ids.offsets[1:])
        ):
            piece_ids[start:end] += self._size
        content, offsets = RaggedArray.of_bytes(self._spellings.take(piece_ids))
        texts = RaggedArray(content, offsets[ids.offsets]).rows()
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())


def _round_trip(
    encoder: PieceEncoder, decoder: PieceDecoder, texts: pa.Array
) -> pa.Array:
    ids = encoder.id_lists(texts)
    decoded = pa.concat_arrays(
        [decoder.texts(ids[chunk]) for chunk in iter_chunk_slices(ids)]
    )
    return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])


def _read_model(path: str) -> ModelProto:
    with open(path, "rb") as file:
        model = ModelProto.FromString(file.read())
    if (
        model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or model.trainer_spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
        or _ids_of(model, _PieceType.USER_DEFINED) + _ids_of(model, _PieceType.UNUSED)
    ):
        raise ValueError(
            f"{path}: only unigram and BPE models are supported, with spaces marked before words"
            " and without user-defined or unused pieces"
        )
    return model


def _ids_of(model: ModelProto, piece_type: int) -> list[int]:
    """Return the ids of ``piece_type`` pieces sorted by text, which orders byte pieces by value."""
    matches = (
        (piece.piece, i)
        for i, piece in enumerate(model.pieces)
        if piece.type == piece_type
    )
    return [piece_id for _, piece_id in sorted(matches)]


def _piece_to_bytes(
    model: ModelProto, piece: _PieceType, prefix_to_strip: str
) -> bytes:
    if piece.type == _PieceType.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    if piece.type == _PieceType.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    if piece.type == _PieceType.CONTROL:
        return b""
    return piece.piece.removeprefix(prefix_to_strip).replace(SPACE_MARK, " ").encode()
