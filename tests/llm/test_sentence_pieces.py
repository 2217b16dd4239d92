"""Tests for batched Viterbi encoding: parity with sentencepiece, and lossless round trips."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from factmill.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from factmill.llm.tokenizing import vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    generate_text,
    add_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples

FRAGMENTS = [
    *"aeinst.-= \né▁日\U0001d49c\U0001d49e",
    "  ",
    "the",
    "ing",
    "tion",
    "aaaa",
    "====",
]


def load_bundled_model() -> ModelProto:
    return ModelProto.FromString(
        Path(vocabulary_path("piece_bpe_32k.model")).read_bytes()
    )


def as_unigram(model: ModelProto) -> None:
    """Convert to unigram in place, with random scores spaced so rounding cannot affect results."""
    model.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(0)
    for piece in model.pieces:
        piece.score = -rng.randrange(1 << 12, 1 << 14) / 1024


def without_bytes(model: ModelProto) -> None:
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.remove_extra_whitespaces = True
    del model.pieces[3:259]


@pytest.fixture(scope="module", params=[None, as_unigram, without_bytes])
def coders(request) -> tuple[PieceEncoder, PieceDecoder, SentencePieceProcessor]:
    model = load_bundled_model()
    if request.param:
        request.param(model)
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    return PieceEncoder(model), PieceDecoder(model), reference


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=8
    )
)
def test_encoding_and_decoding_match_sentencepiece(coders, texts):
    encoder, decoder, reference = coders
    ids = encoder.id_lists(pa.array(texts, pa.string()))
    expected = [reference.encode(text) for text in texts]
    assert ids.to_pylist() == expected
    assert decoder.texts(ids).to_pylist() == [reference.decode(row) for row in expected]


def test_edge_case_rows_round_trip(spark):
    path = vocabulary_path("piece_bpe_32k.model")
    reference = SentencePieceProcessor(model_file=path)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(0, 100_000), " " * 100]
    docs = add_conflicting_columns(
        table(spark, SCHEMA, [(None, text) for text in texts]), "ids", "decoded"
    )
    decoded_df = decode_pieces(encode_pieces(docs, path), path)
    expected = [(text, reference.encode(text or ""), text or "") for text in texts]
    assert collect_sorted_tuples(
        decoded_df, "text", "ids", "decoded"
    ) == collect_sorted_tuples(expected)
    assert collect_sorted_tuples(encode_pieces(table(spark, SCHEMA), path)) == []


def test_decodes_null_special_and_invalid_ids(spark):
    id_lists = [None, [], [1, 264, 2], [264, None, 99_999, -1], [3 + 0xC3]]
    df = table(spark, "n int, ids array<int>", enumerate(id_lists))
    decoded = collect_sorted_tuples(
        decode_pieces(df, vocabulary_path("piece_bpe_32k.model")), "n", "decoded"
    )
    assert [text for _, text in decoded] == ["", "", "a", "a" + " ⁇ " * 3, "�"]


def test_rejects_unsupported_model_type(spark, tmp_path):
    model = load_bundled_model()
    model.trainer_spec.model_type = TrainerSpec.WORD
    (tmp_path / "word.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="unigram and BPE"):
        encode_pieces(table(spark, SCHEMA), str(tmp_path / "word.model"))
