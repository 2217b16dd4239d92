"""Tests that word-by-word encoding exactly matches the reference tokenizer on full texts."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from factmill import FactmillError
from factmill.llm import tokenizing
from factmill.llm.arrays import iter_chunk_slices
from factmill.llm.tokenizing import JsonTokenizer, vocabulary_path
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text

FRAGMENTS = [*"aZ9s'.,!)(<| \n\té́  日🙂", "  ", "'ll", "<|endoftext|>", "the"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=6
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request) -> tuple[JsonTokenizer, Tokenizer]:
    path = vocabulary_path(request.param)
    return JsonTokenizer(path), Tokenizer.from_file(path)


def assert_same_ids(
    tokenizer: JsonTokenizer, reference: Tokenizer, texts: list[str]
) -> None:
    encoded = [
        row.tolist() for row in tokenizer.encode(pa.array(texts, pa.string())).rows()
    ]
    assert encoded == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_matches_reference_on_edge_case_characters(both, texts):
    assert_same_ids(*both, texts)


def test_matches_reference_when_cache_is_full(both, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 1000)
    for seed in range(3):
        assert_same_ids(*both, [generate_text(seed, 300), *EDGE_CASE_TEXTS[1:]])


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(vocabulary_path("byte_bpe_50k.json")).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    assert_same_ids(
        JsonTokenizer(str(path)), Tokenizer.from_file(str(path)), EDGE_CASE_TEXTS[1:]
    )


def test_chunks_respect_byte_and_row_limits_and_isolate_oversized_text():
    texts = pa.array(["skipped", "aa", "bb", "c" * 50, "", "", "", "d"])[1:]
    assert [(chunk.start, chunk.stop) for chunk in iter_chunk_slices(texts, 5, 3)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FactmillError, match="TOKENIZER_DIR"):
        vocabulary_path("any.json")
