"""Tests for chunked processing of long texts and handling of invalid UTF-8."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from factmill.llm import arrays, language, personal_data, simhash, toxicity
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.support import collect_sorted_tuples

KERNELS = {
    "fingerprint": partial(simhash._compute_simhashes, shingle_words=3),
    "toxicity features": toxicity._extract_distinct_features,
    "language vector": language.Vectorizer(np.ones(1 << 10, np.float32)).packed_vectors,
}


@pytest.mark.parametrize("size", [1, 50])
@pytest.mark.parametrize("name", KERNELS)
def test_output_is_independent_of_chunk_size(monkeypatch, name, size):
    texts = [generate_text(0, 300), "far ... apart - - - words", *EDGE_CASE_TEXTS[1:]]
    expected = KERNELS[name](pa.array(texts)).to_pylist()
    monkeypatch.setattr(arrays, "CHUNK_BYTES", size)
    assert [KERNELS[name](pa.array([text]))[0].as_py() for text in texts] == expected


def test_invalid_utf8_bytes_count_as_one_character_each(spark):
    # The text is deliberately corrupted, and the email address is synthetic.
    docs = spark.range(1).selectExpr(
        "concat(string(x'FFFE20'), 'jo@example.com') as text"
    )
    spans = personal_data.find_personal_data(docs)
    assert collect_sorted_tuples(spans, "spans[0].start", "spans[0].end") == [(3, 17)]
