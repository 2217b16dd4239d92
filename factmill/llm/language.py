"""Nearest-centroid language identification using TF-IDF character n-gram vectors.

Spherical k-means fits several centroids per language so that different scripts or styles can be
represented separately. A text is rejected if it is much farther from its nearest centroid than
that language's training examples are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmill.llm.arrays import (
    RaggedArray,
    iter_chunk_slices,
    to_code_points,
    to_normalized_code_points,
    iter_text_segments,
    is_letter,
)
from factmill.llm.frames import (
    column,
    join_by_id,
    make_text_udf,
    prepare_workers,
    sample_per_class,
    sanitize_text_column,
)
from factmill.sources.scratch import staging_scope

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
# An odd multiplier with well-mixed bits: approximately 2**32 divided by the golden ratio.
_HASH_BASE = np.uint32(0x9E3779B1)
# Maximum number of elements in the feature matrix for one chunk of texts.
_CHUNK_CELLS = 1 << 19
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class Vectorizer:
    """Builds L2-normalized ``sqrt(tf) * idf`` vectors from hashed 1- to 3-character n-grams."""

    idf: np.ndarray

    @property
    def chunk_rows(self) -> int:
        return max(1, _CHUNK_CELLS // len(self.idf))

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Count hashed n-grams per text, each limited to one word and its adjacent separators."""
        return sum(map(self._counts, iter_text_segments(texts)))

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """Return normalized TF-IDF vectors, with a zero vector for any text without letters."""
        tfidf = np.sqrt(self.counts(texts)) * self.idf
        tfidf[~np.any([*map(_has_letter, iter_text_segments(texts))], axis=0)] = 0
        return _l2_normalize(tfidf)

    def packed_vectors(self, texts: pa.Array) -> pa.Array:
        vectors = self.vectors(texts)
        return pa.array(
            [row.tobytes() if row.any() else None for row in vectors], pa.binary()
        )

    def _counts(self, texts: pa.Array) -> np.ndarray:
        code_points = to_normalized_code_points(texts)
        num_features = len(self.idf)
        row_offsets = np.repeat(
            np.arange(len(texts), dtype=np.uint32) * num_features, code_points.lengths
        )
        counts = np.zeros(len(texts) * num_features, np.float32)
        hashes = np.ones(len(code_points.values), np.uint32)
        in_word = code_points.values != 0
        valid_masks = [in_word, in_word[:-1] | in_word[1:], in_word[1:-1]]
        for offset in range(_MAX_NGRAM_LENGTH):
            num_ngrams = len(code_points.values) - offset
            hashes = (hashes[:num_ngrams] ^ code_points.values[offset:]) * _HASH_BASE
            buckets = (
                hashes >> np.uint32(33 - num_features.bit_length())
            ) * valid_masks[offset]
            counts += np.bincount(
                row_offsets[:num_ngrams] + buckets, minlength=len(counts)
            )
        counts = counts.reshape(len(texts), num_features)
        # Clear bucket 0, which collects the masked-out n-grams.
        counts[:, 0] = 0
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier with a language and a cosine distance threshold per centroid."""

    vectorizer: Vectorizer
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: np.ndarray

    def classify(self, texts: pa.Array) -> pa.Array:
        vectors = self.vectorizer.vectors(texts)
        # Append an "undetermined" column, selected only for zero vectors or an empty model.
        fallback = np.where(vectors.any(axis=1), -1, 2)[:, None]
        similarities = np.hstack([vectors @ self.centroids.T, fallback])
        nearest = similarities.argmax(axis=1)
        scores = (
            np.where(nearest < len(self.languages), similarities.max(axis=1), 0)
            .clip(0, 1)
            .round(5)
        )
        return pa.StructArray.from_arrays(
            [
                pa.array([*self.languages, UNDETERMINED]).take(nearest),
                scores,
                1 - scores > np.append(self.radii, 0)[nearest],
            ],
            ["lang_pred", "score", "rejected"],
        )


def fit_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    max_examples_per_language: int = 1000,
    hash_bits: int = 13,
    margin: float = 0.25,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a language identification model on the rows with a non-null language label.

    Document frequencies are computed over all labelled rows. Centroids are fitted, one task per
    language, on up to ``max_examples_per_language`` IDs sampled by hash, excluding rows with a
    null ID or no letters. Each language's acceptance threshold is ``1 - margin`` times the 1st
    percentile of its examples' cosine similarity to their nearest centroid. Model size depends
    only on the number of languages.
    """
    spark = docs.sparkSession
    labelled_df = docs.filter(column(lang_col).isNotNull()).select(
        column(id_col).alias("doc_id"),
        column(lang_col).cast("string").alias("label"),
        sanitize_text_column(text_col).alias("text"),
    )
    vectorizer = _fit_vectorizer(labelled_df.select("text"), 1 << hash_bits)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        examples, rows = examples.drop_null().sort_by("doc_id"), []
        if examples.num_rows:
            packed = RaggedArray.of_bytes(
                examples["vector"].combine_chunks(), np.float32
            )
            vectors = packed.values.reshape(examples.num_rows, -1)
            centroids = spherical_k_means(vectors, centroids_per_language)
            p01_similarity = float(
                np.quantile((vectors @ centroids.T).max(axis=1), 0.01)
            )
            rows = [
                (
                    examples["label"][0].as_py(),
                    centroids.tobytes(),
                    1 - (1 - margin) * p01_similarity,
                )
            ]
        schema = pa.schema(
            {"label": pa.string(), "centroids": pa.binary(), "radius": pa.float64()}
        )
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )

    with staging_scope():
        sampled_ids_df = (
            sample_per_class(labelled_df, max_examples_per_language)
            .select("doc_id")
            .distinct()
        )
        vectorize_udf = make_text_udf(
            spark, vectorizer.packed_vectors, "binary", max_rows=vectorizer.chunk_rows
        )
        fitted_rows = (
            join_by_id(labelled_df, sampled_ids_df, "doc_id", "left_semi")
            .groupBy("label", "doc_id")
            .agg(F.max("text").alias("text"))
            .select("label", "doc_id", vectorize_udf("text").alias("vector"))
            .groupBy("label")
            .applyInArrow(
                fit_centroids, "label string, centroids binary, radius double"
            )
            .collect()
        )
    centroid_records = [
        (row.label, row.radius, centroid)
        for row in sorted(fitted_rows)
        for centroid in np.frombuffer(row.centroids, np.float32).reshape(
            -1, 1 << hash_bits
        )
    ]
    languages, radii, centroids = (
        zip(*centroid_records) if centroid_records else ((), (), ())
    )
    centroids = np.array(centroids, np.float32).reshape(-1, 1 << hash_bits)
    return LanguageModel(vectorizer, centroids, languages, np.array(radii))


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` (nearest language), ``score`` (cosine similarity) and ``rejected`` columns.

    Predictions depend only on the text. A rejected text is probably not in any trained language.
    Ties resolve to the language that sorts first. Null texts and texts without letters are
    labelled ``und``, scored 0 and rejected, as is every text if the model has no languages.
    """
    classify_udf = make_text_udf(
        docs.sparkSession,
        model.classify,
        "lang_pred string, score double, rejected boolean",
        max_rows=model.vectorizer.chunk_rows,
    )
    prediction = classify_udf(sanitize_text_column(text_col))
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def spherical_k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster unit vectors and return up to ``num_clusters`` unit-length centroids.

    Uses k-means++ initialization, with the normalized mean as the first centroid.
    """
    rng = np.random.default_rng(0)
    centroids = _l2_normalize(vectors.sum(axis=0, keepdims=True))
    for _ in range(num_clusters - 1):
        distances = (1 - (vectors @ centroids.T).max(axis=1)).clip(1e-9).astype(float)
        seed_idx = rng.choice(len(vectors), p=distances / distances.sum())
        # Move the seed halfway to the mean so that it does not form a singleton cluster.
        centroids = np.vstack(
            [centroids, _l2_normalize(vectors[[seed_idx]] + centroids[:1])]
        )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        membership = assignments == np.unique(assignments)[:, None]
        centroids = _l2_normalize(membership.astype(np.float32) @ vectors)
    return centroids


def _fit_vectorizer(texts: DataFrame, num_features: int) -> Vectorizer:
    """Fit smoothed IDF weights from the document frequency of each hash bucket.

    Each task emits one row per non-empty bucket, using bucket 0 for its document count.
    """
    prepare_workers(texts.sparkSession)
    count_vectorizer = Vectorizer(np.ones(num_features, np.float32))

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(num_features, np.int64)
        for batch in batches:
            doc_counts[0] += batch.num_rows
            for row_slice in iter_chunk_slices(
                batch["text"], max_rows=count_vectorizer.chunk_rows
            ):
                doc_counts += (
                    count_vectorizer.counts(batch["text"][row_slice]) > 0
                ).sum(axis=0)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    doc_freqs_df = (
        texts.mapInArrow(count_doc_freqs, "bucket long, texts long")
        .groupBy("bucket")
        .sum("texts")
    )
    doc_freqs = np.zeros(num_features)
    buckets, totals = doc_freqs_df.toArrow().columns
    doc_freqs[buckets.to_numpy()] = totals.to_numpy()
    return Vectorizer(
        (1 + np.log((1 + doc_freqs[0]) / (1 + doc_freqs))).astype(np.float32)
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    code_points = to_code_points(texts)
    letter_mask = np.append(is_letter().take(code_points.values), False)
    return np.logical_or.reduceat(letter_mask, code_points.offsets[:-1]) & (
        code_points.lengths > 0
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, np.float32(1e-12))[:, None]
