"""Toxicity scoring by FTRL-proximal logistic regression over hashed n-grams and skip-grams.

Features are the 64-bit hashes of a text's words, word stems, bigrams and skip-grams with a gap of
one or two words. They record presence rather than frequency, so an insult has the same weight in a
long text as in a short one. L1 regularisation makes the weights sparse, and the broadcast model
contains only the features with nonzero weights.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode_outer, xxhash64

from factmill.llm.arrays import (
    RaggedArray,
    to_normalized_code_points,
    iter_text_segments,
)
from factmill.llm.frames import (
    column,
    join_by_id,
    make_text_udf,
    sample_per_class,
    sanitize_text_column,
)
from factmill.session import shuffle_partitions
from factmill.sources.scratch import stage, staging_scope

log = logging.getLogger(__name__)

THRESHOLD = 0.7

_STEM_LETTERS = 5
_PAIR_DISTANCES = (1, 2, 3)
# Odd multipliers with well-mixed bits: the golden ratio, and one from SplitMix64.
_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xBF58476D1CE4E5B9
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimizer with a proximal term (McMahan et al., KDD 2013).

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, and a
    weight is exactly 0 while its adjusted gradient sum ``z`` stays within ``l1``. For an example
    with more than ``focus`` features, the gradient is scaled by ``focus / feature count`` to avoid
    overfitting to the text's rare phrases.

    ``dropout`` is the fraction of an example's features masked at each step. It lets a rare insult
    gain weight even if it always co-occurs with a common one that would predict the label alone.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.001
    epochs: int = 12
    focus: int = 16
    dropout: float = 0.0

    def fit(
        self, examples: RaggedArray, labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return feature weights, then the intercept. Feature ``i`` is ``values[i]`` if present."""
        values = np.append(values, 1.0)
        z = np.zeros(len(values))
        grad_sq_sum = np.zeros(len(values))
        l1 = np.append(np.full(len(values) - 1, self.l1), 0.0)
        rows = list(examples.rows())
        intercept_idx = len(values) - 1

        def compute_weights(indices) -> np.ndarray:
            thresholded = np.maximum(np.abs(z[indices]) - l1[indices], 0.0)
            denominator = (
                self.beta + np.sqrt(grad_sq_sum[indices])
            ) / self.alpha + self.l2
            return np.copysign(thresholded, -z[indices]) / denominator

        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(rows)).tolist():
                row = rows[example_idx]
                indices = np.append(
                    row[rng.random(len(row)) >= self.dropout], intercept_idx
                )
                weights = compute_weights(indices)
                x = values[indices]
                old_sq_sum = grad_sq_sum[indices]
                error = _sigmoid(weights @ x) - labels[example_idx]
                gradient = error * min(1.0, self.focus / len(indices)) * x
                grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient * gradient
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
        return compute_weights(slice(None))


@dataclass(frozen=True)
class Vocabulary:
    """Feature hashes in ascending order."""

    hashes: np.ndarray

    def find(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct known features as indices into ``hashes``."""
        size, flat_indices = max(len(self.hashes), 1), []
        for rows, features in _iter_feature_hashes(texts):
            candidates = np.flatnonzero(self._sieve[features >> (64 - _PREFILTER_BITS)])
            indices = np.searchsorted(self.hashes, features[candidates]) % size
            is_known = self.hashes[indices] == features[candidates]
            flat_indices.append(rows[candidates[is_known]] * size + indices[is_known])
        flat_indices = np.sort(np.concatenate(flat_indices))
        rows, indices = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], size
        )
        return RaggedArray.of_lengths(
            indices.astype(np.int32), np.bincount(rows, minlength=len(texts))
        )

    def find_lists(self, texts: pa.Array) -> pa.Array:
        return self.find(texts).to_lists()

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter on the hashes' high bits that lets most features skip the binary search."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> (64 - _PREFILTER_BITS)] = True
        return prefilter


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        features = self.vocabulary.find(texts)
        weight_sums = np.bincount(
            features.row_numbers(), self.weights[features.values], len(texts)
        )
        return pa.array(_sigmoid(weight_sums + self.intercept))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples_per_class: int = 10_000,
    max_features: int = 1 << 19,
    optimizer: Ftrl = Ftrl(dropout=0.25),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (nonzero) or clean (0).

    Up to ``max_examples_per_class`` labelled ids per class are sampled by hash, and their full
    texts are used. Null ids and labels are ignored. Identical texts are deduplicated and labelled
    toxic if any copy is. The candidate features are the ``max_features`` most frequent of those in
    two or more toxic texts. Without examples every text scores 0.5. The model does not depend on
    the input partitioning.
    """
    spark = docs.sparkSession
    doc_id = column(id_col).alias("doc_id")
    label = column(label_col).cast("boolean").alias("label")
    with staging_scope():
        sampled_labels = sample_per_class(
            labels.select(doc_id, label), max_examples_per_class
        )
        texts = docs.select(doc_id, sanitize_text_column(text_col).alias("text"))
        examples = stage(
            join_by_id(texts, sampled_labels, "doc_id", "inner")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .repartition(shuffle_partitions(spark))
        )

        def extract_features(vocabulary: Vocabulary) -> Column:
            return make_text_udf(spark, vocabulary.find_lists, "array<int>")(
                "text"
            ).alias("features")

        candidates = _build_vocabulary(examples.filter("label"), max_features)
        values = _compute_log_count_ratios(
            examples.select("label", extract_features(candidates)), candidates
        )
        hashes, values = candidates.hashes[values > 0], values[values > 0]
        sort_key = xxhash64("text").alias("order")
        table = examples.select(
            sort_key, "label", extract_features(Vocabulary(hashes))
        ).toArrow()
    table = table.sort_by("order")
    is_toxic = table["label"].to_numpy().astype(float)
    if len(set(is_toxic)) < 2:
        log.warning(
            "toxic and clean examples are both needed; all texts will score the same"
        )
    *weights, intercept = optimizer.fit(
        RaggedArray.of_lists(table["features"]), is_toxic, values
    )
    weights = np.array(weights) * values
    return ToxicityModel(
        Vocabulary(hashes[weights != 0]), weights[weights != 0], float(intercept)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at or above the threshold).

    Scores depend only on the text. A null or empty text scores like one with no known features.
    """
    scored_df = docs.withColumn("score", _score(docs, model, text_col))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input schema."""
    return docs.filter(_score(docs, model, text_col) < threshold)


def _score(docs: DataFrame, model: ToxicityModel, text_col: str) -> Column:
    return make_text_udf(docs.sparkSession, model.scores, "double")(
        sanitize_text_column(text_col)
    )


def _build_vocabulary(examples: DataFrame, max_features: int) -> Vocabulary:
    features = make_text_udf(
        examples.sparkSession, _extract_distinct_features, "array<long>"
    )("text")
    top_features = (
        examples.select(explode_outer(features).alias("hash"))
        .groupBy("hash")
        .agg(F.count("hash").alias("texts"))
        .filter("texts > 1")
        .orderBy(desc("texts"), "hash")
        .limit(max_features)
    )
    return Vocabulary(np.sort(top_features.toArrow()["hash"].to_numpy()))


def _compute_log_count_ratios(
    examples: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Return a value per feature that measures how strongly it is associated with one class.

    This is the absolute naive Bayes log-count ratio (Wang and Manning, ACL 2012), shrunk towards 0
    as the counts approach what could occur by chance in a vocabulary of this size.
    """
    counts = (
        examples.select("label", explode_outer("features").alias("feature"))
        .groupBy("feature")
        .agg(count_if("label").alias("toxic"), count_if(~col("label")).alias("clean"))
        .toArrow()
        .drop_null()
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    values = np.zeros(len(vocabulary.hashes))
    if len(class_counts) < 2 or not counts.num_rows:
        return values
    toxic, clean = (
        counts[name].to_numpy().astype(float) for name in ("toxic", "clean")
    )
    prior = class_counts[True] / (class_counts[True] + class_counts[False])
    log_ratio = np.log((toxic + prior) / prior) - np.log(
        (clean + 1 - prior) / (1 - prior)
    )
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (expected_rate * (toxic + clean)))
        for observed, expected_rate in ((toxic, prior), (clean, 1 - prior))
    )
    noise_threshold = 0.75 * math.log(len(values) + 1)
    confidence = np.maximum(
        1 - noise_threshold / np.maximum(log_likelihood_ratio, 1e-9), 0
    )
    values[counts["feature"].to_numpy()] = np.abs(log_ratio) * np.sqrt(confidence)
    return values


def _extract_distinct_features(texts: pa.Array) -> pa.Array:
    rows, features = map(np.concatenate, zip(*_iter_feature_hashes(texts)))
    order = np.lexsort((features, rows))
    rows, features = rows[order], features[order]
    is_first = (np.diff(rows, prepend=-1) != 0) | (np.diff(features, prepend=0) != 0)
    lengths = np.bincount(rows[is_first], minlength=len(texts))
    return RaggedArray.of_lengths(features[is_first], lengths).to_lists()


def _iter_feature_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, feature hashes) batches for all texts, possibly with duplicates."""
    rows = np.zeros(0, int)
    words = np.zeros(0, np.uint64)
    max_distance = max(_PAIR_DISTANCES)
    for segment in iter_text_segments(texts):
        new_rows, new_words, stems = _words(segment)
        yield new_rows, new_words.view(np.int64)
        yield new_rows[stems != new_words], stems[stems != new_words].view(np.int64)
        rows = np.append(rows[-max_distance:], new_rows)
        words = np.append(words[-max_distance:], new_words)
        for distance in _PAIR_DISTANCES:
            pairs = _mix_hashes(
                words[:-distance] * np.uint64(_BASE + 2 * distance) + words[distance:]
            )
            is_same_text = rows[:-distance] == rows[distance:]
            yield rows[distance:][is_same_text], pairs[is_same_text].view(np.int64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word hash and stem hash of each word."""
    code_points, offsets = to_normalized_code_points(texts)
    in_word = code_points != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    before_starts = boundaries[::2]
    word_ends = boundaries[1::2]
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(before_starts, offsets))
    )
    # A word's hash is the difference of two polynomial prefix hashes, shifted back to position 0.
    prefix_hashes = np.cumsum(code_points * _powers(_BASE, len(code_points)))
    start_hashes = prefix_hashes[before_starts]
    shift = _powers(pow(_BASE, -1, 1 << 64), len(code_points))[before_starts]
    ends = (word_ends, np.minimum(word_ends, before_starts + _STEM_LETTERS))
    return rows, *(
        _mix_hashes((prefix_hashes[end] - start_hashes) * shift) for end in ends
    )


def _powers(base: int, count: int) -> np.ndarray:
    """Compute ``count`` successive powers modulo 2**64 as an outer product of two short arrays."""
    low = np.cumprod(np.full(1024, base, np.uint64))
    high = np.cumprod(np.full(count // len(low) + 1, low[-1]))
    return np.outer(high, low).ravel()[:count]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * np.uint64(_MIXER)


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
