"""Text quality filtering using only built-in Spark functions, so no Python runs on executors.

Count-based heuristics reject short and repetitive texts. The rest are scored by likelihood ratio:
unigrams and bigrams are hashed into buckets, one multinomial is fitted on trusted texts and another
on the full raw corpus, and a text's score is the mean log ratio of its n-grams. Text resembling the
trusted set scores near 0, while text whose n-grams occur only outside that set scores far lower.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from factmill.functions.expressions import all_of, quoted
from factmill.llm.frames import sanitize_text_column, make_unique_column_name

SYMBOLS = "#*$%&|<>"

# These character classes are ASCII-only in Java regexes: whitespace is 0x20 and 0x09 to 0x0D.
_WORD_PATTERN = r"\S+"
_TOKEN_PATTERN = r"\p{Punct}+|[^\s\p{Punct}]+"

_WINDOW_WORDS = 3
_POSITION_BITS = 32
# Log ratios are stored as integer multiples of this unit so their sums are order-independent.
_LOG_RATIO_UNIT = 1e-4


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. ``min_score`` is inclusive.

    By default a text's n-grams must be, on average, at least two thirds as likely in trusted text
    as in raw text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = math.log(2 / 3)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of trusted to raw probability, stored as fixed-point integers."""

    log_ratios: tuple[int, ...]

    def score(self, token_hashes: Column) -> Column:
        """Return the mean n-gram log ratio for a text's token hashes, or 0 if there are none."""
        ratios = lit(np.array(self.log_ratios, np.int64))
        mask = len(self.log_ratios) - 1
        ngrams = concat(
            token_hashes,
            zip_with(token_hashes, _skip_first(token_hashes, 1), _pair_hash),
        )
        ngram_ratios = transform(ngrams, lambda ngram: ratios[ngram.bitwiseAND(mask)])
        total = aggregate(
            ngram_ratios, lit(0).cast("long"), lambda acc, ratio: acc + ratio
        )
        return total * _LOG_RATIO_UNIT / greatest(2 * size(token_hashes), lit(1))


def fit_quality_model(
    corpus_df: DataFrame,
    trusted_df: DataFrame,
    *,
    hash_bits: int = 14,
    smoothing: float = 1.0,
    text_col: str = "text",
) -> QualityModel:
    """Fit the model from the hashed n-gram counts of both DataFrames.

    Each task shuffles at most one partial count per bucket. Raw counts are rescaled to the trusted
    total, then ``smoothing`` is added to every bucket of both. If either input is empty, all ratios
    are 1 and no text is rejected on its score.
    """
    num_buckets = 1 << hash_bits
    raw_counts, trusted_counts = (
        _count_ngrams_by_bucket(docs, text_col, num_buckets)
        for docs in (corpus_df, trusted_df)
    )
    if not sum(raw_counts):
        return QualityModel((0,) * num_buckets)
    scale = sum(trusted_counts) / sum(raw_counts)
    ratios = (
        (trusted + smoothing) / (raw * scale + smoothing)
        for trusted, raw in zip(trusted_counts, raw_counts)
    )
    return QualityModel(
        tuple(round(math.log(ratio) / _LOG_RATIO_UNIT) for ratio in ratios)
    )


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics, a score and pass/fail flags. Words are split on ASCII whitespace.

    * n_words, word_chars (code points in words) and n_symbols (characters in ``SYMBOLS``);
    * n_dup_lines: non-blank lines that duplicate an earlier line;
    * n_repeat_words: words covered by a word trigram that occurs more than once in the text;
    * base_failed: true if there are too few words or too many repeated words;
    * quality_score, and kept: true if not base_failed and the score is at least ``min_score``.

    Null or empty text gets 0 for all counts and the score, and fails the minimum word count.
    """
    prepared_df, quality_cols = _build_quality_columns(docs, model, rules, text_col)
    temp_cols = set(prepared_df.columns) - set(docs.columns)
    return prepared_df.withColumns(quality_cols).drop(*temp_cols)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    rules: QualityRules = QualityRules(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input schema."""
    prepared_df, quality_cols = _build_quality_columns(docs, model, rules, text_col)
    # The explode blocks predicate pushdown, which would re-split the text at every reference.
    keep_col = make_unique_column_name(docs, "kept")
    flagged_df = prepared_df.withColumn(keep_col, explode(array(quality_cols["kept"])))
    return flagged_df.filter(keep_col).select(*map(quoted, docs.columns))


def _build_quality_columns(
    docs: DataFrame, model: QualityModel, rules: QualityRules, text_col: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return ``docs`` with temporary columns added, and the output expressions that use them."""

    def add_temp_column(expr: Column) -> Column:
        nonlocal docs
        name = make_unique_column_name(docs, "part")
        docs = docs.withColumn(name, expr)
        return col(name)

    text = add_temp_column(sanitize_text_column(text_col))
    words = add_temp_column(regexp_extract_all(text, lit(_WORD_PATTERN), 0))
    n_words = add_temp_column(size(words).cast("long"))
    word_chars = add_temp_column(length(concat_ws("", words)).cast("long"))
    ngrams = add_temp_column(
        _candidate_duplicate_ngrams(words, add_temp_column(_build_window_keys(words)))
    )
    n_repeat_words = add_temp_column(_count_duplicate_ngram_words(ngrams))
    lines = add_temp_column(
        sort_array(F.filter(split(text, "\n"), lambda x: x.rlike(_WORD_PATTERN)))
    )
    score = add_temp_column(
        model.score(add_temp_column(transform(_tokens(text), _token_hash)))
    )

    duplicate_flags = zip_with(
        lines, _skip_first(lines, 1), lambda line, following: line == following
    )
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    return docs, {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": size(
            F.filter(duplicate_flags, lambda is_duplicate: is_duplicate)
        ).cast("long"),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "quality_score": score,
        "kept": ~base_failed & (score >= rules.min_score),
    }


def _count_ngrams_by_bucket(
    docs: DataFrame, text_col: str, num_buckets: int
) -> list[int]:
    """Count n-grams per hash bucket. Tokens are exploded only to feed the partial aggregation."""
    tokens = col("tokens")
    token = _token_hash("token")
    following = _token_hash("following")
    ngram = explode(array(token, _pair_hash(token, following)))
    counts = dict(
        docs.select(_tokens(sanitize_text_column(text_col)).alias("tokens"))
        .select(
            inline(arrays_zip(tokens, _skip_first(tokens, 1))).alias(
                "token", "following"
            )
        )
        .select(ngram.alias("ngram"))
        .groupBy(col("ngram").bitwiseAND(num_buckets - 1))
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def _tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _token_hash(token: Column | str) -> Column:
    return xxhash64(token)


def _pair_hash(token: Column, following: Column) -> Column:
    """Hash a bigram. The last token is paired with an end-of-text marker, the hash of null."""
    return xxhash64(token, coalesce(following, _token_hash(lit(None))))


def _skip_first(items: Column, n: int) -> Column:
    return F.slice(items, n + 1, size(items))


def _get_word_window(words: Column, start: Column) -> list[Column]:
    """Return the n-gram at ``start``. One that runs past the end is null-padded and never matches."""
    return [get(words, start + offset) for offset in range(_WINDOW_WORDS)]


def _build_window_keys(words: Column) -> Column:
    """Return sorted keys, each packing an n-gram's hash and position into a long for fast sorting."""

    def pack_key(_: Column, start: Column) -> Column:
        shifted_hash = shiftleft(
            xxhash64(*_get_word_window(words, start)), _POSITION_BITS
        )
        return shifted_hash.bitwiseOR(start)

    return sort_array(transform(words, pack_key))


def _candidate_duplicate_ngrams(words: Column, keys: Column) -> Column:
    """Return the n-grams whose hash is not unique, sorted so that duplicates are adjacent.

    Each is a struct of its words followed by its position, in fields "0", "1" and so on.
    """

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        matches_prev, matches_next = (
            shiftright(get(keys, index + offset).bitwiseXOR(key), _POSITION_BITS) == 0
            for offset in (-1, 1)
        )
        return matches_prev | matches_next

    def key_to_ngram(key: Column) -> Column:
        start = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        fields = [*_get_word_window(words, start), start]
        return struct(*(field.alias(str(i)) for i, field in enumerate(fields)))

    return sort_array(transform(F.filter(keys, has_duplicate_hash), key_to_ngram))


def _count_duplicate_ngram_words(sorted_ngrams: Column) -> Column:
    """Count the word positions covered by duplicate n-grams, comparing adjacent sorted entries."""
    *word_fields, pos_field = map(str, range(_WINDOW_WORDS + 1))
    duplicate_pairs = F.filter(
        arrays_zip(_skip_first(sorted_ngrams, 0), _skip_first(sorted_ngrams, 1)),
        lambda pair: all_of(
            pair["0"][field] == pair["1"][field] for field in reversed(word_fields)
        ),
    )
    starts = transform(
        duplicate_pairs, lambda pair: array(pair["0"][pos_field], pair["1"][pos_field])
    )
    positions = transform(
        array_distinct(flatten(starts)),
        lambda start: array(*(start + offset for offset in range(_WINDOW_WORDS))),
    )
    return size(array_distinct(flatten(positions))).cast("long")
