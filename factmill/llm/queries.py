"""Queries that run each operator with production settings on a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). The
``*_SQL`` constants are DuckDB reference implementations of the queries that SQL can express.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from factmill.llm import (
    language,
    main_text,
    packing,
    personal_data,
    quality,
    sentence_pieces,
    simhash,
    token_files,
    top_k,
    toxicity,
)
from factmill.llm.frames import join_by_id, sanitize_text_column
from factmill.llm.tokenizing import vocabulary_path
from factmill.session import configure
from factmill.sources.raw import file_tables
from factmill.sources.scratch import new_scratch_path

END_ID = 2
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

NEAREST_VECTORS_SQL = """
with usable as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)::bigint) as vector
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored as (
    select q.vec_id as query_id, c.vec_id, list_dot_product(q.vector, c.vector)::bigint as score
    from usable q join usable c on c.vec_id <> q.vec_id
    where q.vec_id % 50 = 0
)
select query_id,
    (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
    vec_id, score
from scored
qualify rank <= 5
"""

BASE_QUALITY_SQL = r"""
with texts as (
    select doc_id, coalesce(text, '') as text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')
        ) as lines
    from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts
), windows as (
    select doc_id, place, word, lead(word) over w as second, lead(word, 2) over w as third
    from placed
    window w as (partition by doc_id order by place)
), repeated as (
    select doc_id, place from windows
    where third is not null
    qualify count(*) over (partition by doc_id, word, second, third) > 1
), covered as (
    select doc_id, count(distinct place) as n
    from (select doc_id, unnest([place, place + 1, place + 2]) as place from repeated)
    group by doc_id
)
select doc_id,
    len(words) as n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(n, 0) as n_repeat_words,
    n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from texts left join covered using (doc_id)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return file_tables(configure(spark), data_dir)(name)


def pack_documents_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and add a checksum of each chunk's token ids."""
    path = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    chunks_df = packing.pack_documents(
        docs, path, end_id=END_ID, capacity=SEQUENCE_TOKENS
    )
    leading_cols = ["doc_id", "start", "length"]
    other_cols = [name for name in chunks_df.columns if name not in leading_cols]
    return chunks_df.select(*leading_cols, crc32("ids").alias("ids_crc32"), *other_cols)


def query_packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return pack_documents_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def query_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages_df = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def query_stored_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write token files, by default to the shared scratch directory, and summarize their contents."""
    docs = read_table(spark, data_dir, "documents")
    folder = folder or new_scratch_path(spark, "tokens")
    path = vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(docs, path, folder, end_id=END_ID)
    tokens_df = token_files.read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one third."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_in_fold(1, of=3))
    return toxicity.fit_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def query_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, flagging held-out rows for model evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored_df.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", "predicted"
    )


def query_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions_df = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def query_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per base PII kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    kinds = personal_data.BASE_KINDS
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors of every 50th vector by quantized inner product."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize(col("embedding"), 256).alias("vector")
    )
    return top_k.top_k_inner_products(
        vectors_df.filter(col("vec_id") % 50 == 0), vectors_df, k=5
    )


def query_sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    path = vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    return sentence_pieces.round_trip_pieces(
        read_table(spark, data_dir, "documents"), path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        crc32("decoded").alias("decoded_crc32"),
        (col("decoded") == sanitize_text_column("text")).alias("round_trip"),
    )


def train_quality_model(
    spark: SparkSession, corpus_df: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit a quality model on ``corpus_df``, with documents labelled high quality as the trusted set."""
    trusted_ids_df = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    trusted_df = join_by_id(
        read_table(spark, data_dir, "documents"), trusted_ids_df, "doc_id", "left_semi"
    )
    return quality.fit_quality_model(corpus_df, trusted_df)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = quality.evaluate_quality(
        docs, train_quality_model(spark, docs, data_dir)
    )
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_score"
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
