"""Pipeline that filters, deduplicates, masks and packs raw documents into training sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory holding the labelled
documents used to train the two filters. All stages but the last preserve the columns of ``docs``.
Each stage treats null text as empty, so the first stage drops it for having no words. Other nulls
and extra columns pass through, duplicate rows are treated identically, and empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from factmill.llm import personal_data, quality, queries, simhash, toxicity
from factmill.sources.scratch import new_scratch_path, stage, staging_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that are short, repetitive or dissimilar to the trusted documents."""
    return quality.drop_low_quality(
        docs, queries.train_quality_model(spark, docs, sf_dir)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents flagged by the toxicity model."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in ``text`` and update ``n_chars``, if present, to the masked length."""
    masked_df = personal_data.mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return queries.pack_documents_with_checksums(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the scratch directory.

    The packed chunks are written to the new directory ``output``, which defaults to a scratch path.
    Intermediate tables are deleted once the output is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    output = output or new_scratch_path(spark, "packed")
    *intermediate_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with staging_scope():
        for stage_fn in intermediate_stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output)
    return spark.read.parquet(output)
