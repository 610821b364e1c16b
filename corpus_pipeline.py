"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the previous stage's output and the corpus directory that holds its auxiliary
tables. All but the last preserve their input columns. Null and empty texts pass through and
produce no tokens. This file belongs to ``tallyhouse.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, toxicity
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.lines import deduplicate_lines
from tallyhouse.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tallyhouse.llm.reports import (
    IS_HOLDOUT,
    default_tokenizer,
    read_table,
    use_small_batches,
)
from tallyhouse.runtime import materialize, scratch_tables

# Joins in the middle stages fill the executor heap, leaving little off-heap memory for Arrow
# buffers and Python workers. Every stage that runs Python therefore uses small batches.
_BATCH_BYTES = 2 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on ``labels`` flags as toxic; none without labels."""
    use_small_batches(spark, _BATCH_BYTES)
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {IS_HOLDOUT}")
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and drop documents this leaves blank.

    ``n_chars`` is recomputed for the shortened text.
    """
    deduped_df = deduplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("original"))
    )
    is_unchanged = F.size("removed_lines") == 0
    row = F.col("original").withField("text", F.col("text"))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        row = row.withField("n_chars", F.length("text").cast(n_chars_type))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    row = F.when(is_unchanged, F.col("original")).otherwise(row)
    return filtered_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 80% on five-word shingles)."""
    use_small_batches(spark, _BATCH_BYTES)
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with an item of ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, their count, and whether they decode to its text."""
    use_small_batches(spark, _BATCH_BYTES)
    return bpe.round_trip(docs, default_tokenizer()).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result as Parquet for the next to read."""
    docs = read_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
