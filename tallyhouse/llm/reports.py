"""Per-operator reports over a corpus folder, with counts and digests instead of full texts.

The folder contains ``documents.parquet``. Some reports also require ``labels.parquet`` or
``benchmark.parquet``. Every report has one row per document.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.llm import bpe, language, quality, toxicity
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.documents import text_or_empty
from tallyhouse.llm.lines import deduplicate_lines
from tallyhouse.llm.near_duplicates import SimilarityConfig, find_duplicate_components
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.secrets import find_secrets
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.runtime import materialize

# Hold out 20% of the documents from training for classifier evaluation.
IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
NUM_SHARDS = 24
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer from ``folder``, defaulting to ``TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def use_small_batches(spark: SparkSession, batch_bytes: int = 8 << 20) -> None:
    """Reduce the session's Arrow batch size, since encoding uses about 20x that in off-heap memory.

    Spark reads the setting at execution time, so it must remain set until the result is computed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", batch_bytes)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report quality signals and whether each document passes its language's calibrated cutoffs."""
    docs = read_table(spark, folder).select("doc_id", "lang", "text")
    signals_df = materialize(quality.measure(docs).drop("text"))
    cutoffs_df = quality.calibrate(signals_df, read_table(spark, folder, "labels"))
    return quality.apply_cutoffs(signals_df, cutoffs_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "risk_bound"),
        *named_columns(failed_rules="array_join(failed_rules, ',')"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words in 10-grams shared with the benchmark, and the matched items."""
    contamination_df = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    summary_cols = named_columns(
        n_hit="bigint(size(hit_words))",
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return contamination_df.select("doc_id", "n_words", *summary_cols, "contaminated")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each text after removing the 200-byte substrings that occur more than once."""
    summary_cols = named_columns(
        n_bytes="bigint(coalesce(octet_length(text), 0))",
        n_removed="aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)",
        n_spans="bigint(size(removed_spans))",
        kept_sha256="sha2(kept_bytes, 256)",
    )
    return remove_repeats(read_table(spark, folder)).select("doc_id", *summary_cols)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each text with a model trained on the non-holdout documents."""
    docs = read_table(spark, folder)
    predictions_df = language.identify_language(
        docs, language.train(docs.filter(f"NOT {IS_HOLDOUT}"))
    )
    return predictions_df.select(
        "doc_id", *named_columns(held_out=IS_HOLDOUT), "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text without the lines within edit distance 2 of an earlier corpus line."""
    summary_cols = named_columns(
        n_removed="bigint(size(removed_lines))",
        n_near="n_near",
        removed_lines="array_join(removed_lines, ',')",
    )
    return deduplicate_lines(read_table(spark, folder)).select(
        "doc_id", *summary_cols, "text"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report toxicity scores and toxic spans from a model trained on the non-holdout labels."""
    docs = read_table(spark, folder)
    model = toxicity.train(
        docs, read_table(spark, folder, "labels").filter(f"NOT {IS_HOLDOUT}")
    )
    spans_sql = (
        "array_join(transform(toxic_sentences, s -> concat(s.start, ':', s.end)), ',')"
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        *named_columns(held_out=IS_HOLDOUT),
        "score",
        "predicted",
        *named_columns(toxic_sentences=spans_sql),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report digests of each text's token ids and of the decoded bytes."""
    use_small_batches(spark)
    tokenized_df = bpe.round_trip(
        read_table(spark, folder), default_tokenizer(), packed=True
    )
    summary_cols = named_columns(
        n_tokens="bigint(length(token_ids) DIV 4)",
        ids_sha256="sha2(token_ids, 256)",
        decoded_sha256="sha2(decoded, 256)",
    )
    return tokenized_df.select("doc_id", *summary_cols)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    assigned_df = assign_shards(
        read_table(spark, folder), NUM_SHARDS, carry=["doc_id", checksum]
    )
    return assigned_df.selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law"),
        *("shard", "slot", "int(NULL) AS grown_shard"),
    )


def exposed_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report strong secret counts by kind, and all spans including linked weak matches."""
    spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    count_sql = "bigint(size(filter(secrets, s -> {})))".format
    summary_cols = named_columns(
        n_assign=count_sql("s.kind = 'assign'"),
        n_access=count_sql("s.kind = 'access'"),
        n_hex=count_sql("s.kind = 'hex'"),
        base_sha256=f"sha2({spans_sql('filter(secrets, s -> s.strong)')}, 256)",
        spans=spans_sql("secrets"),
        n_linked=count_sql("NOT s.strong"),
    )
    return find_secrets(read_table(spark, folder)).select("doc_id", *summary_cols)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with at least 90% three-word shingle similarity."""
    return find_duplicate_components(
        read_table(spark, folder), SimilarityConfig(width=3, percent=90)
    )
