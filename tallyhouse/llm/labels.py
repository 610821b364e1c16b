"""Label resolution and bounded sampling of labelled texts for training classifiers."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.runtime import Store

_SAMPLING_HASH_RANGE = 1 << 40


def flag(column: str) -> Column:
    """Cast a 0/1 column to boolean. Other values become null."""
    value = F.col(column).try_cast("int")
    return F.when(value.isin(0, 1), value == 1)


def resolve_labels(df: DataFrame, label: Column) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping null ids, null labels and ids with conflicts."""
    label_ranges = df.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_ranges.filter("doc_id IS NOT NULL AND label = highest").drop("highest")


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, store: Store
) -> DataFrame:
    """Sample distinct, untruncated texts per label, deterministically under any partitioning.

    Sampling stops at ``max_rows`` texts, or once their total size reaches ``max_bytes``. Returns
    ``label``, ``text``, the 1-based ``rank`` within the sample, and the label's ``population``.
    """
    labelled = store(labels.join(docs.select("doc_id").distinct(), "doc_id"))
    label_counts = store(
        labelled.groupBy("label").agg(*named_columns(population="count(*)"))
    )
    # Downsample first, so that no task has to rank all the rows of a label.
    expected_rows = max_rows + 5 * math.sqrt(max_rows)
    sample_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    downsampled = labelled.join(label_counts, "label").filter(
        sample_key * F.col("population") < expected_rows
    )
    sample_window = Window.partitionBy("label").orderBy(sample_key, "doc_id")
    sampled = downsampled.withColumn("rank", F.row_number().over(sample_window)).filter(
        f"rank <= {max_rows}"
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .filter("text != ''")
    )
    hash_window = "OVER (PARTITION BY label ORDER BY xxhash64(text), text)"
    rank_columns = named_columns(
        text="make_valid_utf8(text)",
        rank=f"row_number() {hash_window}",
        before=f"sum(octet_length(text)) {hash_window} - octet_length(text)",
    )
    distinct_texts = texts.select("label", "population", "text").distinct()
    ranked = distinct_texts.select("label", "population", *rank_columns)
    return store(
        ranked.filter(f"rank <= {max_rows} AND before < {max_bytes}").drop("before")
    )
