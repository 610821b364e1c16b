"""Prediction results and evaluation metrics on held-out data."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import named_columns


class Prediction(NamedTuple):
    """Scored rows, and evaluation metrics computed on those with a known label."""

    rows: DataFrame
    quality: dict[str, float | None]


def evaluate_classifier(
    scored_df: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Compute ROC AUC and the observed and predicted positive rates over labelled rows.

    The AUC is exact. Concordant pairs are counted within narrow log-odds buckets, and only one row
    per bucket is collected to the driver. The range of a double bounds the number of buckets.
    """
    bucket = "floor(100 * (ln(level + 1e-300) - ln(1 - level + 1e-300))) AS band"
    negatives_below = (
        "sum(misses) OVER (PARTITION BY band ORDER BY level) - misses / 2 AS beaten"
    )
    buckets = (
        scored_df.filter(f"{label_col} IS NOT NULL")
        .groupBy(*named_columns(level=probability_col))
        .agg(
            *named_columns(
                hits=f"count_if({label_col} = 1)", misses=f"count_if({label_col} = 0)"
            )
        )
        .selectExpr("*", bucket)
        .selectExpr("*", negatives_below)
        .groupBy("band")
        .agg(
            *named_columns(hits="sum(hits)", misses="sum(misses)"),
            *named_columns(
                pairs="sum(hits * beaten)", total="sum(level * (hits + misses))"
            ),
        )
    )
    positives = negatives = concordant_pairs = expected = 0
    for _, n_pos, n_neg, pairs, prob_sum in sorted(buckets.collect()):
        concordant_pairs += pairs + n_pos * negatives
        positives = positives + n_pos
        negatives = negatives + n_neg
        expected = expected + prob_sum
    row_count = positives + negatives
    return {
        "rows": row_count,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "observed_rate": positives / row_count if row_count else None,
        "predicted_rate": expected / row_count if row_count else None,
    }
