"""Merge overlapping or nearby time spans into maximal runs (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.functions.timestamps import micros_between

_SPAN_MERGE_AGGREGATES = {
    "first_dt": "min(first_dt)",
    "last_dt": "max(last_dt)",
    "events": "sum(events)",
}


def _merge_spans_by_start_bucket(
    spans: DataFrame, key: str, gap: timedelta
) -> DataFrame:
    """Merge spans starting in one ``gap``-wide bucket. They share a run, so no sort is needed."""
    start_sql = micros_between("TIMESTAMP_NTZ '1970-01-01 00:00:00'", "first_dt")
    bucket_sql = (
        f"{start_sql} - pmod({start_sql}, {gap // timedelta(microseconds=1) + 1})"
    )
    return (
        spans.groupBy(key, *named_columns(_slot=bucket_sql))
        .agg(*named_columns(**_SPAN_MERGE_AGGREGATES))
        .drop("_slot")
    )


def _merge_spans_within_group(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_dt", "last_dt")
    run_cutoff = F.max("last_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.lit(gap)
    return (
        spans.withColumn("_starts_run", F.col("first_dt") > run_cutoff)
        .withColumn("_run", F.count_if("_starts_run").over(window))
        .groupBy(*keys, "_run")
        .agg(*named_columns(**_SPAN_MERGE_AGGREGATES))
        .drop("_run")
    )


def merge_runs(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge the spans of each key that overlap or are at most ``gap`` apart.

    The input and output have columns ``key``, ``first_dt``, ``last_dt`` and ``events``; a single
    event is a zero-length span. Bursts are pre-aggregated before the shuffle, leaving at most one
    span per key and ``gap`` interval regardless of event volume. These spans are merged within
    each day, then across days.
    """
    bucketed_spans = _merge_spans_by_start_bucket(spans, key, gap)
    daily_runs = _merge_spans_within_group(
        bucketed_spans.selectExpr("*", "date(first_dt) AS _day"), [key, "_day"], gap
    )
    return _merge_spans_within_group(daily_runs.drop("_day"), [key], gap)
