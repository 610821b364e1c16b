"""Skew-aware ``lead`` for per-key sequences that may be too long for one task."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import identifier
from tallyhouse.operators.bursts import compute_burst_boundaries, bucket_index_sql


def with_next_value(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Append ``next``: the key's next ``value`` ordered by time and value, or null on its last row.

    ``df`` must have distinct rows with non-null times and values, and should be cheap to scan.
    ``lead`` is first computed per bucket: a day, or part of a high-volume day. Only the first and
    last row of each bucket go through a window partitioned by key alone.
    """
    key_sql, time_sql, value_sql = map(identifier, (key, time, value))
    bucket_sql = bucket_index_sql(
        time, compute_burst_boundaries(df, time, timedelta(days=1))
    )
    bucket_window = f"OVER (PARTITION BY {key_sql}, date({time_sql}), _part ORDER BY {time_sql}, {value_sql})"
    key_window = f"OVER (PARTITION BY {key_sql} ORDER BY {time_sql}, {value_sql})"
    with_neighbours = df.selectExpr("*", f"{bucket_sql} AS _part").selectExpr(
        "*",
        f"lead({value_sql}) {bucket_window} AS _next_nearby",
        f"lag({value_sql}) {bucket_window} AS _previous_nearby",
    )
    within_bucket = with_neighbours.filter(
        "_next_nearby IS NOT NULL"
    ).withColumnRenamed("_next_nearby", "next")
    across_buckets = (
        with_neighbours.filter("_next_nearby IS NULL OR _previous_nearby IS NULL")
        .selectExpr("*", f"lead({value_sql}) {key_window} AS next")
        .filter("_next_nearby IS NULL")
    )
    columns = [*map(identifier, df.columns), "next"]
    return within_bucket.selectExpr(*columns).unionByName(
        across_buckets.selectExpr(*columns)
    )
