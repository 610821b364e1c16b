"""Point-in-time aggregates over a lookback window, without a range join.

A range join would pair every point with every event of the same key. Instead, each window is split
into daily segments: a partial first day, the full days in between and a partial last day. Each
segment is a running aggregate within one key and day, so the cost is linear in the number of events
and hot keys are partitioned by date. High-volume days are split further into buckets.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import identifier, named_columns
from tallyhouse.operators.bursts import compute_burst_boundaries, bucket_index_sql
from tallyhouse.runtime import materialize


def _add_running_totals(
    segments: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    order_by: str,
    merge_aggs: Mapping[str, str],
) -> DataFrame:
    """Append aggregates of the events before each segment row, or at or after it for a first day.

    Segments sort before events on ties, so the lookback start is inclusive and the end exclusive.
    """
    base_window = f"PARTITION BY {', '.join(map(identifier, keys))} ORDER BY {identifier(order_by)}"
    preceding_window = (
        f"({base_window}, _is_first_day NULLS LAST ROWS UNBOUNDED PRECEDING)"
    )
    following_window = (
        f"({base_window} DESC, _is_first_day NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    )
    running_aggs = {
        name: f"IF(_is_first_day, {sql} OVER {following_window}, {sql} OVER {preceding_window})"
        for name, sql in merge_aggs.items()
    }
    return (
        segments.unionByName(events, allowMissingColumns=True)
        .select(*segments.columns, *named_columns(**running_aggs))
        .filter("_is_first_day IS NOT NULL")
    )


def _semi_join_on_key_and_day(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the ``left`` rows whose key and day occur in ``right``, using a sort-merge join.

    Spark would decide whether to broadcast from the source file size of ``right``, which is a poor
    estimate once rows are exploded for every day of the lookback window.
    """
    key_days = right.select(key, "_day").distinct()
    # AQE can split a skewed day only if neither join side comes directly from an aggregation.
    return left.join(materialize(key_days).hint("merge"), key_days.columns, "left_semi")


def compute_lookback_totals(
    points: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    days: int,
    sums: Mapping[str, str],
    maxima: Mapping[str, str],
) -> DataFrame:
    """For each point, aggregate the events with the same key in ``[time - days, time)``.

    Both inputs must have the columns ``key`` and ``time``. ``sums`` and ``maxima`` map output names
    to SQL expressions over an event. Returns one row per distinct key and time in ``points``,
    omitting those with nothing to aggregate.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    key_sql = identifier(key)
    time_sql = identifier(time)
    functions = {**dict.fromkeys(sums, "sum"), **dict.fromkeys(maxima, "max")}
    partial_aggs = {
        name: f"{functions[name]}({sql})" for name, sql in {**sums, **maxima}.items()
    }
    merge_aggs = {
        name: f"{function}({identifier(name)})" for name, function in functions.items()
    }

    segments = (
        points.select(key, time)
        .dropna()
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {days})) AS _age")
        .selectExpr(
            key_sql,
            f"{time_sql} AS _point",
            f"date_sub(date({time_sql}), _age) AS _day",
            f"_age = {days} AS _is_first_day",
            f"IF(_age = {days}, {time_sql} - INTERVAL '{days}' DAY, {time_sql}) AS {time_sql}",
        )
    )
    day_sql = f"date({time_sql}) AS _day"
    matched_events = _semi_join_on_key_and_day(
        events.selectExpr("*", day_sql), segments, key
    )
    event_totals = matched_events.groupBy(key, time).agg(*named_columns(**partial_aggs))
    event_totals = materialize(event_totals.selectExpr("*", day_sql))
    segments = materialize(_semi_join_on_key_and_day(segments, event_totals, key))
    boundaries = compute_burst_boundaries(
        event_totals.select(time).union(segments.select(time)), time, timedelta(days=1)
    )
    bucket_sql = f"{bucket_index_sql(time, boundaries)} AS _part"
    segments = segments.selectExpr("*", bucket_sql)
    event_totals = event_totals.selectExpr("*", bucket_sql)

    partition_keys = [key, "_day", "_part"]
    totals = _add_running_totals(
        segments, event_totals, partition_keys, time, merge_aggs
    )
    if boundaries:
        # A split day's other buckets are never partially included, so treat each as a single event.
        join_keys = [*partition_keys, "_is_first_day"]
        bucket_totals = event_totals.groupBy(
            key, "_day", *named_columns(_edge="_part")
        ).agg(*named_columns(**merge_aggs))
        bucket_edges = segments.select(
            *join_keys, *named_columns(_edge="_part + int(_is_first_day)")
        ).distinct()
        cross_bucket_totals = _add_running_totals(
            bucket_edges, bucket_totals, [key, "_day"], "_edge", merge_aggs
        )
        totals = totals.unionByName(
            segments.hint("merge").join(cross_bucket_totals.drop("_edge"), join_keys)
        )
    return (
        totals.groupBy(key, *named_columns(**{time: "_point"}))
        .agg(*named_columns(**merge_aggs))
        .dropna("all", subset=list(merge_aggs))
    )
