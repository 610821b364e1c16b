"""Web traffic models: reach estimates, heavy hitters and identity resolution."""

import math

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal, named_columns
from tallyhouse.functions.timestamps import month_start
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.lookup import lookup
from tallyhouse.runtime import materialize

_ID_KINDS = ("session", "customer", "product", "campaign")
_SKETCH_BITS = 14
# Pre-merge the per-partition sketches in this many buckets to avoid a single-task bottleneck.
_SKETCH_MERGE_BUCKETS = 256


def estimate_reach(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct sessions and customers by month and channel, with totals.

    Builds HyperLogLog sketches per month and channel, with a standard error under 1%. Totals are
    computed by merging the sketches, which avoids double counting and never shuffles raw ids.
    """
    sketches = (
        events.groupBy(
            *named_columns(
                month_start=month_start("event_ts_dt"),
                sales_channel_id="sales_channel_id_clean",
            )
        )
        .agg(
            *named_columns(
                events="count(event_ts_dt)",
                sessions=f"hll_sketch_agg(session_id_clean, {_SKETCH_BITS})",
                customers=f"hll_sketch_agg(customer_id_clean, {_SKETCH_BITS})",
            )
        )
        .filter("events > 0")
    )
    return (
        sketches.cube("month_start", "sales_channel_id")
        .agg(
            *named_columns(
                level="array('month_channel', 'month', 'channel', 'all')[int(grouping_id())]",
                events="sum(events)",
                sessions="hll_sketch_estimate(hll_union_agg(sessions))",
                customers="hll_sketch_estimate(hll_union_agg(customers))",
            )
        )
        .select(
            "level",
            "month_start",
            "sales_channel_id",
            "events",
            "sessions",
            "customers",
        )
    )


def heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the sessions, customers, products and campaigns with at least ``share`` of the events.

    Returns every id at or above the threshold and none below half of it. The count error is less
    than a quarter of the threshold. A single pass builds a fixed-size frequent-items sketch per id
    kind, so raw ids are never shuffled.
    """
    top_k = math.ceil(2 / share) + 1
    max_items_tracked = math.ceil(50 / share)
    stack_args = ", ".join(f"{literal(kind)}, {kind}_id_clean" for kind in _ID_KINDS)
    return (
        events.selectExpr(
            f"stack({len(_ID_KINDS)}, {stack_args}) AS (id_kind, id_value)"
        )
        .filter("id_value IS NOT NULL")
        .selectExpr("*", f"spark_partition_id() % {_SKETCH_MERGE_BUCKETS} AS merger")
        .groupBy("id_kind", "merger")
        .agg(
            *named_columns(
                total="count(*)",
                sketch=f"approx_top_k_accumulate(id_value, {max_items_tracked})",
            )
        )
        .groupBy("id_kind")
        .agg(
            *named_columns(
                total="sum(total)",
                sketch=f"approx_top_k_combine(sketch, {max_items_tracked})",
            )
        )
        .selectExpr("*", f"approx_top_k_estimate(sketch, {top_k}) AS top")
        .selectExpr("id_kind", "inline(top) AS (id_value, estimated_events)", "total")
        .filter(f"estimated_events >= {0.75 * share} * total")
        .withColumnRenamed("total", "total_events")
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Group sessions and customers linked by an event into visitors, with one row per session.

    The visitor id is the group's minimum customer id. Each session is first mapped to its own
    minimum customer id, so only the few multi-customer sessions go through connected components.
    """
    session_customers = materialize(
        events.filter("session_id_clean IS NOT NULL")
        .groupBy("session_id_clean", *named_columns(customer="customer_id_clean"))
        .count()
    )
    sessions = materialize(
        session_customers.groupBy("session_id_clean")
        .agg(
            *named_columns(
                node="min(customer)",
                customers="count(customer)",
                anonymous_events="sum(IF(customer IS NULL, count, 0))",
            )
        )
        .filter("customers > 0")
    )
    shared_sessions = sessions.filter("customers > 1").select(
        "session_id_clean", "node"
    )
    edges = lookup(
        session_customers.filter("customer IS NOT NULL"),
        shared_sessions,
        ["session_id_clean"],
    )
    components = find_connected_components(edges, "customer", "node")

    resolved_sessions = materialize(
        lookup(sessions, components, ["node"]).selectExpr(
            "session_id_clean", "coalesce(root, node) AS visitor_id", "anonymous_events"
        )
    )
    visitor_counts = (
        resolved_sessions.selectExpr("visitor_id", "true AS is_session")
        .unionByName(components.selectExpr("root AS visitor_id", "false AS is_session"))
        .groupBy("visitor_id")
        .agg(
            *named_columns(
                visitor_sessions="count_if(is_session)",
                visitor_customers="1 + count_if(NOT is_session)",
            )
        )
    )
    return lookup(resolved_sessions, visitor_counts, ["visitor_id"]).select(
        "session_id_clean",
        "visitor_id",
        "visitor_sessions",
        "visitor_customers",
        "anonymous_events",
    )
