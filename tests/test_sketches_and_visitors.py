"""Tests for sketch error bounds and transitive visitor identity resolution."""

from bisect import bisect_left, bisect_right

from tallyhouse.models import visitors
from tallyhouse.plans.reports import delivery, web
from tallyhouse.plans.reports.sql import expand_includes
from tests.support import assert_same_rows, query_duckdb, silver, collect_tuples


def test_approx_reach_is_within_tolerance_of_exact_counts(spark, sample_dir):
    _, exact_rows = query_duckdb(
        sample_dir,
        expand_includes("""
            SELECT ['month_channel', 'month', 'channel', 'all'][1 + grouping(month, channel)],
                   month, channel,
                   count(*), count(DISTINCT session_id_clean), count(DISTINCT customer_id_clean)
            FROM (SELECT *, date_trunc('month', event_ts_dt)::DATE AS month,
                         sales_channel_id_clean AS channel
                  FROM {{silver_web_events}} WHERE event_ts_dt IS NOT NULL)
            GROUP BY CUBE (month, channel)"""),
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(web.approx_visitor_reach(spark, sample_dir))
    }
    assert set(estimates) == {row[:3] for row in exact_rows}
    for row in exact_rows:
        event_count, *distinct_counts = estimates[row[:3]]
        assert event_count == row[3]
        for estimate, exact_count in zip(distinct_counts, row[4:]):
            assert abs(estimate - exact_count) <= (
                max(0.03 * exact_count, 1) if exact_count else 0
            )


def test_reach_is_empty_without_event_timestamps(spark):
    assert visitors.estimate_reach(
        silver(spark, "fact_web_events", {"session_id": "s"})
    ).isEmpty()


def test_delay_percentiles_are_observed_values_within_rank_error(spark, sample_dir):
    _, lanes = query_duckdb(
        sample_dir,
        expand_includes("""
            SELECT ifnull(carrier, 'UNKNOWN'), ifnull(warehouse_id_clean, 'UNKNOWN'),
                   list_sort(list((epoch_us(actual_dt) - epoch_us(promised_dt)) / 3600e6))
            FROM {{silver_shipments}}
            WHERE actual_dt IS NOT NULL AND promised_dt IS NOT NULL
            GROUP BY ALL"""),
    )
    stats_by_lane = {
        row[:2]: row[2:]
        for row in collect_tuples(delivery.approx_delay_percentiles(spark, sample_dir))
    }
    assert len(stats_by_lane) == len(lanes)
    for carrier, warehouse, delay_hours in lanes:
        shipment_count, max_delay, *percentiles = stats_by_lane[carrier, warehouse]
        assert (shipment_count, max_delay) == (len(delay_hours), delay_hours[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in delay_hours
            assert bisect_left(delay_hours, value) / shipment_count <= quantile + 0.001
            assert bisect_right(delay_hours, value) / shipment_count >= quantile - 0.001


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    session_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 < 5 THEN 'percent' "
    session_expr += "WHEN id % 300 = 5 THEN 'too rare' ELSE string(id) END"
    events_df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        f"{session_expr} AS session_id_clean",
        "IF(id < 10, 'only', NULL) AS customer_id_clean",
        "string(id) AS product_id_clean",
        "string(NULL) AS campaign_id_clean",
    )
    estimates = {
        row[:2]: row[2:] for row in collect_tuples(visitors.heavy_hitters(events_df))
    }
    assert set(estimates) == {
        ("session", "third"),
        ("session", "percent"),
        ("customer", "only"),
    }
    assert estimates["customer", "only"] == (10, 10)
    for session_id, exact_count in (("third", 100_000), ("percent", 3_000)):
        estimate, total = estimates["session", session_id]
        assert total == 300_000 and abs(estimate - exact_count) <= 0.0025 * total


def test_resolve_identities_links_sessions_and_customers_transitively(spark):
    edges = [
        ("s1", "d"),
        ("s1", "c"),
        ("s2", "c"),
        ("s2", "b"),
        ("s3", "b"),
        ("s3", " a "),
        ("s4", "d"),
    ]
    edges += [
        ("s1", None),
        ("s1", "null"),
        ("s1", "c"),
        ("a", "s1"),
        ("alone", None),
        (None, "z"),
    ]
    events_df = silver(
        spark,
        "fact_web_events",
        *({"session_id": s, "customer_id": c} for s, c in edges),
    )
    assert_same_rows(
        visitors.resolve_identities(events_df),
        [
            ("s1", "a", 4, 4, 2),
            ("s2", "a", 4, 4, 0),
            ("s3", "a", 4, 4, 0),
            ("s4", "a", 4, 4, 0),
            ("a", "s1", 1, 1, 0),
        ],
    )


def test_visitor_identity_groups_match_recursive_cte(spark, messy_dir):
    _, expected = query_duckdb(
        messy_dir,
        expand_includes("""
            WITH RECURSIVE seen AS MATERIALIZED (
                SELECT session_id_clean AS s, customer_id_clean AS c FROM {{silver_web_events}}
            ), links AS (SELECT DISTINCT * FROM seen WHERE s IS NOT NULL AND c IS NOT NULL),
            reached(c, other) AS (
                SELECT c, c FROM links
                UNION
                SELECT reached.c, far.c
                FROM reached JOIN links near ON near.c = other JOIN links far ON far.s = near.s
            ), sessions AS (
                SELECT s, min(other) AS visitor, count(DISTINCT other) AS customers
                FROM links JOIN reached USING (c) GROUP BY s
            )
            SELECT s, visitor, count(*) OVER (PARTITION BY visitor), customers,
                   (SELECT count(*) FROM seen WHERE seen.s = sessions.s AND c IS NULL)
            FROM sessions"""),
    )
    assert_same_rows(web.visitor_identity_groups(spark, messy_dir), expected)
