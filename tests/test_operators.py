"""Compare the generic operators with brute-force results on random data with skew, ties and nulls."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tallyhouse.operators.asof import join_latest, join_nearest
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.lookback import compute_lookback_totals
from tallyhouse.operators.lookup import hot_key_shares, lookup
from tallyhouse.operators.ranking import exact_median, get_top_rows
from tallyhouse.operators.runs import merge_runs
from tallyhouse.operators.sequences import with_next_value
from tallyhouse.runtime import session_settings
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    get_physical_plan,
    collect_tuples,
    disable_broadcast_joins,
    written_plans,
)

EVENT_SCHEMA = "key string, time timestamp_ntz"


def generate_random_events(seed: int, count: int, days: int = 4) -> list[tuple]:
    """Generate distinct (key, time) pairs on a 15-minute grid to make ties and boundaries common."""
    rng = random.Random(seed)
    keys = ["hot"] * 6 + [f"k{i}" for i in range(11)] + [None]
    events = [
        (rng.choice(keys), at(minutes=15 * rng.randrange(96 * days)))
        for _ in range(count)
    ]
    return list(dict.fromkeys([*events, ("hot", None), (None, None)]))


def known(events: list[tuple]) -> list[tuple]:
    return [event for event in events if None not in event[:2]]


@pytest.fixture
def skewed_facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 30_000, numPartitions=32).selectExpr("id AS fact", key_expr)


def test_hot_keys_include_null(skewed_facts):
    shares = hot_key_shares(skewed_facts, ["key"], 0.05)
    assert list(shares.values()) == pytest.approx([1 / 3, 1 / 3])


def test_hot_keys_include_all_keys_above_threshold(spark):
    facts_df = spark.range(3_000).selectExpr("id % 1500 AS key")
    assert len(hot_key_shares(facts_df, ["key"], 1 / 2_000)) == 1_500


def test_lookup_salts_hot_keys_and_matches_left_join(spark, skewed_facts):
    lookup_df = (
        spark.range(20_000).selectExpr("id % 10000 AS key").groupBy("key").count()
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with disable_broadcast_joins(spark), session_settings(spark, no_coalesce_conf):
        joined_df = lookup(skewed_facts, lookup_df, ["key"])
        rows = collect_tuples(joined_df.selectExpr("*", "spark_partition_id()"))
    expected_df = skewed_facts.join(lookup_df, "key", "left").select(
        "fact", "key", "count"
    )
    assert Counter(row[:3] for row in rows) == Counter(collect_tuples(expected_df))
    assert max(Counter(row[3] for row in rows).values()) < len(rows) / 4


def test_lookup_caches_hot_keys_for_stored_table(
    spark, skewed_facts, tmp_path, monkeypatch
):
    path = str(tmp_path / "facts")
    lookup_df = spark.range(9).toDF("key")
    skewed_facts.coalesce(1).write.parquet(path)
    with disable_broadcast_joins(spark):
        lookup(spark.read.parquet(path), lookup_df, ["key"])
        monkeypatch.delattr("tallyhouse.operators.lookup.hot_key_shares")
        assert "_salt" in get_physical_plan(
            lookup(spark.read.parquet(path), lookup_df, ["key"])
        )


def test_lookup_broadcasts_small_table_without_salting(spark, skewed_facts):
    plan = get_physical_plan(lookup(skewed_facts, spark.range(10).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("tolerance", [None, timedelta(hours=2)])
def test_as_of_joins(spark, tolerance):
    points = generate_random_events(1, 500)
    history = [
        (*event, i * 37 % 101) for i, event in enumerate(generate_random_events(2, 250))
    ]

    def find_candidates(key, time) -> list[tuple]:
        matches = [
            (time - t, v) for k, t, v in known(history) if k == key and time is not None
        ]
        return [
            (age, v) for age, v in matches if tolerance is None or abs(age) <= tolerance
        ]

    expected_latest, expected_nearest = [], []
    for point in points:
        preceding = [
            (age, v) for age, v in find_candidates(*point) if age >= timedelta(0)
        ]
        gaps = [(abs(age).total_seconds(), v) for age, v in find_candidates(*point)]
        expected_latest.append((*point, min(preceding, default=(None, None))[1]))
        expected_nearest.append((*point, *reversed(min(gaps, default=(None, None)))))

    inputs = (
        make_df(spark, EVENT_SCHEMA, points),
        make_df(spark, f"{EVENT_SCHEMA}, value int", history),
    )
    assert_same_rows(
        join_latest(*inputs, ["key"], "time", "value", tolerance), expected_latest
    )
    assert_same_rows(
        join_nearest(*inputs, ["key"], "time", "value", tolerance), expected_nearest
    )


@pytest.mark.parametrize("days", [1, 7, 30])
def test_lookback_totals(spark, days):
    points = generate_random_events(3, 200, days=2 * days + 1)
    events = [
        (*event, i % 17)
        for i, event in enumerate(generate_random_events(4, 900, 2 * days + 1) * 2)
    ]
    events += [
        (key, time - timedelta(lag), 99)
        for key, time in known(points)[:9]
        for lag in (0, days)
    ]
    expected = []
    for key, time in known(points):
        values = [
            v
            for k, t, v in known(events)
            if k == key and time - timedelta(days) <= t < time
        ]
        expected += [(key, time, sum(values), max(values))] if values else []

    inputs = (
        make_df(spark, EVENT_SCHEMA, points * 2),
        make_df(spark, f"{EVENT_SCHEMA}, value int", events),
    )
    totals_df = compute_lookback_totals(
        *inputs, "key", "time", days, {"total": "value"}, {"most": "value"}
    )
    assert_same_rows(totals_df, expected)


def test_lookback_totals_avoid_broadcast_joins(spark):
    points_df = make_df(spark, EVENT_SCHEMA, [("a", at(days=20)), ("b", at(days=20))])
    events_df = make_df(
        spark, EVENT_SCHEMA, [("a", at(hours=hour)) for hour in range(5)]
    )
    with written_plans() as plans:
        totals_df = compute_lookback_totals(
            points_df, events_df, "key", "time", 30, {"events": "1"}, {}
        )
    assert "Broadcast" not in "".join([*plans, get_physical_plan(totals_df)])
    assert collect_tuples(totals_df) == [("a", at(days=20), 5)]


def test_merge_runs_handles_multi_day_and_nested_intervals(spark):
    gap, rng = timedelta(minutes=30), random.Random(5)
    durations = [timedelta(0)] * 30 + [timedelta(hours=1), timedelta(hours=30)]
    intervals = [
        (k, t, t + rng.choice(durations), 1)
        for k, t in known(generate_random_events(6, 600, 8))
    ]
    expected = []
    for key, start, end, event_count in sorted(intervals):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            event_count = event_count + prev_count
        expected.append((key, start, end, event_count))

    schema = "key string, first_dt timestamp_ntz, last_dt timestamp_ntz, events bigint"
    assert_same_rows(
        merge_runs(make_df(spark, schema, intervals), "key", gap), expected
    )


def test_merge_runs_merges_burst_with_inclusive_gap_boundary(spark):
    gap = timedelta(seconds=1)
    microsecond = timedelta(microseconds=1)
    start = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    burst = [start + i * microsecond for i in range(2_000)]
    after_gap = burst[-1] + gap + microsecond
    intervals = [("hot", time, time, 1) for time in [start - gap, *burst, after_gap]]
    events_df = make_df(
        spark,
        "key string, first_dt timestamp_ntz, last_dt timestamp_ntz, events long",
        intervals,
    )
    expected = [
        ("hot", start - gap, burst[-1], 2_001),
        ("hot", after_gap, after_gap, 1),
    ]
    assert_same_rows(merge_runs(events_df, "key", gap), expected)


def test_with_next_value_orders_by_time_then_value(spark):
    rows = [
        (*event, value)
        for value in "ab"
        for event in known(generate_random_events(ord(value), 150))
    ]
    sorted_rows = sorted(rows)
    expected = [
        (*row, next_row[2] if next_row[0] == row[0] else None)
        for row, next_row in zip(sorted_rows, [*sorted_rows[1:], (None,)])
    ]
    events_df = make_df(spark, f"{EVENT_SCHEMA}, value string", rows)
    assert_same_rows(with_next_value(events_df, "key", "time", "value"), expected)


def test_exact_medians(spark):
    rng = random.Random(8)
    groups = {
        "one": [4.5],
        "far apart": [-1e9, 3.0],
        "all equal": [2.0] * 6,
        "one band": [1000 + rng.random() / 100 for _ in range(200)],
        "with ties": [float(rng.randrange(-5, 9)) for _ in range(501)],
        None: [rng.lognormvariate(3, 3) for _ in range(1000)],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    assert_same_rows(
        exact_median(make_df(spark, "name string, x double", rows), ["name"], "x"),
        [
            (group, len(values), statistics.median(values))
            for group, values in groups.items()
        ],
    )


def test_top_rows_sort_nulls_last_and_break_ties(spark):
    rows = [(None, "a"), (1, None), (1, "b"), (1, "B"), (2, "z")]
    top_df = get_top_rows(
        make_df(spark, "score int, name string", rows), ["score"], ["name"], 4
    )
    assert collect_tuples(top_df) == [(2, "z"), (1, "B"), (1, "b"), (1, None)]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(9)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(800, 990)),
    ]
    edges += [(rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(220)]

    neighbours, roots = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])

    edges_df = make_df(
        spark,
        "a int, b int",
        [*edges, *edges[:9], (5, None), (None, None), (1500, 1500)],
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(find_connected_components(edges_df, "a", "b"), expected)
