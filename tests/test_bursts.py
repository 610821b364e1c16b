"""Test that hot-key bursts are split across tasks without changing temporal operator results."""

import random
from datetime import datetime, timedelta

import pytest

from tallyhouse.operators.asof import join_latest, join_nearest
from tallyhouse.operators.bursts import compute_burst_boundaries, bucket_index_sql
from tallyhouse.operators.lookback import compute_lookback_totals
from tallyhouse.operators.sequences import with_next_value
from tests.support import assert_same_rows, at, make_df

EVENT_SCHEMA = "key string, time timestamp_ntz"
EVENT_VALUE_SCHEMA = f"{EVENT_SCHEMA}, value long"
HOUR = timedelta(hours=1)


def generate_bursty_events(seed: int) -> list[tuple]:
    """Generate two bursts exactly two days apart plus sparse events, skewed toward one key."""
    rng = random.Random(seed)
    times = [
        at(days=rng.choice([1, 3]), milliseconds=rng.randrange(400)) for _ in range(500)
    ]
    times += [at(hours=rng.randrange(24 * 6)) for _ in range(60)]
    return sorted(
        {(rng.choice(["hot", "hot", "hot", "other"]), time) for time in times}
    )


def generate_bursty_events_with_values(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(*event, rng.randrange(1000)) for event in generate_bursty_events(seed)]


@pytest.mark.parametrize(
    "start", [at(), datetime(1960, 5, 1)], ids=["recent", "before 1970"]
)
def test_burst_buckets_do_not_exceed_average_partition_size(spark, start):
    burst_times = [start + timedelta(microseconds=step) for step in range(4000)]
    sparse_times = [start + step * HOUR for step in range(1, 2001)]
    events_df = make_df(
        spark, EVENT_SCHEMA, [("hot", time) for time in burst_times + sparse_times]
    )
    bucket_expr = bucket_index_sql(
        "time", compute_burst_boundaries(events_df, "time", HOUR)
    )
    buckets_df = events_df.selectExpr(
        "date(time) AS day", "hour(time) AS hour", f"{bucket_expr} AS part"
    )
    max_bucket_size = (
        buckets_df.groupBy(buckets_df.columns)
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    assert max_bucket_size <= 6000 / int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("times", [[], [None], [at(hours=step) for step in range(500)]])
def test_returns_no_boundaries_without_bursts(spark, times):
    assert (
        compute_burst_boundaries(
            make_df(spark, EVENT_SCHEMA, [("a", time) for time in times]), "time", HOUR
        )
        == []
    )


def test_next_value_crosses_bucket_boundaries(spark):
    rows = sorted(
        {*generate_bursty_events_with_values(1), *generate_bursty_events_with_values(2)}
    )
    expected = [
        (*row, next_row[2] if next_row[0] == row[0] else None)
        for row, next_row in zip(rows, [*rows[1:], (None,)])
    ]
    assert_same_rows(
        with_next_value(
            make_df(spark, EVENT_VALUE_SCHEMA, rows), "key", "time", "value"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "step", [1, 40], ids=["dense history", "parts without entries"]
)
def test_asof_joins_match_across_bucket_boundaries(spark, step):
    points = generate_bursty_events(3)
    history = generate_bursty_events_with_values(4)[::step]
    expected_latest, expected_nearest = [], []
    for key, time in points:
        key_history = [
            (event_time, value)
            for event_key, event_time, value in history
            if event_key == key
        ]
        prior_entries = [entry for entry in key_history if entry[0] <= time]
        expected_latest.append(
            (key, time, max(prior_entries)[1] if prior_entries else None)
        )
        expected_nearest.append(
            (
                key,
                time,
                min(
                    (abs(event_time - time), value) for event_time, value in key_history
                )[1],
            )
        )
    inputs = (
        make_df(spark, EVENT_SCHEMA, points),
        make_df(spark, EVENT_VALUE_SCHEMA, history),
        ["key"],
        "time",
        "value",
    )
    assert_same_rows(join_latest(*inputs), expected_latest)
    assert_same_rows(join_nearest(*inputs).drop("gap_seconds"), expected_nearest)


def test_lookback_windows_can_start_and_end_inside_bursts(spark):
    points = generate_bursty_events(5)
    events = generate_bursty_events_with_values(6)
    expected = []
    for key, time in points:
        start = time - timedelta(days=2)
        if values := [
            value
            for event_key, event_time, value in events
            if event_key == key and start <= event_time < time
        ]:
            expected.append((key, time, sum(values), max(values)))
    inputs = (
        make_df(spark, EVENT_SCHEMA, points),
        make_df(spark, EVENT_VALUE_SCHEMA, events),
        "key",
        "time",
    )
    assert_same_rows(
        compute_lookback_totals(*inputs, 2, {"total": "value"}, {"peak": "value"}),
        expected,
    )
