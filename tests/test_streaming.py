"""Test that streaming jobs match batch results after late-arriving data, restarts and replays."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.models import devices, funnel, integrity
from tallyhouse.plans.layers import Layers
from tallyhouse.streaming.devices import CrashBursts, DeviceHealth
from tallyhouse.streaming.job import StreamJob, read_feed
from tallyhouse.streaming.orders import LateOrders
from tallyhouse.streaming.web import DailyFunnel, EventIngest, TrackingGaps
from tests.support import assert_same_rows, read_raw, collect_tuples, write_raw

EVENTS = "fact_web_events"
TELEMETRY = "fact_device_telemetry"


class StreamHarness:
    """Write test files to source directories and run streaming jobs on the available data."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def deliver(self, table: str, rows: list[dict], days_old: int = 0) -> None:
        self.files += 1
        path = self.folder / table / f"{self.files}.parquet"
        write_raw(path, table, rows)
        mtime = path.stat().st_mtime + self.files - days_old * 86_400
        os.utime(path, (mtime, mtime))

    def run(
        self, job_cls: type[StreamJob], tables: list[str], *static_dfs, fail_after=None
    ) -> StreamJob:
        class Job(job_cls):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                assert (
                    batch_id != fail_after
                ), "stopped before the checkpoint was written"

        job = Job(self.spark, str(self.folder / "job"), *static_dfs, partitions=2)
        streams = (
            read_feed(self.spark, str(self.folder / table), table, 1)
            for table in tables
        )
        job.start(*streams).awaitTermination()
        return job

    def run_with_a_replay(
        self, job_cls, table: str, rows: list[dict], *static_dfs
    ) -> StreamJob:
        for i in range(3):
            self.deliver(table, rows[i::3])
        with pytest.raises(StreamingQueryException, match="stopped before"):
            self.run(job_cls, [table], *static_dfs, fail_after=1)
        return self.run(job_cls, [table], *static_dfs)


@pytest.fixture
def feeds(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def test_ingest_deduplicates_events(spark, feeds, messy_dir):
    rows = read_raw(messy_dir, EVENTS)
    duplicates = [
        {**row, "load_date": datetime(2030, 1, 1).date()} for row in rows[:100]
    ]
    job = feeds.run_with_a_replay(EventIngest, EVENTS, rows + duplicates)
    expected_df = Layers(spark, messy_dir).table(EVENTS).drop("load_date").distinct()
    assert_same_rows(job.read().select(*expected_df.columns), expected_df)
    assert (
        sum(count for (count,) in collect_tuples(job.daily_counts(), "events"))
        == expected_df.count()
    )


def test_ingest_scales_task_count_with_batch_size(spark, feeds, tmp_path):
    events = [{"event_id": f"EVT-{i}", "event_ts": "2025-03-08"} for i in range(1_000)]
    feeds.deliver(EVENTS, events[:100])
    feeds.deliver(EVENTS, events)
    job = EventIngest(spark, str(tmp_path / "job"), partitions=2, task_bytes=20_000)
    job.start(read_feed(spark, str(tmp_path / EVENTS), EVENTS, 1)).awaitTermination()
    rows_per_file = collect_tuples(
        spark.read.parquet(job.path).groupBy("_metadata.file_path").count(), "count"
    )
    assert sum(count for (count,) in rows_per_file) == 1_000
    assert max(count for (count,) in rows_per_file) < 150


def test_daily_funnel_matches_batch(spark, feeds, messy_dir):
    events_df, *static_dfs = Layers(spark, messy_dir).tables(
        EVENTS, "dim_product", "dim_sales_channel"
    )
    job = feeds.run_with_a_replay(
        DailyFunnel, EVENTS, read_raw(messy_dir, EVENTS), *static_dfs
    )
    assert_same_rows(job.read(), funnel.strict_funnel(events_df, *static_dfs))


def test_tracking_gaps_match_batch(spark, feeds, messy_dir):
    job = feeds.run_with_a_replay(TrackingGaps, EVENTS, read_raw(messy_dir, EVENTS))
    assert_same_rows(
        job.read(), integrity.tracking_gaps(Layers(spark, messy_dir).table(EVENTS))
    )


def test_device_health_matches_batch(spark, feeds, messy_dir):
    telemetry_df, *static_dfs = Layers(spark, messy_dir).tables(
        TELEMETRY, "dim_device", "dim_product"
    )
    job = feeds.run_with_a_replay(
        DeviceHealth, TELEMETRY, read_raw(messy_dir, TELEMETRY), *static_dfs
    )
    assert_same_rows(job.read(), devices.health_daily(telemetry_df, *static_dfs))


def test_empty_batch_leaves_output_unchanged(spark, feeds, messy_dir):
    static_dfs = Layers(spark, messy_dir).tables("dim_product", "dim_sales_channel")
    for rows in ([], [{"event_type": "product_view"}], []):
        feeds.deliver(EVENTS, rows)
    assert collect_tuples(
        feeds.run(DailyFunnel, [EVENTS], *static_dfs).read(), "product_view"
    ) == [(1,)]


def test_processes_file_with_old_modification_time(feeds):
    for days_old in (0, 0, 30):
        feeds.deliver(EVENTS, [{"event_type": "purchase"}], days_old)
        job = feeds.run(TrackingGaps, [EVENTS])
    assert collect_tuples(job.read()) == [(None, 3, 3, 1.0, 1.0, 1)]


def test_late_orders_are_added_and_removed_as_updates_arrive(feeds):
    tables = ["fact_orders", "fact_shipments"]

    def make_shipment(
        source_row: int, order_id: str | None, carrier: str, promised_date: str
    ) -> dict:
        dates = {
            "promised_delivery_date": promised_date,
            "actual_delivery_date": "2025-02-03",
        }
        return {
            "source_row": source_row,
            "order_id": order_id,
            "carrier": carrier,
            **dates,
        }

    def make_order_line(order_id: str | None) -> dict:
        return {"order_id": order_id, "units_sold": "1", "net_unit_price": "10"}

    def run_and_collect() -> list[tuple]:
        late_df = feeds.run(LateOrders, tables).read()
        return sorted(
            collect_tuples(late_df, "order_id_clean", "carrier", "days_late", "revenue")
        )

    feeds.deliver("fact_orders", [make_order_line("A"), make_order_line(None)])
    feeds.deliver(
        "fact_shipments",
        [make_shipment(5, o, "First", "2025-01-31") for o in ("A", "B", "C", None)],
    )
    assert run_and_collect() == [("A", "First", 3, 10.0)]

    feeds.deliver("fact_orders", [make_order_line("B"), make_order_line("B")])
    feeds.deliver(
        "fact_shipments",
        [
            make_shipment(9, "A", "X", "2025-02-03"),
            make_shipment(1, "B", "X", "2025-02-02"),
        ],
    )
    with pytest.raises(StreamingQueryException, match="stopped before"):
        feeds.run(LateOrders, tables, fail_after=1)
    assert run_and_collect() == [("B", "First", 1, 20.0)]


def test_late_arriving_crash_merges_two_bursts(feeds):
    def make_crashes(device_id: str | None, *timestamps: str | None) -> list[dict]:
        return [
            {"device_id": device_id, "telemetry_ts": ts, "crash_flag": 1}
            for ts in timestamps
        ]

    first_burst = ("1/31/2025 23:10", "1/31/2025 23:30")
    second_burst = ("2/1/2025 0:30", "2/1/2025 0:45")
    ignored_rows = (
        make_crashes(None, *first_burst)
        + make_crashes("a", None, "soon")
        + make_crashes("lone", first_burst[0], second_burst[0])
    )
    feeds.deliver(
        TELEMETRY,
        make_crashes("a", *first_burst, *second_burst)
        + make_crashes("b", first_burst[0])
        + ignored_rows,
    )
    assert sorted(
        collect_tuples(feeds.run(CrashBursts, [TELEMETRY]).read(), "crashes")
    ) == [(2,), (2,)]

    feeds.deliver(
        TELEMETRY,
        make_crashes("A", "2025-02-01", *first_burst)
        + make_crashes("B ", first_burst[1]),
    )
    with pytest.raises(StreamingQueryException, match="stopped before"):
        feeds.run(CrashBursts, [TELEMETRY], fail_after=1)
    assert sorted(collect_tuples(feeds.run(CrashBursts, [TELEMETRY]).read())) == [
        ("a", datetime(2025, 1, 31, 23, 10), datetime(2025, 2, 1, 0, 45), 5),
        ("b", datetime(2025, 1, 31, 23, 10), datetime(2025, 1, 31, 23, 30), 2),
    ]
