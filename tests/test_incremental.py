"""Tests for incremental loads: parity with a full rebuild, idempotency and crash recovery."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.models.fulfillment import order_fulfillment
from tallyhouse.plans.incremental import (
    ChangedLoadError,
    IncrementalFulfillment,
    IncrementalFunnel,
)
from tallyhouse.sources.files import VersionLog
from tallyhouse.sources.segmented_table import SegmentedTable
from tests.support import assert_same_rows, silver, collect_tuples

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))


def list_files(directory: str) -> set[Path]:
    files = set(Path(directory).rglob("*.parquet"))
    assert files
    return files


def stop_before_the_manifest(log, text):
    raise InterruptedError


def test_compaction_preserves_rows_and_limits_segment_count(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").sum("amount").toDF("id", "amount").coalesce(1)

    table = SegmentedTable(spark, str(tmp_path), {"rows": sum_by_id}, fan_in=3)
    table.commit(0, rows=spark.range(20_000).selectExpr("id", "1L AS amount"))
    initial_files = list_files(f"{tmp_path}/rows/0")
    for batch_id in (1, 2, 2, 3, 1, 4, 5, 6, 7):
        table.commit(batch_id, rows=spark.range(2).selectExpr("id", "10L AS amount"))
    assert dict(collect_tuples(table.read().groupBy("amount").count())) == {
        1: 19_998,
        71: 2,
    }
    assert list_files(f"{tmp_path}/rows/0") == initial_files
    assert len(list(tmp_path.glob("rows/*"))) <= 5


def test_load_for_hot_key_writes_only_new_rows(spark, tmp_path):
    load_dates = [JANUARY] * 50 + [FEBRUARY] * 50 + [MARCH]
    orders = silver(
        spark, "fact_orders", *({"order_id": "hot", "load_date": d} for d in load_dates)
    )
    shipment = {"source_row": 1, "order_id": "hot", "carrier": "C", "load_date": MARCH}
    shipments = silver(spark, "fact_shipments", shipment)
    table = IncrementalFulfillment(spark, str(tmp_path))
    table.apply(str(FEBRUARY), orders, shipments)
    before = list_files(str(tmp_path))
    table.catch_up(orders, shipments)
    after = list_files(str(tmp_path))
    assert (
        before < after
        and sum(pq.read_metadata(f).num_rows for f in after - before) == 2
    )
    assert collect_tuples(table.read().groupBy("carrier").count()) == [("C", 101)]


def test_changing_applied_load_raises_error_with_load_date(spark, tmp_path):
    def make_orders(*rows):
        return silver(
            spark, "fact_orders", *({"order_id": o, "load_date": d} for o, d in rows)
        )

    table = IncrementalFulfillment(spark, str(tmp_path))
    shipments = silver(spark, "fact_shipments")
    first_order = ("A", FEBRUARY)
    table.catch_up(make_orders(first_order), shipments)
    for rows, checksums in [
        ([first_order, ("same day", FEBRUARY)], False),
        ([first_order, ("earlier day", JANUARY)], False),
        ([("replaced", FEBRUARY)], True),
    ]:
        with pytest.raises(ChangedLoadError, match=str(rows[-1][1])):
            table.catch_up(
                make_orders(*rows, ("C", MARCH)), shipments, checksums=checksums
            )
    table.catch_up(make_orders(("C", MARCH)), shipments)
    assert sorted(collect_tuples(table.read(), "order_id")) == [("A",), ("C",)]


def test_fulfillment_recovers_from_crash_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    order_rows = [
        ("old", JANUARY),
        ("updated", FEBRUARY),
        ("updated", FEBRUARY),
        ("bystander", FEBRUARY),
    ]
    order_rows += [
        (None, FEBRUARY),
        (None, MARCH),
        ("shipped first", APRIL),
        ("updated", APRIL),
    ]
    shipment_rows = [
        ("shipped first", JANUARY),
        ("updated", FEBRUARY),
        ("updated", MARCH),
        (None, MARCH),
    ]
    orders = silver(
        spark, "fact_orders", *({"order_id": o, "load_date": d} for o, d in order_rows)
    )
    shipments = silver(
        spark,
        "fact_shipments",
        *(
            dict(
                source_row=-n,
                order_id=o,
                load_date=d,
                carrier=f"C{n}",
                shipping_cost=str(n),
            )
            for n, (o, d) in enumerate(shipment_rows)
        ),
    )
    table = IncrementalFulfillment(spark, str(tmp_path))
    table.apply(str(FEBRUARY), orders, shipments)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionLog, "append", stop_before_the_manifest)
        table.catch_up(orders, shipments)

    restarted = IncrementalFulfillment(spark, str(tmp_path))
    restarted.catch_up(orders, shipments)
    restarted.apply(str(APRIL), orders, shipments)
    assert restarted.last_load() == str(APRIL)
    assert_same_rows(
        restarted.read().drop("last_load_date"), order_fulfillment(orders, shipments)
    )
    updated = restarted.read().filter("order_id = 'updated'")
    assert sorted(collect_tuples(updated, "last_load_date")) == [
        (MARCH,),
        (MARCH,),
        (APRIL,),
    ]


def test_late_arriving_events_rebuild_only_affected_partitions(spark, tmp_path):
    rows = [
        ("2025-01-01", "add_to_cart", JANUARY),
        ("2025-01-02", "product_view", JANUARY),
        ("unreadable", "product_view", JANUARY),
        ("2025-01-01", "product_view", MARCH),
        (None, "add_to_cart", MARCH),
    ]
    columns = ("event_ts", "event_type", "load_date")
    events = silver(
        spark, "fact_web_events", *(dict(zip(columns, row)) for row in rows)
    )
    dimensions = (silver(spark, "dim_product"), silver(spark, "dim_sales_channel"))
    table = IncrementalFunnel(spark, str(tmp_path), *dimensions)
    table.apply(str(FEBRUARY), events)
    unaffected_files = list_files(f"{table.path}/event_date=2025-01-02")

    table.catch_up(events)
    table.apply(str(MARCH), events)
    assert list_files(f"{table.path}/event_date=2025-01-02") == unaffected_files
    assert_same_rows(
        table.read().select("event_date", "product_view", "add_to_cart", "was_rebuilt"),
        [(JANUARY, 1, 1, 1), (date(2025, 1, 2), 1, 0, 0), (None, 1, 1, 1)],
    )
