"""Test reports against hand-calculated results using small synthetic raw datasets."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.cli import available_reports
from tallyhouse.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, write_raw

DAY = date(2025, 1, 1)
DIMENSIONS = {
    "dim_product": [
        {"product_id": "P1", "product_type": "Speaker"},
        {"product_id": "P2", "product_type": "Earbuds"},
    ],
    "dim_sales_channel": [
        {"sales_channel_id": "C1", "channel_name": "Web"},
        {"sales_channel_id": "C2", "channel_name": "Web"},
    ],
    "dim_device": [
        {"device_id": "d1", "product_id": "P1"},
        {"device_id": "d2", "product_id": "P1"},
        {"device_id": "d3", "product_id": "P2"},
    ],
}


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


class ReportHarness:
    """Build raw test tables and run reports against them by name."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.orders = []
        self.shipments = []

    def sell(
        self, price=10, day=DAY, late_by=None, carrier="A", cost=None, **overrides
    ) -> None:
        """Add an order line, plus a shipment due on ``day`` if ``late_by`` (days) is not None."""
        line = {
            "order_id": f"ORD-{len(self.orders)}",
            "product_id": "P1",
            "units_sold": "1",
        }
        line |= {
            "order_date": day and str(day),
            "net_unit_price": str(price),
            **overrides,
        }
        self.orders.append(line)
        if late_by is not None:
            self.shipments += table(
                "source_row order_id carrier warehouse_id shipping_cost "
                "promised_delivery_date actual_delivery_date",
                (len(self.orders), line["order_id"], carrier, "W", cost)
                + (str(day), str(day + timedelta(late_by))),
            )

    def report(self, name: str, **tables: list[dict]):
        tables |= DIMENSIONS | {
            "fact_orders": self.orders,
            "fact_shipments": self.shipments,
        }
        for source in SCHEMAS:
            write_raw(self.folder / f"{source}.parquet", source, tables.get(source, []))
        return available_reports()[name](self.spark, str(self.folder))


@pytest.fixture
def books(spark, tmp_path) -> ReportHarness:
    return ReportHarness(spark, tmp_path)


def make_funnel_events(*sessions: tuple[str, str, int]) -> list[dict]:
    """Build one session per (channel, product, depth) with the first ``depth`` funnel events."""
    return table(
        "session_id event_ts sales_channel_id product_id event_type",
        *(
            (str(session_id), str(DAY), channel, product, stage)
            for session_id, (channel, product, depth) in enumerate(sessions)
            for stage in ("product_view", "add_to_cart", "purchase")[:depth]
        ),
    )


def test_daily_kpis_count_distinct_orders_and_compute_rates_over_order_lines(books):
    books.sell(10, late_by=3, order_id="twice", return_flag=1)
    books.sell(5, order_id="twice")
    books.sell(1, late_by=-2)
    books.sell(2)
    books.sell(99, day=None)
    expected = (DAY, 3, 18.0, Decimal("0.2500"), Decimal("0.5000"), Decimal("1.33"))
    assert_same_rows(books.report("kpi_daily"), [expected])


def test_trailing_window_spans_28_days(books):
    days = [DAY + timedelta(offset) for offset in (0, 27, 28, 84)]
    books.sell(1, days[0], late_by=1, order_id="again", return_flag=1)
    books.sell(10, days[1], order_id="again")
    books.sell(100, days[2])
    books.sell(1_000, days[3])
    assert_same_rows(
        books.report("kpi_trailing_trend"),
        [
            (days[0], 1, 1.0, 1.0, 0.0, None),
            (days[1], 1, 11.0, 0.5, 0.0, None),
            (days[2], 2, 110.0, 0.0, 0.5, 0.0),
            (days[3], 1, 1_000.0, 0.0, 1.0, None),
        ],
    )


def test_lane_streak_ends_on_missing_month_or_average_late_rate(books):
    for month in range(1, 7):
        books.sell(day=date(2025, month, 9), carrier="B", late_by=int(month == 5))
        if month != 3:
            books.sell(day=date(2025, month, 9), carrier="A", late_by=1)
    expected = ("A", "W", date(2025, 1, 1), date(2025, 2, 1), 2, 2, 2)
    assert_same_rows(books.report("repeat_offender_lanes"), [expected])


def test_carriers_with_equal_late_rates_share_a_rank(books):
    for carrier, late_by, cost in [
        ("A", 4, "$6"),
        ("A", 0, "2"),
        ("B", 1, None),
        ("B", -1, None),
    ]:
        books.sell(carrier=carrier, late_by=late_by, cost=cost)
    books.sell(carrier="C", late_by=0, cost="1")
    books.sell()
    assert_same_rows(
        books.report("carrier_delivery_scorecard"),
        [
            ("A", 2, 2, 1, 0.5, 4.0, 4.0, 1),
            ("B", 2, 2, 1, 0.5, 1.0, None, 1),
            ("C", 1, 1, 0, 0.0, None, 1.0, 3),
            ("UNKNOWN", 1, 0, 0, None, None, None, None),
        ],
    )


def test_late_return_lift_excludes_unshipped_orders(books):
    for late_by, returned in [
        (1, 1),
        (1, 0),
        (0, 1),
        (0, 0),
        (0, None),
        (0, 0),
        (None, 1),
    ]:
        books.sell(7, late_by=late_by, return_flag=returned)
    books.sell(late_by=0, product_id="P2")
    assert_same_rows(
        books.report("late_return_lift"),
        [
            ("Speaker", 2, 4, 0.5, 0.25, 2.0, 7.0),
            ("Earbuds", 0, 1, None, 0.0, None, 0.0),
        ],
    )


def test_returns_group_by_channel_name_and_roll_up_to_product_type(books):
    books.sell(sales_channel_id="C1", return_flag=1)
    books.sell(sales_channel_id="C2")
    books.sell(late_by=2, return_flag=1)
    assert_same_rows(
        books.report("returns_by_segment"),
        [
            ("segment", "Speaker", "Web", 0, 2, 1, Decimal("0.5000")),
            ("segment", "Speaker", None, 1, 1, 1, Decimal("1.0000")),
            ("product_type", "Speaker", None, None, 3, 2, Decimal("0.6667")),
        ],
    )


def test_executive_scorecard_computes_expected_metrics(books):
    for price, late_by in [(10, 1), (20, 0), (30, None), (40, None)]:
        books.sell(price, late_by=late_by, return_flag=int(price > 20))
    scorecard_df = books.report(
        "executive_scorecard",
        fact_web_events=make_funnel_events(("C1", "P1", 2), *[("C1", "P1", 1)] * 4),
        fact_campaign_performance=table(
            "spend attributed_revenue", ("$8", 20.0), ("free", 4.0)
        ),
        fact_demand_forecast_vs_actual=table(
            "region forecast_units actual_units",
            ("EU", 9, "10"),
            ("EU", 9, "10"),
            ("NA", 5, "10"),
        ),
    )
    sales = dict(
        revenue=100.0,
        orders=4.0,
        late_shipments=1.0,
        on_time_rate=0.75,
        return_rate=0.5,
    )
    others = dict(
        pv_to_atc_rate=0.2, spend=8.0, attributed_revenue=24.0, roas=3.0, mape=0.3
    )
    assert_same_rows(scorecard_df, (sales | others).items())


def test_reconciliation_keeps_unmatched_campaigns_from_both_sources(books):
    for price, campaign in [(30, "both"), (10, " both"), (5, "booked"), (1, None)]:
        books.sell(price, attributed_campaign_id=campaign)
    ads = table(
        "campaign_id spend attributed_revenue",
        ("both\t", "$8", 60.0),
        ("ads", "2", None),
    )
    assert_same_rows(
        books.report("attribution_reconciliation", fact_campaign_performance=ads),
        [
            ("both", 8.0, 60.0, 40.0, 2, 1.5, 5.0),
            ("booked", 0.0, 0.0, 5.0, 1, 0.0, None),
            ("ads", 2.0, 0.0, 0.0, 0, None, 0.0),
        ],
    )


def test_device_with_successful_retry_is_not_counted_as_stuck(books):
    attempts = [
        ("d1", "2.0", 0),
        ("D1", "2.0", 1),
        ("d2", "2.0", None),
        ("d2", "2.0", 0),
    ]
    updates = table(
        "device_id firmware_version success_flag", *attempts, (None, "2.0", 0)
    )
    assert_same_rows(
        books.report("firmware_update_success", fact_firmware_updates=updates),
        [("2.0", "Speaker", 4, 1, 0.25, 2, 1), ("2.0", None, 1, 0, 0.0, 0, 0)],
    )


def test_forecast_bias_normalizes_month_formats(books):
    rows = [
        ("2025-03", 15, "10"),
        ("2025/03", 27, "30"),
        ("2025-03", 5, "0"),
        ("soon", 1, "2"),
    ]
    forecasts = table("month forecast_units actual_units", *rows)
    assert_same_rows(
        books.report(
            "forecast_bias_by_version", fact_demand_forecast_vs_actual=forecasts
        ),
        [
            (date(2025, 3, 1), None, None, 2, 0.3, 0.2, 0.05),
            (None, None, None, 1, 0.5, 0.5, -0.5),
        ],
    )


def test_quality_includes_product_types_with_only_telemetry_or_only_claims(books):
    for _ in range(3):
        books.sell(product_id="P2")
    readings = [("d1", 1, 4), ("D2", 0, None), ("d2", None, 1)]
    quality_df = books.report(
        "quality_by_product_type",
        fact_device_telemetry=table("device_id crash_flag bt_disconnects", *readings),
        fact_warranty_claims=table(
            "device_id warranty_approved", ("d3", 1), ("d3", None)
        ),
    )
    assert_same_rows(
        quality_df,
        [
            ("Speaker", 3, 0.5, 2.5, 0, 0, None),
            ("Earbuds", 0, None, None, 2, 1, Decimal("666.67")),
        ],
    )


def test_funnel_segment_rates_are_ratios_of_sums(books):
    events = make_funnel_events(("C1", "P1", 3), ("C2", "P1", 2), ("C2", "P2", 1))
    assert_same_rows(
        books.report("funnel_by_segment", fact_web_events=events),
        [
            ("channel", "Web", 3, 2, 1, Decimal("0.6667"), Decimal("0.5000")),
            ("product_type", "Speaker", 2, 2, 1, Decimal("1.0000"), Decimal("0.5000")),
            ("product_type", "Earbuds", 1, 0, 0, Decimal("0.0000"), None),
        ],
    )


def test_expected_channel_rate_is_weighted_by_product_mix(books):
    events = make_funnel_events(
        ("C1", "P1", 2), ("C2", "P1", 1), *[("C1", "P2", 1)] * 3
    )
    assert_same_rows(
        books.report("funnel_channel_gaps", fact_web_events=events),
        [("C1", "Web", 4, 1, 0.25, 0.125, -0.5), ("C2", "Web", 1, 0, 0.0, 0.5, 0.5)],
    )


def test_relationship_audit_counts_null_and_orphaned_foreign_keys_after_cleaning(books):
    readings = table("device_id", (" D1",), ("d2",), ("None",), ("stranger",))
    audit_df = books.report("relationship_audit", fact_device_telemetry=readings)
    assert_same_rows(
        audit_df.filter("child_rows > 0"),
        [
            ("fact_device_telemetry", "device_id", "dim_device", 4, 1, 1, 0.5),
            ("dim_device", "product_id", "dim_product", 3, 0, 0, 0.0),
        ],
    )


def test_duplicate_key_audit_distinguishes_exact_and_conflicting_duplicates(books):
    for order_id, price in [
        ("copy", 1),
        (" copy", 1),
        ("clash", 1),
        ("clash", 2),
        ("clash", 2),
    ]:
        books.sell(
            price, order_id=order_id, load_date=DAY + timedelta(len(books.orders))
        )
    for order_id in ("single", "null", "null"):
        books.sell(order_id=order_id)
    assert_same_rows(
        books.report("duplicate_key_audit"),
        [("fact_orders", "copy", 2, 1), ("fact_orders", "clash", 3, 2)],
    )
