"""Tests for business rules, using synthetic datasets small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.models import (
    delivery,
    devices,
    forecasts,
    fulfillment,
    funnel,
    integrity,
    marketing,
    quality,
    sales,
)
from tallyhouse.operators.cleaning import MissingColumnError
from tests.support import assert_same_rows, silver, collect_tuples

DAY = date(2025, 1, 1)


@pytest.fixture(scope="module")
def products(spark):
    return silver(
        spark, "dim_product", *({"product_id": p, "product_type": p * 2} for p in "PQ")
    )


@pytest.fixture(scope="module")
def channels(spark):
    return silver(
        spark, "dim_sales_channel", {"sales_channel_id": "C", "channel_name": "Web"}
    )


def session(session_id: str, *event_types: str, **overrides: str) -> list[dict]:
    defaults = {
        "event_id": "E",
        "event_ts": str(DAY),
        "product_id": "P",
        "sales_channel_id": "C",
    }
    return [
        {**defaults, "session_id": session_id, "event_type": t, **overrides}
        for t in event_types
    ]


def test_shipment_rollup_aggregates_columns_independently(spark):
    rows = [
        (3, None, None, None),
        (1, "A", "2025-01-09", "$10"),
        (2, "B", "2025-01-05", "20"),
    ]
    columns = ("source_row", "carrier", "actual_delivery_date", "shipping_cost")
    shipments = silver(
        spark, "fact_shipments", *(dict(zip(columns, row)) for row in rows)
    )
    rollup = fulfillment.shipment_rollup(shipments)
    assert collect_tuples(rollup, "carrier", "actual_dt", "shipping_cost_num") == [
        ("B", datetime(2025, 1, 9), 15.0)
    ]


def test_order_fulfillment_computes_lateness_and_revenue(spark):
    arrivals = {"late": "14:00", "early": "11:00", "exact": "12:00", None: "23:00"}
    shipments = (
        {
            "source_row": position,
            "order_id": order,
            "promised_delivery_date": "2025-01-05 12:00",
            "actual_delivery_date": f"1/5/2025 {time}",
        }
        for position, (order, time) in enumerate(arrivals.items())
    )
    orders = [
        {"order_id": order, "units_sold": "2", "net_unit_price": "5"}
        for order in arrivals
    ]
    order_lines = fulfillment.order_fulfillment(
        silver(
            spark,
            "fact_orders",
            *orders,
            {"order_id": "unshipped", "net_unit_price": "10"},
        ),
        silver(spark, "fact_shipments", *shipments),
    )
    assert_same_rows(
        order_lines.select("order_id", "is_late", "days_late", "revenue"),
        [
            ("late", 1, 0, 10.0),
            ("early", 0, -1, 10.0),
            ("exact", 0, 0, 10.0),
            (None, 0, None, 10.0),
            ("unshipped", 0, None, 0.0),
        ],
    )
    assert collect_tuples(delivery.shipping_sla(order_lines)) == [
        ("UNKNOWN", "UNKNOWN", 5, Decimal("0.2"), Decimal("-0.33"), 1)
    ]


def test_revenue_ties_are_unaffected_by_floating_point_error(spark, products, channels):
    # 3 * 109.6 is 328.79999999999995 as a double.
    rows = [("A", "3", "109.6"), ("B", "1", "328.8"), ("C", "3", "109.6")]
    columns = ("sales_channel_id", "units_sold", "net_unit_price")
    orders = silver(spark, "fact_orders", *(dict(zip(columns, row)) for row in rows))
    mix = sales.sales_mix(
        fulfillment.order_fulfillment(orders, silver(spark, "fact_shipments")),
        channels,
        products,
    )
    assert collect_tuples(sales.top_segments(mix), "sales_channel_id") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_strict_funnel_requires_prior_stages_unlike_event_funnel(
    spark, products, channels
):
    events = silver(
        spark,
        "fact_web_events",
        *session("full", "purchase", "add_to_cart", "product_view", "product_view"),
        *session("no view", "add_to_cart", "purchase"),
        *session("no cart", "product_view", "purchase"),
        *session("unknown product", "product_view", product_id="X"),
    )
    assert_same_rows(
        funnel.strict_funnel(events, products, channels),
        [
            (DAY, "C", "Web", "PP", 2, 1, 1, 0.5, 1.0),
            (DAY, "C", "Web", None, 1, 0, 0, 0.0, None),
        ],
    )
    assert_same_rows(
        funnel.event_funnel(events, products, channels),
        [(DAY, "C", "Web", "PP", 3, 2, 2 / 3, 1.5)],
    )


def test_sessions_split_at_midnight_in_strict_but_not_sequential_funnel(
    spark, products, channels
):
    events = silver(
        spark,
        "fact_web_events",
        *session("s", "add_to_cart", "purchase", event_ts="2024-12-31 23:00"),
        *session("s", "product_view", event_ts="2025-01-01 23:59:59.5"),
        *session("s", "add_to_cart", event_ts="2025-01-02 00:00:10"),
        *session("s", "search", event_ts="soon"),
    )
    daily = funnel.latest_funnel_rows(
        funnel.strict_funnel(events, products, channels), limit=3
    )
    assert collect_tuples(daily, "date", "add_to_cart") == [
        (None, 0),
        (date(2025, 1, 2), 0),
        (DAY, 0),
    ]
    assert collect_tuples(funnel.sequential_funnel(events)) == [
        ("C", 1, 1, 0, 10.5, None)
    ]


def test_strict_funnel_requires_session_id_column(spark, products, channels):
    events = silver(spark, "fact_web_events").drop("session_id", "session_id_clean")
    with pytest.raises(MissingColumnError, match="session_id"):
        funnel.strict_funnel(events, products, channels)


def test_duplicate_device_ids_do_not_fan_out_readings_or_claims(spark, products):
    dim_device = silver(
        spark,
        "dim_device",
        {"device_id": "DEV-1", "product_id": "Q"},
        {"device_id": "dev-1 ", "product_id": "P"},
    )
    readings = [
        ("2025-01-01", "30.11C"),
        ("2025-01-01", "30.12"),
        ("2025-01-02", "1e9"),
    ]
    telemetry = silver(
        spark,
        "fact_device_telemetry",
        *(
            dict(telemetry_id="T", device_id="Dev-1", telemetry_ts=t, temp_c=c)
            for t, c in readings
        ),
    )
    claims = silver(spark, "fact_warranty_claims", *[{"device_id": "dev-1"}] * 2)
    orders = silver(
        spark, "fact_orders", *({"order_id": o, "product_id": "P"} for o in "abcdd")
    )
    health = devices.health_daily(telemetry, dim_device, products)
    mart = quality.product_quality(health, claims, dim_device, products, orders)
    assert_same_rows(
        mart.select(
            "telemetry_rows", "avg_temp_c", "claims", "claim_rate_per_1k_orders"
        ),
        [(2, Decimal("30.12"), 2, Decimal("500.00")), (1, None, 2, Decimal("500.00"))],
    )


def test_marketing_rates_and_spend_threshold(spark):
    rows = [
        {
            "campaign_id": "small",
            "spend": spend,
            "attributed_revenue": revenue,
            "clicks": 0,
        }
        for spend, revenue in [("$10.50", 30.0), ("4.50", float("nan")), ("free", None)]
    ]
    rows += [{"campaign_id": "exactly", "region": "at 500", "spend": "0.1"}] * 5_000
    rows += [{"campaign_id": "above", "region": "NA", "spend": "500.01"}]
    performance = marketing.marketing_performance(
        silver(spark, "fact_campaign_performance", *rows), silver(spark, "dim_campaign")
    )
    top_by_roas = marketing.top_roas(performance, limit=1)
    assert collect_tuples(top_by_roas, "spend", "roas", "cvr") == [
        (15.0, Decimal(2), None)
    ]
    assert collect_tuples(marketing.best_campaigns(performance), "region") == [("NA",)]


def test_mape_uses_only_positive_integer_actuals(spark):
    rows = [
        ("2025-03", 90, actual) for actual in ("100.0", "0", "-5", "2.5", "abc", None)
    ]
    rows += [
        ("2025/03", 14540, "14446"),
        ("2025-04", 5, None),
        ("too large", 10**7, "1"),
    ]
    # The mean of 1/3 and 20003/30000 is exactly 0.50005.
    rows += [("tie", 2, "3"), ("tie", 9997, "30000")]
    columns = ("month", "forecast_units", "actual_units")
    df = silver(
        spark,
        "fact_demand_forecast_vs_actual",
        *(dict(zip(columns, row)) for row in rows),
    )
    assert dict(collect_tuples(forecasts.forecast_accuracy(df), "month", "mape")) == {
        "2025-03": Decimal("0.1"),
        "2025/03": Decimal("0.0065"),
        "2025-04": None,
        "too large": None,
        "tie": Decimal("0.5001"),
    }


def test_duplicate_order_ids_do_not_affect_orphan_rate(spark):
    shipments = silver(
        spark, "fact_shipments", *({"order_id": o} for o in ("ORD-1", "ORD1", None))
    )
    claims = silver(spark, "fact_warranty_claims")
    orders = silver(
        spark, "fact_orders", *({"order_id": o} for o in ("ORD-1", "ORD-1", None))
    )
    health = integrity.data_health(
        silver(spark, "fact_web_events", {}), shipments, claims, orders
    )
    assert collect_tuples(health) == [
        ("purchase_missing_order_rate", None),
        ("shipments_without_orders_rate", Decimal("0.6667")),
        ("warranty_without_orders_rate", None),
        ("web_customer_null_rate", Decimal(1)),
    ]
    repairs = integrity.suggest_order_id_repairs(
        integrity.orphan_rows(shipments, claims, orders), orders
    )
    assert collect_tuples(repairs) == [("fact_shipments", "ORD1", 1, "ORD-1")]
