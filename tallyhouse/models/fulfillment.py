"""Order lines joined to their shipments: the gold table behind all sales and delivery metrics."""

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import flag
from tallyhouse.functions.sql import named_columns
from tallyhouse.functions.timestamps import days_between
from tallyhouse.operators.cleaning import require_columns
from tallyhouse.operators.lookup import lookup

# Undelivered orders are not late, and early deliveries have negative days_late.
IS_LATE = flag("actual_dt > promised_dt")
DAYS_LATE = days_between("promised_dt", "actual_dt")
REVENUE = "coalesce(units_sold_num, 0) * coalesce(net_unit_price_num, 0)"
IS_RETURNED = "return_flag = 1"

_TIMESTAMP_COLUMNS = ("ship_dt", "promised_dt", "actual_dt")

# A parcel record as a partial aggregate, mergeable with other records or aggregates in any order.
# Carrier and warehouse are paired with source_row so that max() picks the last reported value.
_PARCEL_COLUMNS = {
    **{name: name for name in _TIMESTAMP_COLUMNS},
    "cost": "shipping_cost_num",
    "costs": "bigint(shipping_cost_num IS NOT NULL)",
    "last_carrier": "nvl2(carrier, struct(source_row, carrier), NULL)",
    "last_warehouse": "nvl2(warehouse_id_clean, struct(source_row, warehouse_id_clean), NULL)",
}
PARCEL_MERGE_AGGREGATES = {
    name: f"sum({name})" if name in ("cost", "costs") else f"max({name})"
    for name in _PARCEL_COLUMNS
}
SHIPMENT_SUMMARY = {
    **{name: name for name in _TIMESTAMP_COLUMNS},
    "shipping_cost_num": "try_divide(cost, costs)",
    "carrier": "last_carrier.carrier",
    "warehouse_id": "last_warehouse.warehouse_id_clean",
}


def parcels(shipments: DataFrame, **extra_columns: str) -> DataFrame:
    """Select the input columns for ``PARCEL_MERGE_AGGREGATES``, plus any SQL ``extra_columns``."""
    require_columns(shipments, ["source_row", "carrier"], "fact_shipments")
    return shipments.select(
        "order_id_clean", *named_columns(**_PARCEL_COLUMNS, **extra_columns)
    )


def shipment_rollup(shipments: DataFrame) -> DataFrame:
    """Aggregate parcel records to one row per order id.

    Each timestamp is its column's maximum, so the three may come from different parcels. Cost is
    averaged. Carrier and warehouse take the last reported non-null values.
    """
    merged = (
        parcels(shipments)
        .groupBy("order_id_clean")
        .agg(*named_columns(**PARCEL_MERGE_AGGREGATES))
    )
    return merged.select("order_id_clean", *named_columns(**SHIPMENT_SUMMARY))


def with_lateness(deliveries: DataFrame) -> DataFrame:
    """Add ``is_late`` and ``days_late``, derived from ``promised_dt`` and ``actual_dt``."""
    return deliveries.select("*", *named_columns(is_late=IS_LATE, days_late=DAYS_LATE))


def with_revenue(orders: DataFrame) -> DataFrame:
    """Add ``revenue`` as units times net price, treating null or unparseable values as 0."""
    require_columns(orders, ["units_sold_num", "net_unit_price_num"], "fact_orders")
    return orders.select("*", *named_columns(revenue=REVENUE))


def order_fulfillment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Add shipment summary, lateness and revenue, keeping exactly one row per order line."""
    enriched = lookup(orders, shipment_rollup(shipments), ["order_id_clean"])
    return with_revenue(with_lateness(enriched))
