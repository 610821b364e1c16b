"""Reports that materialize tables and return results from the written data.

Each writes to the given warehouse, or to a temporary one if none is given.
"""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import controls, warehouse_jobs
from tallyhouse.plans.incremental import (
    IncrementalFulfillment,
    IncrementalFunnel,
    get_load_dates,
)
from tallyhouse.plans.layers import GOLD_MODELS, MARTS, Layers, get_layer
from tallyhouse.runtime import create_scratch_folder
from tallyhouse.sources.warehouse import Warehouse

Target = Warehouse | None

_BEFORE_ANY_LOAD = "0000-01-01"


def _resolve_warehouse(
    spark: SparkSession, warehouse: Target
) -> AbstractContextManager[Warehouse]:
    return nullcontext(warehouse) if warehouse else Warehouse.temporary(spark)


def _store(
    spark: SparkSession, data_dir: str, table: str, warehouse: Target
) -> DataFrame:
    with _resolve_warehouse(spark, warehouse) as target:
        return target.replace(
            get_layer(table), table, Layers(spark, data_dir).derive(table)
        )


def silver_product(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write products with cleaned IDs, launch dates and list prices."""
    return _store(spark, data_dir, "dim_product", warehouse)


def silver_sales_channel(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write sales channels with cleaned IDs and launch dates."""
    return _store(spark, data_dir, "dim_sales_channel", warehouse)


def silver_device(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write device registrations with lowercase IDs and cleaned activation dates."""
    return _store(spark, data_dir, "dim_device", warehouse)


def silver_orders(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write order lines with cleaned IDs, dates and amounts, flagging unparseable values."""
    return _store(spark, data_dir, "fact_orders", warehouse)


def silver_shipments(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write shipment records with cleaned IDs, dates and costs, flagging malformed order IDs."""
    return _store(spark, data_dir, "fact_shipments", warehouse)


def silver_web_events(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write web events with cleaned IDs, timestamps and values, flagging bad timestamps and prefixes."""
    return _store(spark, data_dir, "fact_web_events", warehouse)


def silver_telemetry(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write telemetry with cleaned device IDs, timestamps and temperatures."""
    return _store(spark, data_dir, "fact_device_telemetry", warehouse)


def silver_firmware(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write firmware update attempts with cleaned device IDs and timestamps."""
    return _store(spark, data_dir, "fact_firmware_updates", warehouse)


def silver_warranty(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write warranty claims with cleaned IDs and dates, flagging invalid order ID prefixes."""
    return _store(spark, data_dir, "fact_warranty_claims", warehouse)


def order_fulfillment(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write every order line with its shipment dates, carrier, lateness and revenue."""
    return _store(spark, data_dir, "order_fulfillment", warehouse)


def funnel_daily_strict(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write visit counts for the view, cart and purchase stages per day, channel and product type."""
    return _store(spark, data_dir, "funnel_daily", warehouse)


def device_health_daily(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Write mean disconnects, crashes and temperature per day and product type."""
    return _store(spark, data_dir, "device_health_daily", warehouse)


def funnel_daily_rebuild(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Overwrite the gold funnel with plain event counts, building the strict funnel first if absent."""
    layers = Layers(spark, data_dir)
    with _resolve_warehouse(spark, warehouse) as target:
        if not target.holds("gold", "funnel_daily"):
            target.replace("gold", "funnel_daily", layers.derive("funnel_daily"))
        return warehouse_jobs.rebuild_funnel_with_event_counts(target, layers.table)


def silver_layer_build(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Build the silver table for every source and count the rows marked by each quality flag."""
    layers = Layers(spark, data_dir)
    with _resolve_warehouse(spark, warehouse) as target:
        silver_tables = warehouse_jobs.build_silver(
            target, layers.source_tables(), layers.raw
        )
    return controls.count_silver_flags(silver_tables)


def gold_layer_build(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Build the gold tables and their silver dependencies, and return control totals."""
    inputs = {table for model in GOLD_MODELS.values() for table in model.inputs}
    with _resolve_warehouse(spark, warehouse) as target:
        warehouse_jobs.build_silver(target, sorted(inputs), Layers(spark, data_dir).raw)
        return controls.compute_gold_totals(warehouse_jobs.build_gold(target))


def mart_views_publish(
    spark: SparkSession, data_dir: str, warehouse: Target = None
) -> DataFrame:
    """Build the upstream tables, publish the dashboard views and query each for control totals."""
    inputs = {
        t for model in (*GOLD_MODELS.values(), *MARTS.values()) for t in model.inputs
    }
    silver_inputs = sorted(inputs - set(GOLD_MODELS))
    with _resolve_warehouse(spark, warehouse) as target:
        warehouse_jobs.build_silver(target, silver_inputs, Layers(spark, data_dir).raw)
        warehouse_jobs.build_gold(target)
        return controls.compute_view_totals(warehouse_jobs.publish_marts(target))


def mart_csv_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the dashboard marts as CSV, and reconcile the files by reading them back."""
    layers = Layers(spark, data_dir)
    marts = {name: layers.mart(name) for name in warehouse_jobs.EXPORTED_MARTS}
    export_dir = export_dir or create_scratch_folder(spark, "export")
    return controls.compute_export_totals(
        warehouse_jobs.export_marts(spark, marts, export_dir)
    )


def fulfillment_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    num_incremental_loads: int = 3,
) -> DataFrame:
    """Upsert order fulfillment: bulk load the history, then apply the latest loads one at a time.

    The latest load is applied twice to simulate a scheduler retry; the operation is idempotent.
    """
    orders, shipments = Layers(spark, data_dir).tables("fact_orders", "fact_shipments")
    table = IncrementalFulfillment(
        spark, folder or create_scratch_folder(spark, "fulfillment")
    )
    load_dates = [_BEFORE_ANY_LOAD, *get_load_dates(orders, shipments)][
        -num_incremental_loads - 1 :
    ]
    for load_date in (*load_dates, load_dates[-1]):
        table.apply(load_date, orders, shipments)
    return table.read()


def funnel_late_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the funnel as of the previous load, then overwrite partitions affected by the latest."""
    events, *dimensions = Layers(spark, data_dir).tables(
        *GOLD_MODELS["funnel_daily"].inputs
    )
    table = IncrementalFunnel(
        spark, folder or create_scratch_folder(spark, "funnel"), *dimensions
    )
    for load_date in [_BEFORE_ANY_LOAD, *get_load_dates(events)][-2:]:
        table.apply(load_date, events)
    return table.read()
