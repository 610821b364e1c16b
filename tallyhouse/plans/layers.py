"""Gold and mart model registries, and lazy access to every layer of a data folder."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import SqlModel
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
from tallyhouse.models.silver import clean_table
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.csv import read_source
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import MANIFEST, SIDE_TABLES
from tallyhouse.sources.warehouse import Warehouse


class GoldModel(NamedTuple):
    """A gold table's build function and its silver input tables, in argument order."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


GOLD_MODELS = {
    "order_fulfillment": GoldModel(
        fulfillment.order_fulfillment, ("fact_orders", "fact_shipments")
    ),
    "funnel_daily": GoldModel(
        funnel.strict_funnel, ("fact_web_events", "dim_product", "dim_sales_channel")
    ),
    "device_health_daily": GoldModel(
        devices.health_daily, ("fact_device_telemetry", "dim_device", "dim_product")
    ),
}

# Table note marking a gold funnel that was overwritten with event counts instead of its model's output.
EVENT_COUNTS = "plain event counts"

# A mart's parameters are named after the silver and gold tables that it reads.
MARTS: dict[str, SqlModel] = {
    "kpi_daily": sales.kpi_daily,
    "shipping_sla": delivery.shipping_sla,
    "sales_mix": sales.sales_mix,
    "marketing_performance": marketing.marketing_performance,
    "funnel_daily": funnel.funnel_daily,
    "product_quality": quality.product_quality,
    "forecast_accuracy": forecasts.forecast_accuracy,
    "data_health": integrity.data_health,
}


def get_layer(table: str) -> str:
    """Return the layer (gold or silver) that a model's input table belongs to."""
    return "gold" if table in GOLD_MODELS else "silver"


class Layers:
    """Provides the tables in every layer of a data folder as lazy DataFrames.

    The folder is either a warehouse location or contains raw tables as ``<table>.parquet`` or
    ``<table>.csv``. Materialized tables are read from storage. Others are derived from the upstream
    layer within the same query, so column pruning limits what Spark scans and cleans. The strict
    funnel is also derived when its gold table has been overwritten with plain event counts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder)
        self._warehouse = Warehouse(spark, self._folder)
        self._entries = set(Location(spark, self._folder).names())
        self._known: dict[str, DataFrame] = {}

    def _stored_path(self, layer: str, table: str) -> str | None:
        if layer not in self._entries or not self._warehouse.holds(layer, table):
            return None
        has_event_counts = self._warehouse.note(layer, table) == EVENT_COUNTS
        return None if has_event_counts else self._warehouse.path(layer, table)

    def raw_path(self, table: str) -> str | None:
        """Return the path of a raw table, or None if it is not in the folder."""
        for entry in (f"{table}.parquet", f"{table}.csv"):
            if entry in self._entries:
                return f"{self._folder}/{entry}"
        return self._stored_path("raw", table)

    def source_tables(self) -> list[str]:
        """List the required source tables and any optional side tables present in the folder."""
        return [
            table
            for table in MANIFEST
            if table not in SIDE_TABLES or self.raw_path(table)
        ]

    def raw(self, table: str) -> DataFrame:
        path = self.raw_path(table)
        if path is None:
            raise FileNotFoundError(f"No table {table} in {self._folder}")
        if path.endswith(".csv"):
            return read_source(self._spark, path, table)
        return self._spark.read.parquet(path)

    def derive(self, table: str) -> DataFrame:
        """Compute a silver or gold table from the upstream layer, even if it is materialized."""
        if table in GOLD_MODELS:
            model = GOLD_MODELS[table]
            return model.build(*self.tables(*model.inputs))
        return clean_table(table, self.raw(table))

    def table(self, table: str) -> DataFrame:
        """Return a silver or gold table, deriving it if it is not materialized."""
        if table not in self._known:
            path = self._stored_path(get_layer(table), table)
            self._known[table] = (
                self._spark.read.parquet(path) if path else self.derive(table)
            )
        return self._known[table]

    def tables(self, *tables: str) -> list[DataFrame]:
        """Return multiple silver or gold tables, listing their files concurrently."""
        dfs_by_table = run_concurrently(self._spark, set(tables), self.table)
        return [dfs_by_table[table] for table in tables]

    def mart(self, name: str) -> DataFrame:
        model = MARTS[name]
        return model(*self.tables(*model.inputs))
