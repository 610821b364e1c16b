"""Warehouse batch jobs: load CSV through the raw, silver and gold layers, then publish and export.

Each job can run independently against an existing warehouse. Jobs fully overwrite their target
tables and leave them unchanged on failure, so reruns are safe. Each returns the stored tables,
from which ``controls`` computes control totals.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.funnel import event_funnel
from tallyhouse.models.silver import clean_table
from tallyhouse.plans import controls
from tallyhouse.plans.layers import EVENT_COUNTS, GOLD_MODELS, MARTS, get_layer
from tallyhouse.runtime import run_concurrently, scratch_scope
from tallyhouse.sources.csv import (
    NULL_TOKENS,
    locate_sources,
    read_csv,
    read_source,
    write_csv,
)
from tallyhouse.sources.inference import InferredTable, read_inferred_source
from tallyhouse.sources.schemas import MANIFEST, SCHEMAS
from tallyhouse.sources.warehouse import Warehouse

Tables = dict[str, DataFrame]
TableReader = Callable[[str], DataFrame]

EXPORTED_MARTS = ("sales_mix", "shipping_sla", "forecast_accuracy", "data_health")

_log = logging.getLogger(__name__)


def load_raw(
    warehouse: Warehouse,
    source_dir: str,
    manifest: Iterable[str] = MANIFEST,
    null_tokens: Sequence[str] = NULL_TOKENS,
    strict: bool = False,
) -> Tables:
    """Load the manifest's CSV sources as raw tables, inferring types if no schema is declared.

    Nothing is written if a source is missing or its header lacks a required column. A value that
    cannot be cast to its declared type becomes null, or fails the whole load if ``strict`` is set.
    """
    spark = warehouse.spark
    paths = locate_sources(spark, source_dir, manifest)

    def read_table(table: str) -> DataFrame:
        if table in SCHEMAS:
            return read_source(spark, paths[table], table, null_tokens, strict)
        return read_inferred_source(spark, paths[table], table, null_tokens).rows

    with scratch_scope(spark):
        sources = run_concurrently(spark, paths, read_table)
        warehouse.create_namespaces()
        return warehouse.replace_all("raw", sources)


def load_inferred(
    warehouse: Warehouse,
    source_dir: str,
    manifest: Iterable[str] = MANIFEST,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> dict[str, InferredTable]:
    """Load raw tables like ``load_raw``, but infer every column's type from the data."""
    spark = warehouse.spark
    paths = locate_sources(spark, source_dir, manifest)
    with scratch_scope(spark):
        inferred = run_concurrently(
            spark,
            paths,
            lambda name: read_inferred_source(spark, paths[name], name, null_tokens),
        )
        stored = warehouse.replace_all(
            "raw", {name: t.rows for name, t in inferred.items()}
        )
    return {name: table._replace(rows=stored[name]) for name, table in inferred.items()}


def build_silver(
    warehouse: Warehouse,
    tables: Iterable[str] = MANIFEST,
    read_raw: TableReader | None = None,
    date_layouts: Sequence[str] = (),
) -> Tables:
    """Clean raw tables into the silver layer. Nothing is written if a required column is missing.

    ``read_raw`` returns a raw table by name and defaults to reading the warehouse's raw layer.
    ``date_layouts`` lists date formats to accept besides the defaults, such as ``d MMM yyyy``.
    """
    read_raw = read_raw or partial(warehouse.table, "raw")
    cleaned = run_concurrently(
        warehouse.spark, tables, lambda t: clean_table(t, read_raw(t), date_layouts)
    )
    return warehouse.replace_all("silver", cleaned)


def build_gold(
    warehouse: Warehouse, tables: Iterable[str] = tuple(GOLD_MODELS)
) -> Tables:
    """Build gold tables from the silver layer. Nothing is written if an input is invalid."""

    def build_table(table: str) -> DataFrame:
        model = GOLD_MODELS[table]
        return model.build(*(warehouse.table("silver", name) for name in model.inputs))

    return warehouse.replace_all(
        "gold", run_concurrently(warehouse.spark, tables, build_table)
    )


def refresh(
    warehouse: Warehouse,
    source_dir: str,
    manifest: Iterable[str] = MANIFEST,
    null_tokens: Sequence[str] = NULL_TOKENS,
    strict: bool = False,
    infer_types: bool = False,
    date_layouts: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the raw, silver and gold layers from CSV sources and return their control totals.

    Every gold table that depends on a source in the manifest is rebuilt, using the stored versions
    of its other inputs. Gold tables with a missing input are skipped with a warning.
    """
    if infer_types:
        inferred = load_inferred(warehouse, source_dir, manifest, null_tokens)
        raw = {name: table.rows for name, table in inferred.items()}
    else:
        raw = load_raw(warehouse, source_dir, manifest, null_tokens, strict)
    silver = build_silver(warehouse, raw, raw.get, date_layouts)
    affected_tables = []
    for name, model in GOLD_MODELS.items():
        missing = [
            t for t in model.inputs if t not in raw and not warehouse.holds("silver", t)
        ]
        if missing:
            _log.warning("gold.%s is not built without %s", name, ", ".join(missing))
        elif raw.keys() & model.inputs:
            affected_tables.append(name)
    return controls.compute_refresh_totals(
        raw, silver, build_gold(warehouse, affected_tables)
    )


def compute_warehouse_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for all raw, silver and gold tables in the warehouse."""
    layers = [
        run_concurrently(
            warehouse.spark, warehouse.tables(layer), partial(warehouse.table, layer)
        )
        for layer in ("raw", "silver", "gold")
    ]
    if not any(layers):
        raise FileNotFoundError(f"No table has been built in {warehouse.location}")
    return controls.compute_refresh_totals(*layers)


def rebuild_funnel_with_event_counts(
    warehouse: Warehouse, read_silver: TableReader | None = None
) -> DataFrame:
    """Rebuild the existing gold funnel with event counts instead of visits, keeping its schema.

    ``read_silver`` returns a silver table by name and defaults to reading the warehouse's silver
    layer.
    """
    read_silver = read_silver or partial(warehouse.table, "silver")
    inputs = map(read_silver, GOLD_MODELS["funnel_daily"].inputs)
    return warehouse.refill("gold", "funnel_daily", event_funnel(*inputs), EVENT_COUNTS)


def publish_marts(warehouse: Warehouse, marts: Iterable[str] = tuple(MARTS)) -> Tables:
    """Create or replace the dashboard views over the stored silver and gold tables.

    These catalog views reference tables by name, so they reflect new data when a table is replaced.
    """
    models = {mart: MARTS[mart] for mart in marts}
    inputs = {table for model in models.values() for table in model.inputs}
    run_concurrently(
        warehouse.spark, inputs, lambda table: warehouse.table(get_layer(table), table)
    )

    def publish_mart(mart: str) -> DataFrame:
        table_names = (
            warehouse.name(get_layer(table), table) for table in models[mart].inputs
        )
        return warehouse.publish_view(mart, models[mart].sql(*table_names))

    return run_concurrently(warehouse.spark, models, publish_mart)


def export_marts(
    spark: SparkSession, marts: Mapping[str, DataFrame], export_dir: str
) -> Tables:
    """Overwrite one CSV folder per mart under ``export_dir`` and read each export back."""

    def export_mart(name: str) -> DataFrame:
        write_csv(marts[name], f"{export_dir}/{name}")
        return read_csv(spark, f"{export_dir}/{name}", marts[name].schema)

    return run_concurrently(spark, marts, export_mart)
