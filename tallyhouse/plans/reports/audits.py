"""Data quality reports on invalid values, referential integrity and duplicate keys."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import parse_currency, parse_number, parse_temperature
from tallyhouse.functions.text import clean_device_id, clean_id
from tallyhouse.functions.timestamps import parse_timestamp
from tallyhouse.models import integrity, key_audits
from tallyhouse.models.silver import RULES
from tallyhouse.operators import cleaning
from tallyhouse.operators.profile import summarize_tables, union_all
from tallyhouse.plans.layers import Layers
from tallyhouse.runtime import run_concurrently

_ORDER_CHILD_TABLES = ("fact_shipments", "fact_warranty_claims")


def _read_raw_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    return run_concurrently(spark, tables, Layers(spark, data_dir).raw)


def _profile_parsed_values(
    spark: SparkSession, data_dir: str, **parsers: Mapping[str, cleaning.Parser]
) -> DataFrame:
    raw_tables = _read_raw_tables(spark, data_dir, parsers)
    return union_all(
        cleaning.profile_parsed_values(df, parsers[table])
        for table, df in raw_tables.items()
    )


def clean_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw order, customer, session and device ID to its cleaned value."""
    profile = _profile_parsed_values(
        spark,
        data_dir,
        fact_orders={"order_id": clean_id},
        fact_web_events={"customer_id": clean_id, "session_id": clean_id},
        fact_device_telemetry={"device_id": clean_device_id},
    )
    return profile.withColumnRenamed("value", "clean_value").drop("is_bad")


def parse_mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order, delivery and event timestamps, flagging unparseable values."""
    profile = _profile_parsed_values(
        spark,
        data_dir,
        fact_orders={"order_date": parse_timestamp},
        fact_shipments={"actual_delivery_date": parse_timestamp},
        fact_web_events={"event_ts": parse_timestamp},
    )
    return profile.withColumnRenamed("value", "parsed_dt")


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw quantities, prices, costs and temperatures, flagging unparseable values."""
    profile = _profile_parsed_values(
        spark,
        data_dir,
        fact_orders={"units_sold": parse_number, "net_unit_price": parse_number},
        fact_shipments={"shipping_cost": parse_currency},
        fact_device_telemetry={"temp_c": parse_temperature},
    )
    return profile.withColumnRenamed("value", "parsed_num")


def flagged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that trigger each quality flag, so source owners know what to fix."""
    layers = Layers(spark, data_dir)
    tables = [
        table
        for table in layers.source_tables()
        if any(isinstance(rule, cleaning.FlagRule) for rule in RULES.get(table, ()))
    ]
    silver_tables = dict(zip(tables, layers.tables(*tables)))
    return summarize_tables(
        silver_tables, lambda table, df: cleaning.count_flagged_values(df, RULES[table])
    )


def data_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates of anonymous events, unlinked purchases, and orphaned shipments and claims."""
    return Layers(spark, data_dir).mart("data_health")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments and warranty claims with no matching order."""
    return integrity.orphan_rows(
        *Layers(spark, data_dir).tables(*_ORDER_CHILD_TABLES, "fact_orders")
    )


def order_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely order for each malformed order ID on a shipment or claim."""
    shipments, claims, orders = Layers(spark, data_dir).tables(
        *_ORDER_CHILD_TABLES, "fact_orders"
    )
    return integrity.suggest_order_id_repairs(
        integrity.orphan_rows(shipments, claims, orders), orders
    )


def relationship_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unmatched foreign keys for every table relationship."""
    tables = {
        t
        for rel in key_audits.RELATIONSHIPS
        for t in (rel.child_table, rel.parent_table)
    }
    return key_audits.relationship_audit(_read_raw_tables(spark, data_dir, tables))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys after cleaning, classified as exact duplicates or conflicting rows."""
    return key_audits.duplicate_key_audit(
        _read_raw_tables(spark, data_dir, key_audits.KEY_COLUMNS)
    )
