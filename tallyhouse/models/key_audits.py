"""Referential integrity and duplicate key audits for the raw tables."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import identifier, literal, named_columns
from tallyhouse.functions.text import clean_device_id, clean_id, row_fingerprint
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.profile import union_all
from tallyhouse.runtime import materialize

RawTables = Mapping[str, DataFrame]


class Relationship(NamedTuple):
    """A foreign key from a child table's column to a parent table."""

    child_table: str
    child_column: str
    parent_table: str


RELATIONSHIPS = (
    Relationship("dim_device", "product_id", "dim_product"),
    Relationship("fact_campaign_performance", "campaign_id", "dim_campaign"),
    Relationship("fact_device_telemetry", "device_id", "dim_device"),
    Relationship("fact_firmware_updates", "device_id", "dim_device"),
    Relationship("fact_orders", "attributed_campaign_id", "dim_campaign"),
    Relationship("fact_orders", "product_id", "dim_product"),
    Relationship("fact_orders", "sales_channel_id", "dim_sales_channel"),
    Relationship("fact_shipments", "order_id", "fact_orders"),
    Relationship("fact_warranty_claims", "device_id", "dim_device"),
    Relationship("fact_warranty_claims", "order_id", "fact_orders"),
    Relationship("fact_web_events", "campaign_id", "dim_campaign"),
    Relationship("fact_web_events", "order_id", "fact_orders"),
    Relationship("fact_web_events", "product_id", "dim_product"),
    Relationship("fact_web_events", "sales_channel_id", "dim_sales_channel"),
)
KEY_COLUMNS = {
    "dim_campaign": "campaign_id",
    "dim_device": "device_id",
    "dim_product": "product_id",
    "dim_sales_channel": "sales_channel_id",
    "fact_device_telemetry": "telemetry_id",
    "fact_orders": "order_id",
    "fact_shipments": "shipment_id",
    "fact_warranty_claims": "claim_id",
    "fact_web_events": "event_id",
}
# Ingestion metadata columns, which are not part of a row's content.
ARRIVAL_COLUMNS = ("load_date", "source_row")


def _clean_key(column: str) -> str:
    clean_fn = clean_device_id if column == "device_id" else clean_id
    return clean_fn(f"string({identifier(column)})")


def _count_references(
    raw_tables: RawTables, relationships: Sequence[Relationship]
) -> DataFrame:
    """Count rows per relationship index (``link``) and raw ``id``, scanning each table once."""

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_rows = [
            f"{index}, string({identifier(rel.child_column)})"
            for index, rel in enumerate(relationships)
            if rel.child_table == table
        ]
        unpivot_expr = (
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (link, id)"
        )
        return raw_tables[table].selectExpr(unpivot_expr)

    child_tables = sorted({rel.child_table for rel in relationships})
    return (
        union_all(map(unpivot_foreign_keys, child_tables)).groupBy("link", "id").count()
    )


def _parent_keys(
    raw_tables: RawTables, relationships: Sequence[Relationship]
) -> DataFrame:
    def select_keys(table: str) -> DataFrame:
        key_expr = _clean_key(KEY_COLUMNS[table])
        return raw_tables[table].select(
            *named_columns(key=key_expr, parent_table=literal(table))
        )

    parent_tables = sorted({rel.parent_table for rel in relationships})
    return (
        union_all(map(select_keys, parent_tables))
        .distinct()
        .selectExpr("*", "true AS found")
    )


def relationship_audit(
    raw_tables: RawTables, relationships: Sequence[Relationship] = RELATIONSHIPS
) -> DataFrame:
    """Count null and unmatched foreign keys for every relationship, even if a table is empty.

    Foreign keys are aggregated before the parent join, so null and hot keys reduce to one row each.
    """
    reference_counts = _count_references(raw_tables, relationships)
    value_rows = (
        f"({index}, {', '.join(map(literal, rel))})"
        for index, rel in enumerate(relationships)
    )
    relationships_df = reference_counts.sparkSession.sql(
        f"VALUES {', '.join(value_rows)} AS links(link, {', '.join(Relationship._fields)})"
    )
    key_expr = (
        f"IF(child_column = 'device_id', {clean_device_id('id')}, {clean_id('id')})"
    )
    aggregates = {
        "child_rows": "sum(count)",
        "null_keys": "sum(IF(key IS NULL, count, 0))",
        "unmatched_rows": "sum(IF(key IS NULL OR found, 0, count))",
    }
    relationship_stats = (
        reference_counts.join(relationships_df, "link")
        .select("*", *named_columns(key=key_expr))
        .join(_parent_keys(raw_tables, relationships), ["key", "parent_table"], "left")
        .groupBy("link")
        .agg(*named_columns(**aggregates))
    )
    return (
        relationships_df.join(relationship_stats, "link", "left")
        .selectExpr(
            "* EXCEPT (link)",
            "(null_keys + unmatched_rows) / child_rows AS orphan_rate",
        )
        .fillna(0, list(aggregates))
    )


def duplicate_key_audit(
    raw_tables: RawTables, key_columns: Mapping[str, str] = KEY_COLUMNS
) -> DataFrame:
    """Find duplicate cleaned keys and count their row ``variants``; 1 means exact duplicates.

    A first pass over the keys alone finds the few duplicates. Their rows are then compared by a
    128-bit fingerprint to avoid shuffling the row contents.
    """

    def fingerprint_rows(table: str, key: str) -> DataFrame:
        df = raw_tables[table]
        high, low = row_fingerprint(
            c for c in df.columns if c not in (key, *ARRIVAL_COLUMNS)
        )
        return df.select(
            *named_columns(
                table_name=literal(table), key_value=_clean_key(key), high=high, low=low
            )
        )

    fingerprints = (
        union_all(fingerprint_rows(table, key) for table, key in key_columns.items())
        .filter("key_value IS NOT NULL")
        .selectExpr("*", "xxhash64(table_name, key_value) AS key_hash")
    )
    duplicate_hashes = materialize(
        fingerprints.groupBy("key_hash").count().filter("count > 1")
    )
    return (
        lookup(fingerprints, duplicate_hashes, ["key_hash"])
        .filter("count IS NOT NULL")
        .groupBy("table_name", "key_value")
        .agg(*named_columns(row_count="count(*)", variants="count(DISTINCT high, low)"))
        .filter("row_count > 1")
    )
