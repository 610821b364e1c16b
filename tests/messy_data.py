"""Copy the sample tables and inject synthetic data quality issues for testing."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.schemas import SCHEMAS

UNIQUE_KEYS = {
    "dim_campaign": "campaign_id",
    "dim_product": "product_id",
    "dim_sales_channel": "sales_channel_id",
    "fact_demand_forecast_vs_actual": "forecast_id",
    "fact_shipments": "source_row",
}
SKEWED_COLUMNS = ("order_id", "customer_id", "session_id", "device_id")
EDGE_CASE_TEXTS = (
    "",
    " ",
    "\u2003",
    "NULL",
    " none\u00a0",
    "NA",
    "N/A",
    "UNKNOWN",
    "ÄÖ-1",
    'a,"b"\\\nc',
)
EDGE_CASE_TIMESTAMPS = (
    "2025-03-09 02:30:00",
    "2025-11-02T01:30:00-05:00",
    "2026-06-30 23:59:59.9999999",
    "\u00a012-1-2025 1:00:00",
    "13/1/2026",
    "2025/7",
    "1970-01-01",
    "2025-02-29",
    "2025-01-01 24:00:00",
)
EDGE_CASE_NUMBERS = (
    "-3",
    "0",
    "2.50",
    " 1e2 ",
    "+.5",
    "$7",
    "1,200",
    "Infinity",
    "0x1p3",
    "1e999",
)
NUMERIC_COLUMN_KEYWORDS = (
    "price",
    "units",
    "cost",
    "spend",
    "temp",
    "msrp",
    "value",
    "pct",
)


def _get_edge_case_values(field: pa.Field) -> tuple:
    if field.type == pa.float64():
        return (None, float("nan"), -1.25)
    if field.type != pa.string():
        return (None, 0, 2, -1)
    if field.name.endswith(("_date", "_ts", "month")):
        return (None, *EDGE_CASE_TEXTS[:4], *EDGE_CASE_TIMESTAMPS)
    if any(keyword in field.name for keyword in NUMERIC_COLUMN_KEYWORDS):
        return (None, *EDGE_CASE_TEXTS[:4], *EDGE_CASE_NUMBERS)
    return (None, None, None, *EDGE_CASE_TEXTS)


def write_messy_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    tables = {
        path.stem: pq.read_table(path)
        for path in sorted(source_dir.iterdir())
        if path.stem in SCHEMAS
    }
    hot_keys = {
        column: table[column].drop_null()[0].as_py()
        for table in (
            tables["fact_web_events"],
            tables["fact_orders"],
            tables["dim_device"],
        )
        for column in SKEWED_COLUMNS
        if column in table.column_names
    }
    for name, table in tables.items():
        rows = table.to_pylist()
        mutable_fields = [
            f
            for f in table.schema
            if f.name not in ("load_date", UNIQUE_KEYS.get(name))
        ]
        for row in rows:
            for field in mutable_fields:
                if rng.random() < 0.05:
                    row[field.name] = rng.choice(_get_edge_case_values(field))
                elif field.name in hot_keys and rng.random() < 1 / 3:
                    row[field.name] = hot_keys[field.name]
        rows[-1].update(dict.fromkeys(field.name for field in mutable_fields))
        if name not in UNIQUE_KEYS:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
