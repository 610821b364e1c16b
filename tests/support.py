"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.models.silver import clean_table
from tallyhouse.runtime import session_settings
from tallyhouse.sources.schemas import SCHEMAS


def _make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with nulls."""
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def raw(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    return make_df(spark, SCHEMAS[table], rows)


def silver(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    return clean_table(table, raw(spark, table, *rows))


def write_raw(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows of a source table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(SCHEMAS[table], rows), path)


def read_raw(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def at(**offset: float) -> datetime:
    """Return midnight on 2025-03-08 plus the given offset.

    The base time is shortly before daylight saving time starts in the test session's time zone.
    """
    return datetime(2025, 3, 8) + timedelta(**offset)


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Query a directory's Parquet tables with DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
        rows = collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
        return sorted(
            rows,
            key=lambda row: (
                repr([float if isinstance(value, float) else value for value in row]),
                [round(value, 6) for value in row if isinstance(value, float)],
            ),
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_plan):
        yield plans


def disable_broadcast_joins(spark: SparkSession):
    """Return a context manager that disables automatic broadcast joins."""
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
