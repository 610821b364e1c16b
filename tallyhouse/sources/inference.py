"""Infer integer, float or text types for CSV columns that have no declared type.

Spark's ``inferSchema`` is unsuitable: it supports only one null token and parses month labels
such as ``2025-09`` as timestamps.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.numbers import parse_integer, parse_number
from tallyhouse.functions.sql import identifier, named_columns
from tallyhouse.runtime import materialize
from tallyhouse.sources.csv import NULL_TOKENS, read_source_text

_PARSERS = {"integer": parse_integer, "float": parse_number, "text": str}


class ColumnTypeStats(NamedTuple):
    """Counts of a column's non-null values and of those that parse as numbers and as integers."""

    column_name: str
    non_null_values: int = 0
    number_values: int = 0
    integer_values: int = 0

    @property
    def inferred_type(self) -> str:
        if 0 < self.non_null_values == self.integer_values:
            return "integer"
        return "float" if self.non_null_values == self.number_values else "text"


class InferredTable(NamedTuple):
    """A table cast to its inferred types, with the column statistics used to infer them."""

    rows: DataFrame
    evidence: list[ColumnTypeStats]


def infer_types(df: DataFrame) -> InferredTable:
    """Infer and apply each string column's type. A single non-numeric value keeps it a string.

    Scans the full table once and collects one row of counts per column.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    columns_sql = ", ".join(map(identifier, string_columns))
    counts_df = (
        df.selectExpr(f"posexplode(array({columns_sql})) AS (position, value)")
        .selectExpr("*", f"{parse_number('value')} IS NOT NULL AS is_number")
        .groupBy("position")
        .agg(
            *named_columns(
                non_null="count(value)",
                numbers="count_if(is_number)",
                integers=f"count(IF(is_number, {parse_integer('value')}, NULL))",
            )
        )
    )
    counts = {
        position: column_counts for position, *column_counts in counts_df.collect()
    }
    stats = [
        ColumnTypeStats(name, *counts.get(i, ()))
        for i, name in enumerate(string_columns)
    ]
    parsers = {column.column_name: _PARSERS[column.inferred_type] for column in stats}
    cast_exprs = {name: parsers.get(name, str)(identifier(name)) for name in df.columns}
    return InferredTable(df.select(*named_columns(**cast_exprs)), stats)


def read_inferred_source(
    spark: SparkSession, path: str, table: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> InferredTable:
    """Read a table's CSV source with inferred instead of declared types, parsing it only once."""
    return infer_types(materialize(read_source_text(spark, path, table, null_tokens)))
