"""Single-pass table profiling, used by jobs to report on the data they wrote."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tallyhouse.functions.sql import identifier, literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def summarize_tables(
    tables: Mapping[str, DataFrame],
    summarize: Callable[[str, DataFrame], DataFrame],
    label: str = "table_name",
) -> DataFrame:
    """Union ``summarize(name, df)`` for all tables, with the table name in column ``label``."""
    return union_all(
        summarize(name, df).selectExpr(f"{literal(name)} AS {identifier(label)}", "*")
        for name, df in tables.items()
    )


def aggregate_to_rows(
    df: DataFrame, summaries: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Aggregate a table in one pass, returning a row per ``{column: SQL aggregate}`` mapping.

    The rows are returned even if the table is empty.
    """
    structs = (
        "struct("
        + ", ".join(f"{sql} AS {identifier(name)}" for name, sql in row.items())
        + ")"
        for row in summaries
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS rows").selectExpr(
        "inline(rows)"
    )


def null_count_sql(df: DataFrame, or_empty: bool = False) -> str:
    """Build a SQL aggregate that counts nulls, and optionally empty strings, across all columns."""
    count_exprs = []
    for field in df.schema:
        name = identifier(field.name)
        empty_clause = (
            f" OR {name} = ''"
            if or_empty and isinstance(field.dataType, StringType)
            else ""
        )
        count_exprs.append(f"count_if({name} IS NULL{empty_clause})")
    return " + ".join(count_exprs)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return a row per column: ``row_count``, ``null_count`` and, for strings, ``total_chars``."""
    summaries = []
    for field in df.schema:
        name = identifier(field.name)
        is_string = isinstance(field.dataType, StringType)
        summaries.append(
            {
                "column_name": literal(field.name),
                "row_count": "count(*)",
                "null_count": f"count(*) - count({name})",
                "total_chars": (
                    f"coalesce(sum(length({name})), 0)" if is_string else "bigint(NULL)"
                ),
            }
        )
    return aggregate_to_rows(df, summaries)
