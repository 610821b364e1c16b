"""SQL quoting helpers and adapters between SQL strings and the DataFrame API."""

import functools
import inspect
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column, table or namespace name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a string, escaping any character the SQL parser or a metastore could alter."""

    def escape_char(char: str) -> str:
        if " " <= char <= "~" and char not in "'\\$":
            return char
        return f"\\u{ord(char):04x}" if ord(char) <= 0xFFFF else f"\\U{ord(char):08x}"

    return "'" + "".join(map(escape_char, text)) + "'"


def named_columns(**expressions: str) -> list[Column]:
    """Turn ``name="SQL text"`` pairs into columns for ``select``, ``groupBy`` or ``agg``."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


class SqlModel:
    """A SELECT statement that can run over DataFrames or be published as a catalog view.

    Use it to decorate a function that takes one table name per input and returns the statement.
    ``model(df, ...)`` then returns a DataFrame and ``model.sql("gold.table", ...)`` the SQL string.
    """

    def __init__(self, build_sql: Callable[..., str]) -> None:
        functools.update_wrapper(self, build_sql)
        self.sql = build_sql
        self.inputs = tuple(inspect.signature(build_sql).parameters)

    def __call__(self, *dfs: DataFrame) -> DataFrame:
        spark = dfs[0].sparkSession
        views = [f"input_{uuid4().hex}" for _ in dfs]
        try:
            for view, df in zip(views, dfs):
                df.createTempView(view)
            return spark.sql(self.sql(*views))
        finally:
            for view in views:
                spark.catalog.dropTempView(view)
