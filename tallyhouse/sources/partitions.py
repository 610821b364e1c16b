"""Read and overwrite the date partitions of a Parquet folder.

Dates are represented as ISO strings, with ``None`` for null dates.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import literal
from tallyhouse.runtime import CODEGEN_CONF, session_settings

Dates = set[str | None]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_dates(rows: DataFrame, date_expr: str) -> Dates:
    """Collect the distinct values of a SQL date expression. Safe as dates have low cardinality."""
    dates_df = (
        rows.selectExpr(f"{date_expr} AS day").distinct().selectExpr("string(day)")
    )
    return {day for (day,) in dates_df.collect()}


def date_filter_sql(column: str, dates: Iterable[str | None]) -> str:
    """Build a date predicate that allows partition pruning and Parquet row group skipping."""
    dates = set(dates)
    date_literals = ", ".join(f"DATE {literal(day)}" for day in sorted(dates - {None}))
    conditions = [f"{column} IN ({date_literals})"] if date_literals else []
    if None in dates:
        conditions.append(f"{column} IS NULL")
    return f"({' OR '.join(conditions) or 'false'})"


def partition_name(column: str, date: str | None) -> str:
    """Return the Hive-style folder name of a partition."""
    return f"{column}={date or _NULL_PARTITION}"


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_paths: Sequence[str] = (),
) -> DataFrame:
    """Read a partitioned folder, optionally restricted to ``partition_paths``.

    Files are listed with one task per core instead of Spark's default of one per partition.
    """
    with session_settings(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        return (
            spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*(partition_paths or [path]))
        )


def _overwrite(
    rows: DataFrame, path: str, columns: Sequence[str], mode: str, **options: str
) -> None:
    with session_settings(rows.sparkSession, CODEGEN_CONF):
        writer = rows.write.option("partitionOverwriteMode", mode).partitionBy(*columns)
        writer.options(**options).mode("overwrite").parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(rows, path, columns, "dynamic")


def overwrite_all(rows: DataFrame, path: str, *columns: str, **options: str) -> None:
    """Overwrite a whole folder using Parquet ``options``, ignoring the session's overwrite mode."""
    _overwrite(rows, path, columns, "static", **options)


def overwrite_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a whole folder and read the rows back."""
    overwrite_all(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
