"""An append-only Parquet table optimized for lookups by date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.sql import named_columns
from tallyhouse.functions.timestamps import month_start
from tallyhouse.sources.files import Location
from tallyhouse.sources.partitions import (
    collect_distinct_dates,
    date_filter_sql,
    overwrite_partitions,
    partition_name,
    read_partitioned,
)


class DatedLog:
    """Rows with an ``event_date``, appended in numbered batches, partitioned by month and batch.

    Files are sorted by date. A lookup on a batch's dates lists only the matching month partitions
    and uses Parquet statistics to skip the other dates within them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def read(self, schema: StructType) -> DataFrame:
        return read_partitioned(self._spark, self._path, schema).drop("month", "batch")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, overwriting rows from a previous attempt at that batch."""
        batch_df = df.select(
            "*", *named_columns(month=month_start("event_date"), batch=f"{batch_id}L")
        )
        sorted_df = batch_df.sortWithinPartitions("month", "batch", "event_date")
        overwrite_partitions(sorted_df, self._path, "month", "batch")

    def append_and_read(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and read it back to avoid recomputing it downstream."""
        self.append(df, batch_id)
        partition_paths = Location(
            self._spark, f"{self._path}/month=*/batch={batch_id}"
        ).matches()
        if not partition_paths:
            return df.limit(0)
        stored_df = read_partitioned(
            self._spark, self._path, df.schema, partition_paths
        )
        return stored_df.drop("month", "batch")

    def earlier_on_the_days_of(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return rows from batches before ``batch_id`` whose ``event_date`` appears in ``df``."""
        partitions = set(Location(self._spark, self._path).names())
        dates = collect_distinct_dates(df, "event_date") if partitions else set()
        months = partitions & {
            partition_name("month", day and f"{day[:7]}-01") for day in dates
        }
        if not months:
            return df.limit(0)
        partition_paths = [f"{self._path}/{month}" for month in sorted(months)]
        stored_df = read_partitioned(
            self._spark, self._path, df.schema, partition_paths
        )
        predicate = f"batch < {batch_id} AND {date_filter_sql('event_date', dates)}"
        return stored_df.filter(predicate).drop("month", "batch")

    def unseen(self, df: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
        """Deduplicate ``df`` against earlier batches on ``keys``. Equal keys must share a date."""
        return df.join(
            self.earlier_on_the_days_of(df, batch_id), list(keys), "left_anti"
        )
