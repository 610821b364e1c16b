"""Parquet-backed running totals for streams, idempotent under batch replay."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import named_columns
from tallyhouse.sources.partitions import overwrite_and_read


def update_running_totals(
    totals: DataFrame,
    state_dir: str,
    batch_id: int,
    group_keys: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Merge a batch's totals into the running totals, then write and return the result.

    Even and odd batches write to different directories. This leaves the previous totals intact
    if a batch is replayed, and storage does not grow with the number of batches.
    """
    previous_path, current_path = (
        f"{state_dir}/{i % 2}" for i in (batch_id - 1, batch_id)
    )
    if batch_id > 0:
        previous_totals = totals.sparkSession.read.schema(totals.schema).parquet(
            previous_path
        )
        totals = (
            totals.unionByName(previous_totals)
            .groupBy(*group_keys)
            .agg(*named_columns(**agg_exprs))
        )
    return overwrite_and_read(totals, current_path)
