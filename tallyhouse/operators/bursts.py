"""Time bucketing that splits bursts to keep hourly or daily window partitions small.

Partitioning by hour or day only distributes a hot key if its rows are spread over time. A period
with more than one task's share of all rows is therefore split further at timestamp quantiles. The
boundaries only affect partitioning, never results, so they can be approximate.
"""

from collections import Counter
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import identifier
from tallyhouse.functions.timestamps import micros_between

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def compute_burst_boundaries(df: DataFrame, time: str, period: timedelta) -> list[int]:
    """Return sorted bucket boundaries for high-volume periods, in microseconds since the epoch.

    Scans the time column once. Returns at most about two boundaries per shuffle partition, and
    none if no period needs splitting.
    """
    num_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [i / num_buckets for i in range(num_buckets + 1)]
    epoch_micros = F.expr(micros_between(EPOCH, identifier(time)))
    quantiles = set(
        df.select(
            F.percentile_approx(epoch_micros, probabilities, 10 * num_buckets)
        ).first()[0]
        or ()
    )
    period_micros = period // timedelta(microseconds=1)
    quantiles_per_period = Counter(quantile // period_micros for quantile in quantiles)
    return sorted(
        quantile
        for quantile in quantiles
        if quantiles_per_period[quantile // period_micros] > 1
    )


def bucket_index_sql(time: str, boundaries: Sequence[int]) -> str:
    """Build a SQL binary search that counts the ``boundaries`` at or before column ``time``."""

    def build_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        is_earlier = (
            f"{identifier(time)} < {EPOCH} + INTERVAL {boundaries[middle]} MICROSECOND"
        )
        return f"IF({is_earlier}, {build_search(low, middle)}, {build_search(middle + 1, high)})"

    return build_search(0, len(boundaries))
