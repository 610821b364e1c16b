"""Order statistics for large groups, and top-k reports with deterministic ordering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import identifier, named_columns
from tallyhouse.runtime import materialize

_BUCKETS_PER_LOG_UNIT = 512


def get_top_rows(
    df: DataFrame, order_by: Sequence[str], tie_breakers: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows by the SQL expressions ``order_by``, in descending order.

    Ties are ordered by the ``tie_breakers`` columns, ascending. Nulls sort last in both. Spark
    keeps only ``limit`` rows per task, avoiding a full sort.
    """
    sort_order = [F.expr(sql).desc_nulls_last() for sql in order_by] + [
        F.asc_nulls_last(c) for c in tie_breakers
    ]
    return df.orderBy(*sort_order).limit(limit)


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return ``keys``, the number of non-null ``values`` and their exact ``median``.

    Spark's built-in ``median`` collects a group's values in one task's memory. This function builds
    a histogram with narrow log-scale buckets instead. The bucket counts locate the bucket that
    contains the median, and only its distinct values are sorted.
    """
    value_counts = materialize(
        df.selectExpr(
            f"struct({', '.join(map(identifier, keys))}) AS grouped",
            f"double({identifier(value)}) AS value",
        )
        .filter("value IS NOT NULL")
        .groupBy("grouped", "value")
        .count()
        .selectExpr(
            "*",
            f"rint(sign(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT}) AS band",
        )
    )
    # Positions are 1-based. The median uses the one or two positions nearest to (total + 1) / 2.
    contains_median = (
        "2 * last_position >= total AND 2 * (last_position - count) <= total"
    )
    median_buckets = (
        value_counts.groupBy("grouped", "band")
        .agg(*named_columns(count="sum(count)"))
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY grouped ORDER BY band) AS last_position",
            "sum(count) OVER (PARTITION BY grouped) AS total",
        )
        .filter(contains_median)
        .selectExpr("grouped", "band", "total", "last_position - count AS below")
    )
    return (
        value_counts.join(median_buckets, ["grouped", "band"])
        .selectExpr(
            "*",
            "below + sum(count) OVER (PARTITION BY grouped, band ORDER BY value) AS last_position",
        )
        .filter(contains_median)
        .groupBy("grouped")
        .agg(*named_columns(values="max(total)", median="avg(value)"))
        .select("grouped.*", "values", "median")
    )
