"""On-time delivery metrics by carrier and by lane (a carrier and warehouse pair)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import rounded_ratio, rounded_share
from tallyhouse.functions.sql import SqlModel, named_columns
from tallyhouse.functions.text import strip_space
from tallyhouse.functions.timestamps import micros_between, month_start
from tallyhouse.operators.ranking import get_top_rows

UNKNOWN = "UNKNOWN"
NORMALIZED_CARRIER = f"lower({strip_space('carrier')})"
MEAN_DAYS_LATE = rounded_ratio("sum(days_late)", "count(days_late)", 2)

_PERCENTILE_ACCURACY = 5_000


def coalesce_unknown(column: str) -> str:
    """Return SQL that fills nulls with ``UNKNOWN``, grouping them with that literal value."""
    return f"coalesce({column}, '{UNKNOWN}')"


LANE_KEYS = {
    "carrier": coalesce_unknown("carrier"),
    "warehouse_id": coalesce_unknown("warehouse_id"),
}


@SqlModel
def shipping_sla(order_fulfillment: str) -> str:
    """Aggregate order lines, late lines and mean delay per lane. Undelivered lines are not late."""
    return f"""
        SELECT {", ".join(f"{sql} AS {name}" for name, sql in LANE_KEYS.items())},
               count(*) AS shipments,
               {rounded_share("is_late = 1")} AS late_rate,
               {MEAN_DAYS_LATE} AS avg_days_late,
               count_if(is_late = 1) AS late_shipments
        FROM {order_fulfillment}
        GROUP BY ALL
    """


def worst_lanes(sla: DataFrame, limit: int = 10) -> DataFrame:
    """Return the rows of ``shipping_sla`` with the highest late rate."""
    return get_top_rows(sla, ["late_rate"], list(LANE_KEYS), limit)


def late_rate_by_carrier(sla: DataFrame) -> DataFrame:
    """Return each carrier's unweighted mean late rate from ``shipping_sla``, highest first."""
    return (
        sla.groupBy("carrier")
        .agg(*named_columns(late_rate="avg(double(late_rate))"))
        .orderBy(F.desc("late_rate"))
    )


def lane_deliveries(
    fulfillment: DataFrame, *keys: Column, **extra_aggs: str
) -> DataFrame:
    """Compute ``delivered`` and ``late`` line counts and SQL ``extra_aggs`` by lane and ``keys``."""
    return (
        fulfillment.filter("days_late IS NOT NULL")
        .groupBy(*named_columns(**LANE_KEYS), *keys)
        .agg(*named_columns(delivered="count(*)", late="sum(is_late)", **extra_aggs))
    )


def carrier_scorecard(fulfillment: DataFrame) -> DataFrame:
    """Compute late rate (over delivered lines only), mean delay, cost and rank per carrier.

    The rank window runs after the aggregation, over one row per carrier.
    """
    rank = "rank() OVER (PARTITION BY late_rate IS NULL ORDER BY late_rate DESC)"
    return (
        fulfillment.groupBy(*named_columns(carrier=LANE_KEYS["carrier"]))
        .agg(
            *named_columns(
                order_rows="count(*)",
                delivered="count(days_late)",
                late="count_if(is_late = 1)",
                late_rate="try_divide(count_if(is_late = 1), count(days_late))",
                avg_days_when_late="avg(days_late) FILTER (WHERE is_late = 1)",
                avg_shipping_cost="avg(shipping_cost_num)",
            )
        )
        .selectExpr("*", f"IF(late_rate IS NULL, NULL, {rank}) AS late_rank")
    )


def late_lane_streaks(fulfillment: DataFrame, min_months: int = 2) -> DataFrame:
    """Find streaks of consecutive months in which a lane's late rate exceeded the overall rate.

    Lines are assigned to the month of their promised date. Rates are compared by cross-multiplying
    counts, so rounding error never flags a lane that is exactly at the average.
    """
    month_window = "OVER (PARTITION BY month)"
    above_average = (
        f"CAST(late AS DECIMAL(18, 0)) * sum(delivered) {month_window} "
        f"> CAST(delivered AS DECIMAL(18, 0)) * sum(late) {month_window}"
    )
    # Gaps and islands: the month minus its row number is constant within a streak.
    row_number = "row_number() OVER (PARTITION BY carrier, warehouse_id ORDER BY month)"
    return (
        lane_deliveries(fulfillment, *named_columns(month=month_start("promised_dt")))
        .selectExpr("*", f"{above_average} AS offends")
        .filter("offends")
        .selectExpr("*", f"add_months(month, -{row_number}) AS run")
        .groupBy(*LANE_KEYS, "run")
        .agg(
            *named_columns(
                first_month="min(month)",
                last_month="max(month)",
                months="int(count(*))",
                delivered="sum(delivered)",
                late="sum(late)",
            )
        )
        .filter(f"months >= {min_months}")
        .drop("run")
    )


def delay_percentiles(shipments: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum parcel delay in hours for each lane.

    Percentiles are approximated with a mergeable sketch. Each is an observed delay whose rank
    error is at most 0.02% of the lane's parcel count.
    """
    percentiles = (
        f"percentile_approx(hours, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})"
    )
    return (
        shipments.select(
            *named_columns(
                carrier=coalesce_unknown("carrier"),
                warehouse_id=coalesce_unknown("warehouse_id_clean"),
                hours=f"{micros_between('promised_dt', 'actual_dt')} / 3600e6",
            )
        )
        .groupBy(*LANE_KEYS)
        .agg(
            *named_columns(
                parcels="count(hours)",
                max_hours="max(hours)",
                p50_hours=f"{percentiles}[0]",
                p90_hours=f"{percentiles}[1]",
                p99_hours=f"{percentiles}[2]",
            )
        )
        .filter("parcels > 0")
    )
