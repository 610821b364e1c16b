"""Revenue and returns by day, channel and product type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import (
    exact_sum,
    rounded_ratio,
    rounded_share,
    remove_float_noise,
)
from tallyhouse.functions.sql import SqlModel, named_columns
from tallyhouse.models.delivery import MEAN_DAYS_LATE
from tallyhouse.models.dimensions import with_channel_name, with_product_type
from tallyhouse.models.fulfillment import IS_RETURNED, with_revenue
from tallyhouse.operators.ranking import get_top_rows

# Orders are counted by distinct id, while rates are computed over order lines.
_SALES_AGGREGATES = f"""
    count(DISTINCT order_id_clean) AS orders,
    {exact_sum("revenue")} AS revenue,
    {rounded_share(IS_RETURNED)} AS return_rate
"""


@SqlModel
def kpi_daily(order_fulfillment: str) -> str:
    """Compute sales, return and on-time delivery KPIs per order date, excluding null dates."""
    return f"""
        SELECT date(order_dt) AS date,
               {_SALES_AGGREGATES},
               {rounded_share("is_late = 0")} AS on_time_rate,
               {MEAN_DAYS_LATE} AS avg_days_late
        FROM {order_fulfillment}
        GROUP BY date(order_dt)
        HAVING count(order_dt) > 0
    """


@SqlModel
def sales_mix(order_fulfillment: str, dim_sales_channel: str, dim_product: str) -> str:
    """Compute orders, revenue, return rate and late rate per sales channel and product type."""
    return f"""
        SELECT sales_channel_id, channel_name, product_type, orders, revenue, return_rate, late_rate
        FROM (
            SELECT sales_channel_id_clean AS sales_channel_id,
                   product_type,
                   {_SALES_AGGREGATES},
                   {rounded_share("is_late = 1")} AS late_rate
            FROM {order_fulfillment}
            LEFT JOIN (SELECT product_id AS product_id_clean, product_type FROM {dim_product})
                USING (product_id_clean)
            GROUP BY sales_channel_id_clean, product_type
        )
        LEFT JOIN (SELECT sales_channel_id, channel_name FROM {dim_sales_channel})
            USING (sales_channel_id)
    """


def latest_daily_kpis(kpis: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest rows of ``kpi_daily``."""
    return get_top_rows(kpis, ["date"], [], limit)


def top_segments(sales_mix_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the rows of ``sales_mix`` with the highest revenue."""
    return get_top_rows(
        sales_mix_df,
        [remove_float_noise("revenue")],
        ["sales_channel_id", "product_type"],
        limit,
    )


def revenue_by_product_type(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sum revenue per product type, highest first. Shipments are not needed, so are not read."""
    return (
        with_product_type(with_revenue(orders), products)
        .groupBy("product_type")
        .agg(*named_columns(revenue=exact_sum("revenue")))
        .orderBy(F.desc("revenue"))
    )


def return_rate_by_channel(sales_mix_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean ``sales_mix`` return rate per channel name, highest first."""
    return (
        sales_mix_df.groupBy("channel_name")
        .agg(*named_columns(avg_return_rate="avg(double(return_rate))"))
        .orderBy(F.desc("avg_return_rate"))
    )


def returns_by_segment(
    fulfillment: DataFrame, channels: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute return rates by product type, channel name and late flag, with per-type subtotals."""
    segment_keys = ["product_type", "channel_name", "is_late"]
    segment_counts = (
        with_channel_name(with_product_type(fulfillment, products), channels)
        .groupBy(*segment_keys)
        .agg(*named_columns(lines="count(*)", returned=f"count_if({IS_RETURNED})"))
    )
    return (
        segment_counts.groupingSets([segment_keys, ["product_type"]], *segment_keys)
        .agg(
            *named_columns(
                level="IF(grouping(is_late) = 1, 'product_type', 'segment')",
                order_rows="sum(lines)",
                returned_rows="sum(returned)",
                return_rate=rounded_ratio("sum(returned)", "sum(lines)"),
            )
        )
        .select("level", *segment_keys, "order_rows", "returned_rows", "return_rate")
    )


def late_return_lift(fulfillment: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the ratio of return rates for late versus on-time deliveries, per product type.

    Only delivered lines are included. The lift is an association and does not imply causation.
    """
    is_late_and_returned = f"is_late = 1 AND {IS_RETURNED}"
    late_rate = f"try_divide(count_if({is_late_and_returned}), count_if(is_late = 1))"
    on_time_rate = (
        f"try_divide(count_if(is_late = 0 AND {IS_RETURNED}), count_if(is_late = 0))"
    )
    return (
        with_product_type(fulfillment.filter("days_late IS NOT NULL"), products)
        .groupBy("product_type")
        .agg(
            *named_columns(
                late_rows="count_if(is_late = 1)",
                on_time_rows="count_if(is_late = 0)",
                late_return_rate=late_rate,
                on_time_return_rate=on_time_rate,
                lift=f"try_divide({late_rate}, {on_time_rate})",
                late_returned_revenue=f"sum(IF({is_late_and_returned}, revenue, 0))",
            )
        )
    )


def trailing_trend(fulfillment: DataFrame, days: int = 28) -> DataFrame:
    """Compute rolling sales and on-time metrics over the ``days`` ending on each order date.

    The previous window's on-time rate is included for comparison. To make distinct order counts
    additive, each daily occurrence of an order id counts until the id's next occurrence or until
    it leaves the window, so each window counts the id once. Order lines are pre-aggregated to
    daily totals, and only those totals are exploded into the windows that contain them.
    """
    measures = ("lines", "revenue", "returned", "on_time")
    next_occurrence = "lead(day) OVER (PARTITION BY order_id_clean ORDER BY day)"
    daily_totals = (
        fulfillment.groupBy("order_id_clean", *named_columns(day="date(order_dt)"))
        .agg(
            *named_columns(
                lines="count(order_dt)",
                revenue="sum(revenue)",
                returned=f"count_if({IS_RETURNED})",
                on_time="count_if(is_late = 0)",
            )
        )
        .filter("lines > 0")
        .selectExpr(
            "*", f"least(datediff({next_occurrence}, day), {days}) AS stands_for"
        )
        .groupBy("day", "stands_for")
        .agg(
            *named_columns(
                orders="count(order_id_clean)", **{m: f"sum({m})" for m in measures}
            )
        )
    )

    def sum_current_window(measure: str) -> str:
        return f"sum({measure}) FILTER (WHERE age < {days})"

    def sum_prior_window(measure: str) -> str:
        return f"sum({measure}) FILTER (WHERE age >= {days})"

    return (
        daily_totals.selectExpr("*", f"explode(sequence(0, {2 * days - 1})) AS age")
        .groupBy(*named_columns(date="date_add(day, age)"))
        .agg(
            *named_columns(
                orders="sum(orders) FILTER (WHERE age < stands_for)",
                revenue=sum_current_window("revenue"),
                return_rate=f"{sum_current_window('returned')} / {sum_current_window('lines')}",
                on_time_rate=f"{sum_current_window('on_time')} / {sum_current_window('lines')}",
                prior_on_time_rate=f"{sum_prior_window('on_time')} / {sum_prior_window('lines')}",
                is_order_day="min(age) = 0",
            )
        )
        .filter("is_order_day")
        .drop("is_order_day")
    )
