"""Reports on revenue and returns."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import sales, scorecard
from tallyhouse.plans.layers import Layers


def executive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 headline KPIs covering sales, delivery, the funnel, marketing and forecasts."""
    layers = Layers(spark, data_dir)
    return scorecard.executive_scorecard(
        *layers.tables("order_fulfillment", "funnel_daily"),
        layers.mart("marketing_performance"),
        layers.mart("forecast_accuracy"),
    )


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders, revenue, return rate and on-time delivery performance."""
    return Layers(spark, data_dir).mart("kpi_daily")


def latest_kpi_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs for the 10 most recent order dates."""
    return sales.latest_daily_kpis(kpi_daily(spark, data_dir))


def kpi_trailing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 28-day orders, revenue, returns and on-time performance per order date."""
    return sales.trailing_trend(Layers(spark, data_dir).table("order_fulfillment"))


def sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order, revenue, return and late delivery metrics per sales channel and product type."""
    return Layers(spark, data_dir).mart("sales_mix")


def top_sales_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 (channel, product type) pairs by revenue."""
    return sales.top_segments(sales_mix(spark, data_dir))


def revenue_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product types by revenue."""
    inputs = Layers(spark, data_dir).tables("fact_orders", "dim_product")
    return sales.revenue_by_product_type(*inputs)


def return_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales channels by mean return rate across product types."""
    return sales.return_rate_by_channel(sales_mix(spark, data_dir))


def returns_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates by product type, channel and lateness, with product type subtotals."""
    inputs = Layers(spark, data_dir).tables(
        "order_fulfillment", "dim_sales_channel", "dim_product"
    )
    return sales.returns_by_segment(*inputs)


def late_return_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in return rate after a late delivery for each product type."""
    inputs = Layers(spark, data_dir).tables("order_fulfillment", "dim_product")
    return sales.late_return_lift(*inputs)
