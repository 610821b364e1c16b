"""Reports on campaigns and attribution."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.removal_effects import removal_effects
from tallyhouse.models import marketing
from tallyhouse.plans.layers import Layers


def marketing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, click-through rate, conversion rate and ROAS per campaign and region."""
    return Layers(spark, data_dir).mart("marketing_performance")


def top_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 campaign-region pairs by return on ad spend (ROAS)."""
    return marketing.top_roas(marketing_performance(spark, data_dir))


def best_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 campaign-region pairs among those with spend above 500."""
    return marketing.best_campaigns(marketing_performance(spark, data_dir))


def attribution_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue attributed by ad platforms with booked revenue for each campaign."""
    inputs = Layers(spark, data_dir).tables("fact_campaign_performance", "fact_orders")
    return marketing.attribution_reconciliation(*inputs)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute booked revenue to the customer's last-touch campaign."""
    inputs = Layers(spark, data_dir).tables("fact_orders", "fact_web_events")
    return marketing.last_touch_attribution(*inputs)


def purchase_order_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each purchase event that has no order ID to its most likely order."""
    inputs = Layers(spark, data_dir).tables("fact_web_events", "fact_orders")
    return marketing.match_purchases_to_orders(*inputs)


def campaign_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to campaigns by removal effect (the conversion drop without each one)."""
    return removal_effects(Layers(spark, data_dir).table("fact_web_events"))
