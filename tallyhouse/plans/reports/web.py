"""Reports on the web funnel and its visitors."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import funnel, visitors
from tallyhouse.plans.layers import Layers

_EVENTS_AND_DIMENSIONS = ("fact_web_events", "dim_product", "dim_sales_channel")


def enrich_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned web event with its event date, product type and channel name."""
    return funnel.enrich_events(
        *Layers(spark, data_dir).tables(*_EVENTS_AND_DIMENSIONS)
    )


def funnel_session_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag observed and qualifying funnel stages per session, product and day."""
    return funnel.session_flags(
        *Layers(spark, data_dir).tables(*_EVENTS_AND_DIMENSIONS)
    )


def funnel_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from event counts instead of visit counts."""
    return funnel.event_funnel(*Layers(spark, data_dir).tables(*_EVENTS_AND_DIMENSIONS))


def event_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day and channel, pivoted by event type."""
    return funnel.event_type_pivot(Layers(spark, data_dir).table("fact_web_events"))


def funnel_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent rows of the daily funnel."""
    return funnel.latest_funnel_rows(Layers(spark, data_dir).table("funnel_daily"))


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time conversion rates per channel and per product type."""
    return funnel.conversion_by_segment(Layers(spark, data_dir).table("funnel_daily"))


def funnel_channel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return channels whose view-to-cart rate is lower than expected for their product mix."""
    return funnel.channel_conversion_gaps(Layers(spark, data_dir).table("funnel_daily"))


def funnel_ordered_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-ordered view-cart-purchase funnel and median step durations per channel."""
    return funnel.sequential_funnel(Layers(spark, data_dir).table("fact_web_events"))


def approx_visitor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct session and customer counts per month and channel, with totals."""
    return visitors.estimate_reach(Layers(spark, data_dir).table("fact_web_events"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions, customers, products and campaigns that account for at least 1% of traffic."""
    return visitors.heavy_hitters(Layers(spark, data_dir).table("fact_web_events"))


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor identities by linking sessions that share a customer ID."""
    return visitors.resolve_identities(Layers(spark, data_dir).table("fact_web_events"))
