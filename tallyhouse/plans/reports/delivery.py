"""Reports on carriers, warehouses and late deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import lane_effects, rebalancing
from tallyhouse.models import delivery, fulfillment
from tallyhouse.plans.layers import Layers


def shipment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipment records to one row per order ID, including IDs with no matching order."""
    return fulfillment.shipment_rollup(Layers(spark, data_dir).table("fact_shipments"))


def shipping_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late delivery metrics per carrier and warehouse."""
    return Layers(spark, data_dir).mart("shipping_sla")


def worst_shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 lanes (carrier-warehouse pairs) with the highest late rate."""
    return delivery.worst_lanes(shipping_sla(spark, data_dir))


def late_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by mean late rate across warehouses."""
    return delivery.late_rate_by_carrier(shipping_sla(spark, data_dir))


def carrier_delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late rate, delay duration and cost per carrier, for delivered orders only."""
    return delivery.carrier_scorecard(
        Layers(spark, data_dir).table("order_fulfillment")
    )


def repeat_offender_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier-warehouse pairs with an above-average late rate in consecutive months."""
    return delivery.late_lane_streaks(
        Layers(spark, data_dir).table("order_fulfillment")
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail percentiles of parcel delay per carrier and warehouse."""
    return delivery.delay_percentiles(Layers(spark, data_dir).table("fact_shipments"))


def lane_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each lane's lateness into carrier and warehouse effects."""
    return lane_effects.lane_root_cause(
        Layers(spark, data_dir).table("order_fulfillment")
    )


def carrier_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest carrier reallocation that raises the on-time rate by 3-5 percentage points."""
    return rebalancing.rebalancing_plan(
        Layers(spark, data_dir).table("order_fulfillment")
    )
