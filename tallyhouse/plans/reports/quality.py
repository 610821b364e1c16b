"""Reports on device health, firmware and warranty claims."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.anomalies import device_anomalies
from tallyhouse.models import devices, quality
from tallyhouse.models.dimensions import enrich_device_facts
from tallyhouse.plans.layers import Layers

_TELEMETRY = "fact_device_telemetry"
_CLAIMS = "fact_warranty_claims"
_DEVICE_DIMENSIONS = ("dim_device", "dim_product")


def enrich_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned telemetry reading with its device's product type."""
    return enrich_device_facts(
        *Layers(spark, data_dir).tables(_TELEMETRY, *_DEVICE_DIMENSIONS)
    )


def enrich_warranty_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned warranty claim with its device's product type."""
    return enrich_device_facts(
        *Layers(spark, data_dir).tables(_CLAIMS, *_DEVICE_DIMENSIONS)
    )


def product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily device health per product type, joined with its all-time claim metrics."""
    return Layers(spark, data_dir).mart("product_quality")


def quality_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 (day, product type) pairs with the worst crash and disconnect metrics."""
    return quality.crash_hotspots(Layers(spark, data_dir).table("device_health_daily"))


def warranty_claim_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims, approvals and claims per 1,000 orders for each product type."""
    return quality.claim_rate(
        *Layers(spark, data_dir).tables(_CLAIMS, *_DEVICE_DIMENSIONS, "fact_orders")
    )


def quality_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time crash rate, disconnects and claim rate per product type."""
    inputs = Layers(spark, data_dir).tables(
        _TELEMETRY, _CLAIMS, *_DEVICE_DIMENSIONS, "fact_orders"
    )
    return quality.by_product_type(*inputs)


def pre_claim_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize device telemetry for the 30 days before each warranty claim."""
    return quality.pre_claim_telemetry(
        *Layers(spark, data_dir).tables(_CLAIMS, _TELEMETRY)
    )


def firmware_update_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report update success and devices not yet updated, per firmware version and product type."""
    inputs = Layers(spark, data_dir).tables(
        "fact_firmware_updates", *_DEVICE_DIMENSIONS
    )
    return devices.update_success(*inputs)


def crash_rate_by_firmware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes and disconnects by the firmware version installed as of each reading."""
    inputs = Layers(spark, data_dir).tables(
        _TELEMETRY, "fact_firmware_updates", *_DEVICE_DIMENSIONS
    )
    return devices.crash_rate_by_firmware(*inputs)


def device_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect device-days with anomalous crashes, disconnects or temperatures for their product type."""
    return device_anomalies(
        *Layers(spark, data_dir).tables(_TELEMETRY, *_DEVICE_DIMENSIONS)
    )
