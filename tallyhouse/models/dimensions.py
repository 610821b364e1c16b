"""Product type and channel name lookups that join cleaned fact ids to stored dimension ids."""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import SqlModel
from tallyhouse.operators.lookup import lookup

DEVICE_KEY = "device_id_clean"


def with_product_type(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_type``, null where ``product_id_clean`` is missing or unmatched."""
    product_types = products.selectExpr(
        "product_id AS product_id_clean", "product_type"
    )
    return facts.join(product_types, "product_id_clean", "left")


def with_channel_name(
    facts: DataFrame, channels: DataFrame, key: str = "sales_channel_id_clean"
) -> DataFrame:
    """Add ``channel_name``, null where the channel id in ``key`` is missing or unmatched."""
    channel_names = channels.selectExpr(f"sales_channel_id AS {key}", "channel_name")
    return facts.join(channel_names, key, "left")


@SqlModel
def device_products(dim_device: str) -> str:
    """Return one row per registered ``device_id_clean`` with its ``product_id_clean``.

    Duplicate registrations resolve to the smallest product id, so joining to this table never
    fans out readings or claims.
    """
    return f"""
        SELECT {DEVICE_KEY}, min(product_id_clean) AS product_id_clean
        FROM {dim_device}
        WHERE {DEVICE_KEY} IS NOT NULL
        GROUP BY {DEVICE_KEY}
    """


def with_device_type(
    totals: DataFrame, devices: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the device's ``product_type`` to an aggregate that has few rows per device."""
    with_product_id = totals.join(device_products(devices), DEVICE_KEY, "left")
    return with_product_type(with_product_id, products).drop("product_id_clean")


def enrich_device_facts(
    facts: DataFrame, devices: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the device's ``product_type`` to readings or claims, tolerating skewed device keys."""
    with_product_id = lookup(facts, device_products(devices), [DEVICE_KEY])
    return with_product_type(with_product_id, products).drop("product_id_clean")
