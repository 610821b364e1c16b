"""Integrity checks for anonymous events, unlinked purchases, and orphaned shipments and claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arithmetic import flag, rounded_ratio
from tallyhouse.functions.sql import SqlModel, literal, named_columns
from tallyhouse.models.funnel import with_event_date
from tallyhouse.operators.lookup import lookup

# These use the raw ids, so they count only the values that the tracker never sent.
_TRACKING_COUNTS = {
    "events": "count(*)",
    "purchases": "count_if(event_type = 'purchase')",
    "anonymous": "count_if(customer_id IS NULL)",
    "unlinked": "count_if(event_type = 'purchase' AND order_id IS NULL)",
}
_MALFORMED_ORDER_ID = r"r'(?i)^ORD?-?(\d+)\z'"


@SqlModel
def data_health(
    fact_web_events: str,
    fact_shipments: str,
    fact_warranty_claims: str,
    fact_orders: str,
) -> str:
    """Compute rates of anonymous events, unlinked purchases, and orphaned shipments and claims."""
    tracking_aggregates = ", ".join(
        f"{sql} AS {name}" for name, sql in _TRACKING_COUNTS.items()
    )

    def orphan_rate_sql(count_column: str) -> str:
        return rounded_ratio(
            f"sum(IF(is_order, 0, {count_column}))", f"sum({count_column})"
        )

    return f"""
        SELECT stack(2,
                     'web_customer_null_rate', {rounded_ratio("anonymous", "events")},
                     'purchase_missing_order_rate', {rounded_ratio("unlinked", "purchases")}
               ) AS (metric, value)
        FROM (SELECT {tracking_aggregates} FROM {fact_web_events})
        UNION ALL
        SELECT stack(2,
                     'shipments_without_orders_rate', {orphan_rate_sql("parcels")},
                     'warranty_without_orders_rate', {orphan_rate_sql("claims")})
        FROM (
            SELECT count_if(source = 1) AS parcels,
                   count_if(source = 2) AS claims,
                   bool_or(source = 0) AND order_id_clean IS NOT NULL AS is_order
            FROM (
                SELECT order_id_clean, 0 AS source FROM {fact_orders}
                UNION ALL SELECT order_id_clean, 1 FROM {fact_shipments}
                UNION ALL SELECT order_id_clean, 2 FROM {fact_warranty_claims}
            )
            GROUP BY order_id_clean
        )
        ORDER BY metric
    """


def tracking_gaps(events: DataFrame, target_percent: int = 10) -> DataFrame:
    """Compute daily rates of anonymous events and unlinked purchases, in batch or streaming mode.

    ``misses_target`` is set when at least ``target_percent`` of a day's purchases have no order id.
    """
    return (
        with_event_date(events)
        .groupBy("event_date")
        .agg(*named_columns(**_TRACKING_COUNTS))
        .select(
            "event_date",
            "events",
            "purchases",
            *named_columns(
                web_customer_null_rate="anonymous / events",
                purchase_missing_order_rate="try_divide(unlinked, purchases)",
                misses_target=flag(
                    f"purchases > 0 AND 100 * unlinked >= {target_percent} * purchases"
                ),
            ),
        )
    )


def orphan_rows(
    shipments: DataFrame, claims: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return shipments and claims with no matching order, including those with a null order id."""

    def to_common_schema(
        df: DataFrame, table: str, id_column: str, malformed_column: str
    ) -> DataFrame:
        return df.select(
            *named_columns(table_name=literal(table), record_id=id_column),
            "order_id",
            "order_id_clean",
            *named_columns(is_malformed=malformed_column),
        )

    child_rows = to_common_schema(
        shipments, "fact_shipments", "shipment_id", "is_order_id_format_bad"
    ).union(
        to_common_schema(
            claims, "fact_warranty_claims", "claim_id", "is_order_prefix_bad"
        )
    )
    order_ids = (
        orders.select("order_id_clean").distinct().selectExpr("*", "true AS found")
    )
    return (
        lookup(child_rows, order_ids, ["order_id_clean"])
        .filter("found IS NULL")
        .drop("found")
    )


def suggest_order_id_repairs(orphans: DataFrame, orders: DataFrame) -> DataFrame:
    """Suggest an existing order for each orphaned id that matches one after normalization.

    ``ORD123``, ``OR-123`` and ``ord-123`` all map to ``ORD-123``. Suggestions are not applied.
    """
    # Unrepairable ids stay unchanged: they are known to match no order and do not create a hot key.
    normalized_id = f"regexp_replace(order_id_clean, {_MALFORMED_ORDER_ID}, 'ORD-$1')"
    order_ids = orders.selectExpr("order_id_clean AS repaired_order_id").distinct()
    orphan_ids = (
        orphans.filter("order_id_clean IS NOT NULL")
        .groupBy("table_name", "order_id_clean")
        .agg(*named_columns(row_count="count(*)"))
    )
    return orphan_ids.join(
        order_ids, F.expr(f"{normalized_id} = repaired_order_id"), "left"
    )
