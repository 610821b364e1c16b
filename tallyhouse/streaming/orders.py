"""Streaming job that tracks late orders from the order and shipment streams."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sql import named_columns
from tallyhouse.models.fulfillment import (
    PARCEL_MERGE_AGGREGATES,
    SHIPMENT_SUMMARY,
    parcels,
    with_lateness,
    with_revenue,
)
from tallyhouse.models.silver import clean_table
from tallyhouse.sources.segmented_table import SegmentedTable
from tallyhouse.streaming.job import StreamJob

_ORDER_KEY = "order_id_clean"
_DELIVERY_COLUMNS = ("carrier", "warehouse_id", "promised_dt", "actual_dt")


def _get_latest_records(versions: DataFrame) -> DataFrame:
    latest_row_agg = named_columns(
        row=f"max_by(struct(* EXCEPT ({_ORDER_KEY})), batch)"
    )
    return versions.groupBy(_ORDER_KEY).agg(*latest_row_agg).select(_ORDER_KEY, "row.*")


class LateOrders(StreamJob):
    """Maintains one row per late order for customer care.

    The two streams are unioned and aggregated per order instead of joined. This keeps one state
    row per order, lets either side arrive first, and pre-aggregates hot keys before the shuffle.
    Each batch appends a new version of the changed orders that may ever have been late. Reads take
    the latest versions and filter to late orders, so a batch never reads or rewrites that result.
    """

    def start(self, orders: DataFrame, shipments: DataFrame) -> StreamingQuery:
        order_lines = with_revenue(clean_table("fact_orders", orders)).select(
            _ORDER_KEY, "revenue"
        )
        parcel_updates = parcels(clean_table("fact_shipments", shipments))
        delivery_exprs = {name: SHIPMENT_SUMMARY[name] for name in _DELIVERY_COLUMNS}
        order_aggs = named_columns(
            order_rows="count(revenue)",
            revenue="sum(revenue)",
            first_promise="min(promised_dt)",
        )
        order_summary = (
            order_lines.unionByName(parcel_updates, allowMissingColumns=True)
            .filter(f"{_ORDER_KEY} IS NOT NULL")
            .groupBy(_ORDER_KEY)
            .agg(*named_columns(**PARCEL_MERGE_AGGREGATES), *order_aggs)
            .select(
                _ORDER_KEY,
                *named_columns(**delivery_exprs),
                "order_rows",
                "revenue",
                "first_promise",
            )
        )
        return self._run(order_summary, "update", large_state=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        late_candidates = batch_df.filter(
            "order_rows > 0 AND actual_dt > first_promise"
        ).drop("first_promise")
        versions = self._land(late_candidates.selectExpr("*", f"{batch_id}L AS batch"))
        self._table().commit(batch_id, rows=versions)

    def read(self) -> DataFrame:
        late_orders = with_lateness(self._table().read()).filter("is_late = 1")
        return late_orders.select(
            _ORDER_KEY, *_DELIVERY_COLUMNS, "days_late", "order_rows", "revenue"
        )

    def _table(self) -> SegmentedTable:
        return SegmentedTable(self.spark, self.folder, {"rows": _get_latest_records})
