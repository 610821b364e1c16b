"""Headline KPIs for the full reporting period."""

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import exact_sum
from tallyhouse.functions.sql import literal
from tallyhouse.models.fulfillment import IS_RETURNED
from tallyhouse.operators.profile import aggregate_to_rows, union_all


def _aggregate_metrics(df: DataFrame, **aggregates: str) -> DataFrame:
    return aggregate_to_rows(
        df,
        [
            {"metric": literal(name), "value": f"double({sql})"}
            for name, sql in aggregates.items()
        ],
    )


def _total(column: str) -> str:
    return f"coalesce({exact_sum(column)}, 0)"


def executive_scorecard(
    fulfillment: DataFrame, funnel: DataFrame, marketing: DataFrame, accuracy: DataFrame
) -> DataFrame:
    """Return ten unrounded sales, delivery, web, ad and forecast KPIs as (metric, value) rows."""
    sales_metrics = _aggregate_metrics(
        fulfillment,
        revenue=_total("revenue"),
        orders="count(DISTINCT order_id_clean)",
        late_shipments="count_if(is_late = 1)",
        on_time_rate="try_divide(count_if(is_late = 0), count(*))",
        return_rate=f"try_divide(count_if({IS_RETURNED}), count(*))",
    )
    web_metrics = _aggregate_metrics(
        funnel, pv_to_atc_rate="try_divide(sum(add_to_cart), sum(product_view))"
    )
    ad_metrics = _aggregate_metrics(
        marketing,
        spend=_total("spend"),
        attributed_revenue=_total("attributed_revenue"),
        roas=f"try_divide({_total('attributed_revenue')}, {_total('spend')})",
    )
    return union_all(
        [
            sales_metrics,
            web_metrics,
            ad_metrics,
            _aggregate_metrics(accuracy, mape="avg(double(mape))"),
        ]
    )
