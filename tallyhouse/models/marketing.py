"""Campaign performance reported by ad platforms, and reconciliation against booked orders."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import exact_sum, round_half_up, rounded_ratio
from tallyhouse.functions.numbers import parse_currency
from tallyhouse.functions.sql import SqlModel, named_columns
from tallyhouse.functions.text import clean_id
from tallyhouse.models.fulfillment import with_revenue
from tallyhouse.operators.asof import join_latest, join_nearest
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ranking import get_top_rows
from tallyhouse.runtime import materialize

# Ad reports pass through the silver layer unchanged, so their amounts are parsed here.
_SPEND = f"coalesce({parse_currency('string(spend)')}, 0)"
_ATTRIBUTED_REVENUE = "nanvl(double(attributed_revenue), NULL)"


@SqlModel
def marketing_performance(fact_campaign_performance: str, dim_campaign: str) -> str:
    """Compute ad totals, click-through rate, conversion rate and ROAS per campaign and region.

    The three rates are ratios of sums. Unparseable spend counts as 0.
    """
    count_columns = ("impressions", "clicks", "conversions")
    return f"""
        SELECT campaign_id, campaign_name, objective, region,
               {", ".join(count_columns)}, spend, attributed_revenue,
               {rounded_ratio("clicks", "impressions")} AS ctr,
               {rounded_ratio("conversions", "clicks")} AS cvr,
               {round_half_up("try_divide(attributed_revenue, spend)")} AS roas
        FROM (
            SELECT campaign_id, region,
                   {", ".join(f"try_sum({name}) AS {name}" for name in count_columns)},
                   {exact_sum("spent")} AS spend,
                   {exact_sum("claimed")} AS attributed_revenue
            FROM (SELECT *, {_SPEND} AS spent, {_ATTRIBUTED_REVENUE} AS claimed
                  FROM {fact_campaign_performance})
            GROUP BY campaign_id, region
        )
        LEFT JOIN (SELECT campaign_id, campaign_name, objective FROM {dim_campaign})
            USING (campaign_id)
    """


def top_roas(performance: DataFrame, limit: int = 10) -> DataFrame:
    """Return the rows of ``marketing_performance`` with the highest return on ad spend."""
    return get_top_rows(performance, ["roas"], ["campaign_id", "region"], limit)


def best_campaigns(
    performance: DataFrame, spend_threshold: float = 500, limit: int = 15
) -> DataFrame:
    """Like ``top_roas``, but require spend above ``spend_threshold`` for a meaningful comparison."""
    top_campaigns = top_roas(
        performance.filter(performance["spend"] > spend_threshold), limit
    )
    return top_campaigns.select(
        "campaign_name", "objective", "region", "spend", "attributed_revenue", "roas"
    )


def attribution_reconciliation(ad_reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile revenue reported by ad platforms with booked order revenue, per campaign."""
    reported = (
        ad_reports.select(
            *named_columns(
                campaign_id=clean_id("string(campaign_id)"),
                spent=_SPEND,
                claimed=_ATTRIBUTED_REVENUE,
            )
        )
        .groupBy("campaign_id")
        .agg(
            *named_columns(
                spend=exact_sum("spent"), attributed_revenue=exact_sum("claimed")
            )
        )
    )
    booked = (
        with_revenue(orders)
        .groupBy(*named_columns(campaign_id="attributed_campaign_id_clean"))
        .agg(
            *named_columns(
                booked_revenue=exact_sum("revenue"),
                orders="count(DISTINCT order_id_clean)",
            )
        )
    )
    measures = ("spend", "attributed_revenue", "booked_revenue", "orders")
    return (
        reported.filter("campaign_id IS NOT NULL")
        .join(booked.filter("campaign_id IS NOT NULL"), "campaign_id", "full")
        .select(
            "campaign_id",
            *named_columns(**{name: f"coalesce({name}, 0)" for name in measures}),
        )
        .selectExpr(
            "*",
            "try_divide(attributed_revenue, booked_revenue) AS attribution_ratio",
            "try_divide(booked_revenue, spend) AS booked_roas",
        )
    )


def last_touch_attribution(
    orders: DataFrame, events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each order line to the campaign of the customer's latest preceding touchpoint.

    Lines with no touchpoint within ``lookback`` are grouped under a null campaign.
    ``agreeing_rows`` counts the lines whose recorded attribution matches the last-touch campaign.
    """
    touchpoints = (
        events.filter("campaign_id_clean IS NOT NULL AND customer_id_clean IS NOT NULL")
        .groupBy("customer_id_clean", *named_columns(time="event_ts_dt"))
        .agg(*named_columns(campaign_id="min(campaign_id_clean)"))
    )
    order_totals = (
        with_revenue(orders)
        .groupBy(
            "customer_id_clean",
            *named_columns(time="order_dt", own="attributed_campaign_id_clean"),
        )
        .agg(*named_columns(lines="count(*)", revenue="sum(revenue)"))
    )
    return (
        join_latest(
            order_totals,
            touchpoints,
            ["customer_id_clean"],
            "time",
            "campaign_id",
            lookback,
        )
        .groupBy("campaign_id")
        .agg(
            *named_columns(
                order_rows="sum(lines)",
                revenue=exact_sum("revenue"),
                agreeing_rows="sum(IF(own = campaign_id, lines, 0))",
            )
        )
    )


def match_purchases_to_orders(
    events: DataFrame, orders: DataFrame, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Match each purchase event without an order id to the nearest order in time.

    Candidates are orders for the same customer and product within ``tolerance``. Unlinked purchases
    are a tiny fraction of the web log, so they are materialized to scan the log only once. Orders
    always have their timestamp in the shuffle key, which avoids skew from guest accounts.
    """
    join_keys = ["customer_id_clean", "product_id_clean"]
    lookup_keys = [*join_keys, "event_ts_dt"]
    unlinked_purchases = materialize(
        events.filter("event_type = 'purchase' AND order_id_clean IS NULL").select(
            "event_id", *lookup_keys
        )
    )
    candidates = (
        orders.filter("order_id_clean IS NOT NULL")
        .groupBy(*join_keys, *named_columns(event_ts_dt="order_dt"))
        .agg(*named_columns(matched_order_id="min(order_id_clean)"))
    )
    distinct_purchases = unlinked_purchases.select(*lookup_keys).distinct()
    matches = join_nearest(
        distinct_purchases,
        candidates,
        join_keys,
        "event_ts_dt",
        "matched_order_id",
        tolerance,
    )
    return lookup(unlinked_purchases, matches, lookup_keys)
