"""Multi-touch attribution by removal effects in a first-order Markov chain of campaigns.

A campaign's removal effect is the fraction of the chain's converting paths that pass through it.
Each such path has exactly one last visit to the campaign, and the chain's expected visit counts
match the observed ones. The effect is therefore

    campaign touchpoints * P(converting from the campaign without revisiting it) / conversions,

which avoids solving the chain once per removed campaign.
"""

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import named_columns
from tallyhouse.operators.elimination import solve
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.sequences import with_next_value
from tallyhouse.runtime import keeps_only_its_result, materialize


def _extract_touchpoints(events: DataFrame) -> DataFrame:
    """Return each customer's distinct touchpoints up to the first purchase, with a conversion flag."""
    deduplicated_events = materialize(
        events.filter("customer_id_clean IS NOT NULL")
        .filter("campaign_id_clean IS NOT NULL OR event_type = 'purchase'")
        .groupBy(
            *named_columns(
                customer="customer_id_clean",
                time="event_ts_dt",
                campaign_id="campaign_id_clean",
            )
        )
        .agg(*named_columns(bought="bool_or(event_type = 'purchase')"))
    ).filter("time IS NOT NULL")
    purchases = (
        deduplicated_events.filter("bought")
        .groupBy("customer")
        .agg(*named_columns(first_bought="min(time)"))
    )
    return materialize(
        lookup(
            deduplicated_events.filter("campaign_id IS NOT NULL"),
            purchases,
            ["customer"],
        )
        .filter("first_bought IS NULL OR time <= first_bought")
        .selectExpr(
            "customer", "time", "campaign_id", "first_bought IS NOT NULL AS won"
        )
    )


def _compute_campaign_conversions(transitions: DataFrame, tile_size: int) -> DataFrame:
    """Compute expected conversions through each campaign with one inversion of the count matrix."""
    matrix_entries = transitions.selectExpr(
        "campaign_id AS equation",
        "stack(2, campaign_id, steps, next, IF(next IS NULL, wins, -steps)) AS (unknown, value)",
    )
    return solve(matrix_entries, tile_size).select(
        *named_columns(
            campaign_id="unknown", wins_through="solution / inverse_diagonal"
        )
    )


@keeps_only_its_result
def removal_effects(events: DataFrame, tile_size: int = 1_024) -> DataFrame:
    """Return ``customers``, ``removal_effect`` and ``attributed_purchases`` for each campaign.

    Paths are aggregated into transition counts between campaigns. Self-transitions are excluded
    because they do not affect a path's outcome. Solving takes one pass per ``tile_size``
    campaigns, regardless of path length.
    """
    touchpoints = _extract_touchpoints(events)
    transitions = materialize(
        with_next_value(touchpoints, "customer", "time", "campaign_id")
        .filter("next IS DISTINCT FROM campaign_id")
        .groupBy("campaign_id", "next")
        .agg(*named_columns(steps="count(*)", wins="count_if(won AND next IS NULL)"))
    )
    total_conversions = transitions.selectExpr("coalesce(sum(wins), 0)").first()[0]
    conversions = materialize(_compute_campaign_conversions(transitions, tile_size))
    return (
        touchpoints.groupBy("campaign_id")
        .agg(*named_columns(customers="count(DISTINCT customer)"))
        .join(conversions, "campaign_id")
        .withColumn(
            "all_wins_through", conversions.selectExpr("sum(wins_through)").scalar()
        )
        .selectExpr(
            "campaign_id",
            "customers",
            f"try_divide(wins_through, {total_conversions}) AS removal_effect",
            f"{total_conversions} * try_divide(wins_through, all_wins_through) AS attributed_purchases",
        )
    )
