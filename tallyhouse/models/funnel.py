"""The web funnel from product view through cart to purchase.

There are three funnel definitions. The *strict* funnel counts visits, and a stage counts only if
all earlier stages occurred on the same day, in any order. The *event* funnel counts individual
events. The *sequential* funnel follows each session in timestamp order, across days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import flag, rounded_ratio
from tallyhouse.functions.sql import SqlModel, literal, named_columns
from tallyhouse.functions.timestamps import seconds_between
from tallyhouse.models.dimensions import with_channel_name, with_product_type
from tallyhouse.operators.cleaning import MissingColumnError
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.profile import union_all
from tallyhouse.operators.ranking import exact_median, get_top_rows
from tallyhouse.runtime import materialize, materialize_all

# Maps each stage's event type to its visit-level flag column, in funnel order.
STAGES = {
    "product_view": "has_view",
    "add_to_cart": "has_cart",
    "purchase": "has_purchase",
}
EVENT_TYPES = (
    "page_view",
    "search",
    "product_view",
    "add_to_cart",
    "remove_from_cart",
    "checkout_start",
    "purchase",
)
VISIT_KEYS = (
    "event_date",
    "sales_channel_id_clean",
    "session_id_clean",
    "product_id_clean",
)
SEGMENT_KEYS = ("event_date", "sales_channel_id", "product_type")
FUNNEL_SCHEMA = """
    event_date date, sales_channel_id string, channel_name string, product_type string,
    product_view bigint, add_to_cart bigint, purchase bigint,
    pv_to_atc_rate double, atc_to_purchase_rate double"""

# Each conversion rate's numerator and denominator.
_RATES = {
    "pv_to_atc_rate": ("add_to_cart", "product_view"),
    "atc_to_purchase_rate": ("purchase", "add_to_cart"),
}


def _event_type_in(event_types: Sequence[str]) -> str:
    return f"event_type IN ({', '.join(map(literal, event_types))})"


def _require_sessions(events: DataFrame) -> None:
    if "session_id_clean" not in events.columns:
        raise MissingColumnError(
            "The funnel needs a session_id column in fact_web_events"
        )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, which is null if the event timestamp could not be parsed."""
    return events.selectExpr("*", "date(event_ts_dt) AS event_date")


def enrich_events(
    events: DataFrame, products: DataFrame, channels: DataFrame
) -> DataFrame:
    """Add the event date, product type and channel name to each event."""
    enriched = with_channel_name(
        with_product_type(with_event_date(events), products), channels
    )
    return enriched.select(
        *events.columns, "event_date", "product_type", "channel_name"
    )


def build_visits(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per day, channel, session and product, with a flag per stage."""
    _require_sessions(events)
    stage_flags = {
        column: f"max({flag(_event_type_in([stage]))})"
        for stage, column in STAGES.items()
    }
    return (
        with_event_date(events).groupBy(*VISIT_KEYS).agg(*named_columns(**stage_flags))
    )


def build_funnel_visits(events: DataFrame) -> DataFrame:
    """Like ``build_visits``, but first set the session id of non-funnel events to null.

    These events only ensure that their segment appears in the output, so partial aggregation can
    combine them before the shuffle.
    """
    _require_sessions(events)
    session_expr = f"IF({_event_type_in(list(STAGES))}, session_id_clean, NULL) AS session_id_clean"
    return build_visits(events.selectExpr("* EXCEPT (session_id_clean)", session_expr))


def merge_visits(parts: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Merge partial visits that arrived separately, adding any SQL ``extra_aggregates``."""
    stage_flags = {column: f"max({column})" for column in STAGES.values()}
    return parts.groupBy(*VISIT_KEYS).agg(
        *named_columns(**stage_flags, **extra_aggregates)
    )


def reached_stages(
    stage_flags: Sequence[str] = tuple(STAGES.values()),
) -> dict[str, str]:
    """Return a SQL expression per stage that is 1 if its flag and all earlier flags are set."""
    return {
        stage: " * ".join(stage_flags[: index + 1])
        for index, stage in enumerate(STAGES)
    }


def with_strict_stages(flagged_visits: DataFrame) -> DataFrame:
    """Add one column per stage that is 1 if the stage counts in the strict funnel."""
    return flagged_visits.select("*", *named_columns(**reached_stages()))


def session_flags(
    events: DataFrame, products: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return the raw and strict-funnel stage flags for each visit."""
    enriched = with_channel_name(
        with_product_type(with_strict_stages(build_visits(events)), products), channels
    )
    return enriched.select(
        *VISIT_KEYS, "channel_name", "product_type", *STAGES.values(), *STAGES
    )


def segment_counts(visits: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the visits' stage columns per day, channel id and product type."""
    return (
        with_product_type(visits, products)
        .withColumnRenamed("sales_channel_id_clean", "sales_channel_id")
        .groupBy(*SEGMENT_KEYS)
        .agg(*named_columns(**{stage: f"sum({stage})" for stage in STAGES}))
    )


def with_rates(counts: DataFrame, channels: DataFrame) -> DataFrame:
    """Add channel names and conversion rates to the stage counts of each segment."""
    rates = {
        name: f"try_divide({numerator}, {denominator})"
        for name, (numerator, denominator) in _RATES.items()
    }
    return with_channel_name(counts, channels, "sales_channel_id").select(
        "event_date",
        "sales_channel_id",
        "channel_name",
        "product_type",
        *STAGES,
        *named_columns(**rates),
    )


def build_strict_funnel(
    flagged_visits: DataFrame, products: DataFrame, channels: DataFrame
) -> DataFrame:
    """Build the strict daily funnel from the given visits."""
    return with_rates(
        segment_counts(with_strict_stages(flagged_visits), products), channels
    )


def strict_funnel(
    events: DataFrame, products: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count visits at each strict stage per day, channel and product type, including null keys."""
    return build_strict_funnel(build_funnel_visits(events), products, channels)


@SqlModel
def funnel_daily(funnel_daily: str) -> str:
    """Expose the gold funnel unchanged, for dashboards that can only read the mart layer."""
    return f"TABLE {funnel_daily}"


def count_event_types(
    events: DataFrame, keys: Sequence[str], event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Count non-null event ids per day and ``keys``, with a column per type plus ``other_types``.

    Events with a null timestamp, type or key are excluded. Conditional aggregation needs one
    shuffle, whereas ``pivot`` needs two.
    """
    conditions = {name: _event_type_in([name]) for name in event_types}
    conditions["other_types"] = f"NOT {_event_type_in(event_types)}"
    counts = {
        name: f"count(event_id) FILTER (WHERE {sql})"
        for name, sql in conditions.items()
    }
    # Drop null dates after aggregating: filtering first would parse each timestamp twice.
    return (
        with_event_date(events)
        .dropna(subset=["event_type", *keys])
        .groupBy("event_date", *keys)
        .agg(*named_columns(**counts, _dated="count(event_date)"))
        .filter("_dated > 0")
        .drop("_dated")
    )


def event_type_pivot(
    events: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Count events per day and channel, with one column per event type."""
    counts = count_event_types(events, ["sales_channel_id_clean"], event_types)
    return counts.withColumnRenamed("sales_channel_id_clean", "sales_channel_id")


def event_funnel(
    events: DataFrame, products: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute view and cart event counts and conversion rates per day, channel and product type.

    Events without a channel name or product type are excluded. Sessions are ignored, so a rate can
    exceed 1. The purchase count is used in its rate but dropped from the output.
    """
    counts = count_event_types(
        with_product_type(events, products),
        ["sales_channel_id_clean", "product_type"],
        list(STAGES),
    ).withColumnRenamed("sales_channel_id_clean", "sales_channel_id")
    return (
        with_rates(counts, channels).filter("channel_name IS NOT NULL").drop("purchase")
    )


def latest_funnel_rows(funnel: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest daily funnel rows. Null dates sort first so that they get noticed."""
    latest = get_top_rows(
        funnel, ["event_date IS NULL", "event_date"], SEGMENT_KEYS[1:], limit
    )
    counts = {stage: f"coalesce({stage}, 0)" for stage in STAGES}
    return latest.select(
        *named_columns(date="event_date"),
        "channel_name",
        "product_type",
        *named_columns(**counts),
        *_RATES,
    )


def conversion_by_segment(funnel: DataFrame) -> DataFrame:
    """Compute full-period conversion per channel name and per product type, as ratios of sums."""
    unpivot_expr = "stack(2, 'channel', channel_name, 'product_type', product_type) AS (dimension, segment)"
    return (
        funnel.selectExpr(unpivot_expr, *STAGES)
        .groupBy("dimension", "segment")
        .agg(*named_columns(**{stage: f"sum({stage})" for stage in STAGES}))
        .select(
            "*",
            *named_columns(
                **{name: rounded_ratio(*operands) for name, operands in _RATES.items()}
            ),
        )
    )


def channel_conversion_gaps(funnel: DataFrame) -> DataFrame:
    """Compare each channel's view-to-cart rate with the rate expected for its product mix.

    The expected rate weights each product type's cross-channel rate by the channel's own views,
    so a channel is not penalized for showing product types that convert poorly everywhere.
    ``carts_missed`` is negative when a channel performs better than expected.
    """
    product_type_window = "OVER (PARTITION BY product_type)"
    return (
        funnel.groupBy("sales_channel_id", "channel_name", "product_type")
        .agg(*named_columns(views="sum(product_view)", carts="sum(add_to_cart)"))
        .filter("views > 0")
        .selectExpr(
            "*",
            f"views * (sum(carts) {product_type_window} / sum(views) {product_type_window}) AS expected",
        )
        .groupBy("sales_channel_id", "channel_name")
        .agg(
            *named_columns(
                product_view="sum(views)",
                add_to_cart="sum(carts)",
                pv_to_atc_rate="sum(carts) / sum(views)",
                expected_rate="sum(expected) / sum(views)",
                carts_missed="sum(expected - carts)",
            )
        )
    )


def sequential_funnel(events: DataFrame) -> DataFrame:
    """Count journeys that reach each stage in order, with median seconds per step, by channel.

    A journey is a session's events for one product and channel. Each step is the earliest event
    of its type at or after the previous step. This uses a lookup join and ``min``, because a
    window partitioned by journey would be skewed by the session id that cookieless clients share.
    """
    _require_sessions(events)
    # Cleaned ids are never empty, so '' is a safe sentinel for a null channel in the join keys.
    journey_keys = ["session_id_clean", "product_id_clean", "channel"]
    journey_events = events.dropna(subset=journey_keys[:2]).select(
        *journey_keys[:2],
        *named_columns(channel="coalesce(sales_channel_id_clean, '')"),
        "event_type",
        "event_ts_dt",
    )
    view, cart, purchase = STAGES
    viewed, conversion_events = materialize_all(
        journey_events.filter(_event_type_in([view]))
        .groupBy(*journey_keys)
        .agg(*named_columns(seconds="0D", reached_dt="min(event_ts_dt)"))
        .filter("reached_dt IS NOT NULL"),
        journey_events.filter(_event_type_in([cart, purchase])).distinct(),
    )

    def find_next_step(previous_step: DataFrame, stage: str) -> DataFrame:
        elapsed_seconds = seconds_between("reached_dt", "event_ts_dt")
        return (
            lookup(
                conversion_events.filter(_event_type_in([stage])),
                previous_step,
                journey_keys,
            )
            .filter("event_ts_dt >= reached_dt")
            .groupBy(*journey_keys)
            .agg(
                *named_columns(
                    seconds=f"min({elapsed_seconds})", reached_dt="min(event_ts_dt)"
                )
            )
        )

    carted = materialize(find_next_step(viewed, cart))
    steps = {
        "viewed": viewed,
        "carted": carted,
        "purchased": find_next_step(carted, purchase),
    }
    step_durations = union_all(
        step_df.select(
            *named_columns(sales_channel_id="nullif(channel, '')", step=literal(step)),
            "seconds",
        )
        for step, step_df in steps.items()
    )
    return (
        exact_median(step_durations, ["sales_channel_id", "step"], "seconds")
        .groupBy("sales_channel_id")
        .agg(
            *named_columns(
                **{step: f"sum(IF(step = '{step}', values, 0))" for step in steps},
                median_seconds_to_cart="max(median) FILTER (WHERE step = 'carted')",
                median_seconds_to_purchase="max(median) FILTER (WHERE step = 'purchased')",
            )
        )
    )
