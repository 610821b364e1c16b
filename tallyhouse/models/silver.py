"""Cleaning rules for the silver layer.

Cleaning preserves every row and raw column. It adds ids as ``*_clean``, timestamps as ``*_dt``,
amounts as ``*_num`` and data quality flags as ``is_*_bad``. Flagged values are not repaired.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.numbers import parse_currency, parse_number, parse_temperature
from tallyhouse.functions.sql import literal
from tallyhouse.functions.text import clean_device_id, clean_id
from tallyhouse.functions.timestamps import parse_timestamp
from tallyhouse.operators.cleaning import (
    FlagRule,
    MissingSourcePolicy,
    ParseRule,
    Parser,
    Rule,
    apply_rules,
    flag_unparseable,
)

FAIL = MissingSourcePolicy.FAIL
SKIP = MissingSourcePolicy.SKIP
FILL = MissingSourcePolicy.FILL


def _id_rule(
    source: str, if_absent: MissingSourcePolicy = FAIL, reader: Parser = clean_id
) -> ParseRule:
    return ParseRule(f"{source}_clean", source, reader, if_absent)


def _timestamp_rule(
    source: str, target: str, if_absent: MissingSourcePolicy = FAIL
) -> ParseRule:
    return ParseRule(target, source, parse_timestamp, if_absent)


def _amount_rule(
    source: str, if_absent: MissingSourcePolicy = FAIL, reader: Parser = parse_number
) -> ParseRule:
    return ParseRule(f"{source}_num", source, reader, if_absent)


def _with_parse_error_flag(rule: ParseRule) -> tuple[ParseRule, FlagRule]:
    return rule, flag_unparseable(rule.source, rule.target)


def _invalid_prefix_flag(target: str, source: str, prefix: str) -> FlagRule:
    return FlagRule(target, source, f"startswith({source}_clean, {literal(prefix)})")


RULES: dict[str, tuple[Rule, ...]] = {
    "dim_customer": (
        _id_rule("customer_id"),
        *_with_parse_error_flag(_timestamp_rule("signup_date", "signup_dt")),
    ),
    "dim_device": (
        _id_rule("device_id", reader=clean_device_id),
        _id_rule("product_id"),
        *_with_parse_error_flag(_timestamp_rule("activated_date", "activated_dt")),
    ),
    "dim_product": (
        _id_rule("product_id"),
        _id_rule("primary_supplier_id"),
        *_with_parse_error_flag(_timestamp_rule("launch_date", "launch_dt")),
        *_with_parse_error_flag(_amount_rule("msrp")),
    ),
    "dim_sales_channel": (
        _id_rule("sales_channel_id"),
        *_with_parse_error_flag(_timestamp_rule("launch_date", "launch_dt")),
    ),
    "fact_device_telemetry": (
        _id_rule("device_id", reader=clean_device_id),
        _timestamp_rule("telemetry_ts", "telemetry_ts_dt"),
        _amount_rule("temp_c", FILL, parse_temperature),
    ),
    "fact_firmware_updates": (
        _id_rule("device_id", FILL, clean_device_id),
        _timestamp_rule("update_ts", "update_ts_dt"),
    ),
    "fact_orders": (
        _id_rule("order_id"),
        _id_rule("customer_id", SKIP),
        _id_rule("product_id", SKIP),
        _id_rule("sales_channel_id", SKIP),
        _id_rule("attributed_campaign_id", SKIP),
        _timestamp_rule("order_date", "order_dt"),
        _timestamp_rule("delivery_date", "delivery_dt"),
        _timestamp_rule("return_date", "return_dt", FILL),
        flag_unparseable("order_date", "order_dt"),
        flag_unparseable("delivery_date", "delivery_dt"),
        *_with_parse_error_flag(_amount_rule("units_sold", SKIP)),
        *_with_parse_error_flag(_amount_rule("unit_price", SKIP)),
        *_with_parse_error_flag(_amount_rule("net_unit_price", SKIP)),
        *_with_parse_error_flag(_amount_rule("discount_pct", SKIP)),
        *_with_parse_error_flag(_amount_rule("msrp", SKIP)),
    ),
    "fact_shipments": (
        _id_rule("order_id"),
        _id_rule("warehouse_id", FILL),
        _timestamp_rule("ship_date", "ship_dt"),
        _timestamp_rule("promised_delivery_date", "promised_dt"),
        _timestamp_rule("actual_delivery_date", "actual_dt"),
        _amount_rule("shipping_cost", FILL, parse_currency),
        FlagRule(
            "is_order_id_format_bad",
            "order_id",
            "contains(order_id, 'ORD') AND NOT contains(order_id, '-')",
        ),
    ),
    "fact_warranty_claims": (
        _id_rule("order_id"),
        _id_rule("device_id", FILL, clean_device_id),
        _timestamp_rule("claim_date", "claim_dt"),
        _invalid_prefix_flag("is_order_prefix_bad", "order_id", "OR-"),
    ),
    "fact_web_events": (
        _id_rule("session_id", SKIP),
        _id_rule("customer_id"),
        _id_rule("order_id", SKIP),
        _id_rule("product_id", SKIP),
        _id_rule("campaign_id", SKIP),
        _id_rule("sales_channel_id", SKIP),
        *_with_parse_error_flag(_timestamp_rule("event_ts", "event_ts_dt")),
        _amount_rule("event_value", FILL),
        _invalid_prefix_flag("is_customer_id_prefix_bad", "customer_id", "CST-"),
    ),
}


def clean_table(
    table: str, raw_df: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Apply a raw table's silver rules. Tables without rules pass through, regardless of schema.

    Every date column also accepts the additional ``date_formats``; see ``parse_timestamp``.
    """

    def with_date_formats(rule: Rule) -> Rule:
        if isinstance(rule, ParseRule) and rule.reader is parse_timestamp:
            return replace(rule, reader=partial(parse_timestamp, layouts=date_formats))
        return rule

    return apply_rules(
        raw_df, [with_date_formats(rule) for rule in RULES.get(table, ())], table
    )
