"""Expressions that parse numeric strings."""

from tallyhouse.functions.text import padded_pattern, strip_space

_NUMBER = padded_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")
_INTEGER = padded_pattern(r"[+-]?\d++")
_SIMPLE_NUMBER = r"r'^\d{1,18}+\.?\d{0,18}+\z'"


def parse_number(text: str) -> str:
    """Parse decimal or scientific notation as a finite double, and anything else as null.

    A plain cast would also accept ``NaN``, ``inf``, ``1d`` and ``98.6F``, and a single NaN
    propagates through any sum. Simple decimals take a fast path with no trim or overflow check.
    """
    value = f"try_cast({strip_space(text)} AS DOUBLE)"
    return (
        f"CASE WHEN {text} RLIKE {_SIMPLE_NUMBER} THEN try_cast({text} AS DOUBLE) "
        f"WHEN {text} RLIKE {_NUMBER} AND abs({value}) < double('Infinity') THEN {value} END"
    )


def parse_currency(text: str) -> str:
    """Parse a number, ignoring ``$`` signs. Values with thousands separators yield null."""
    return parse_number(f"replace({text}, '$', '')")


def parse_temperature(text: str) -> str:
    """Parse a number, ignoring any uppercase ``C``. Values with other units yield null."""
    return parse_number(f"replace({text}, 'C', '')")


def parse_integer(text: str) -> str:
    """Parse an optionally signed 64-bit integer. Anything else, even ``2.0``, yields null."""
    return f"CASE WHEN {text} RLIKE {_INTEGER} THEN try_cast({strip_space(text)} AS BIGINT) END"
