"""Expressions that parse mixed-format timestamps and compute time differences.

All timestamps are ``timestamp_ntz``, so no result depends on the session time zone.
"""

import re
from collections.abc import Sequence
from datetime import date

from tallyhouse.functions.text import byte_at, padded_pattern

MICROS_PER_DAY = 86_400_000_000

_YEAR = r"(?!0000)\d{4}"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_HOUR_MINUTE = r"(?:2[0-3]|[01]?\d):[0-5]\d"
_SECONDS = r":[0-5]\d"
_TIME = rf"(?: {_HOUR_MINUTE}(?:{_SECONDS})?)?"

_FORMAT_PATTERNS = (
    # Group 1: full ISO. The zone offset is not captured, so it is dropped rather than applied.
    rf"({_YEAR}-{_MONTH}-{_DAY}[ T]{_HOUR_MINUTE}{_SECONDS}(?:\.\d++)?)(?:Z|[+-]\d\d:\d\d)?",
    # Group 2: shorter year-first formats.
    rf"({_YEAR}(?:-{_MONTH}-{_DAY}(?:[ T]{_HOUR_MINUTE})?|/{_MONTH}/{_DAY}{_TIME}|[-/]{_MONTH}))",
    # Groups 3 to 7: month first.
    rf"({_MONTH})([-/])({_DAY})\4({_YEAR})({_TIME})",
    # Groups 8 to 12: day first, reached only when the first number cannot be a month.
    rf"({_DAY})([-/])({_MONTH})\9({_YEAR})({_TIME})",
)
_ANY_FORMAT_PATTERN = padded_pattern("|".join(_FORMAT_PATTERNS))
# One replacement per format. Capture groups of the formats that did not match are empty.
_YEAR_FIRST_REPLACEMENT = "".join(("$1", "$2", "$6$4$3$4$5$7", "$11$9$10$9$8$12"))

_MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()
# Fields supported in custom date formats.
_FIELD_PATTERNS = {
    "yyyy": _YEAR,
    "MMMM": "|".join(_MONTH_NAMES),
    "MMM": "|".join(name[:3] for name in _MONTH_NAMES),
    **dict.fromkeys(("M", "d", "H"), r"\d\d?"),
    **dict.fromkeys(("MM", "dd", "HH"), r"\d\d"),
    **dict.fromkeys(("mm", "ss"), r"[0-5]\d"),
}


def _parse_with_format(text: str, fmt: str) -> str:
    """Parse a string that matches ``fmt`` exactly. Spark's parser would raise on near matches."""
    pattern, tokens = "", {}
    for match in re.finditer(r"([A-Za-z])\1*|.", fmt, re.DOTALL):
        if match[0] in _FIELD_PATTERNS:
            tokens[match[1]] = (match[0], len(tokens) + 1)
            pattern += f"({_FIELD_PATTERNS[match[0]]})"
        elif match[1]:
            raise ValueError(
                f"The date layout {fmt!r} may use only: {', '.join(_FIELD_PATTERNS)}"
            )
        else:
            pattern += rf"\x{{{ord(match[0]):x}}}"
    if not set("yMd") <= set(tokens):
        raise ValueError(f"The date layout {fmt!r} needs a year, a month and a day")
    pattern = padded_pattern(f"(?i){pattern}")

    def extract_field(letter: str) -> str:
        if letter not in tokens:
            return "0"
        token, group = tokens[letter]
        extracted = f"regexp_extract({text}, {pattern}, {group})"
        if token.startswith("MMM"):
            return f"find_in_set(lower({extracted}), '{_FIELD_PATTERNS[token].replace('|', ',')}')"
        return f"int({extracted})"

    fields = ", ".join(map(extract_field, "yMdHms"))
    return f"IF({text} RLIKE {pattern}, try_make_timestamp_ntz({fields}), NULL)"


def parse_timestamp(text: str, layouts: Sequence[str] = ()) -> str:
    """Parse a date or timestamp whose format varies by row; return null if it is unparseable.

    Accepted dates are ``yyyy-M-d``, ``yyyy/M/d``, ``M/d/yyyy`` and ``M-d-yyyy`` (day first where
    month first is impossible), with an optional ``H:mm[:ss]``. ISO strings may also have a ``T``,
    fractional seconds and a zone offset. ``yyyy-M`` and ``yyyy/M`` mean the first of the month.
    Other strings fall back to the custom formats in ``layouts``, such as ``d MMM yyyy``, with
    case-insensitive English month names.

    The string is normalized to ISO and cast once. Trying each format in turn would make the JVM
    throw an exception per mismatch. Most values are already ``yyyy-MM-dd[ HH:mm:ss]``. A fast
    path detects them from their length and a few bytes, and the cast validates the rest.
    """
    separators = f"concat({byte_at(text, 5)}, {byte_at(text, -6)}, {byte_at(text, -3)})"
    is_iso = (
        f"{separators} = CASE octet_length({text}) "
        "WHEN 19 THEN binary('-::') WHEN 10 THEN binary('---') END "
        f"AND contains(binary('123456789'), {byte_at(text, 1)}) "
        f"AND contains(binary('0123456789'), {byte_at(text, -1)})"
    )
    normalized = f"replace(regexp_replace({text}, {_ANY_FORMAT_PATTERN}, '{_YEAR_FIRST_REPLACEMENT}'), '/', '-')"
    default_expr = (
        f"try_cast(CASE WHEN {is_iso} THEN {text} "
        f"WHEN {text} RLIKE {_ANY_FORMAT_PATTERN} THEN {normalized} END AS TIMESTAMP_NTZ)"
    )
    fallback_exprs = ", ".join(_parse_with_format(text, fmt) for fmt in layouts)
    return (
        f"coalesce({default_expr}, {fallback_exprs})"
        if fallback_exprs
        else default_expr
    )


def micros_between(start: str, end: str) -> str:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND)"


def seconds_between(start: str, end: str) -> str:
    """Return the signed, fractional number of seconds from ``start`` to ``end``."""
    return f"({micros_between(start, end)} / 1e6)"


def days_between(start: str, end: str) -> str:
    """Return the 24-hour days from ``start`` to ``end``, rounded down: minus one hour gives -1."""
    micros = micros_between(start, end)
    return f"int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY})"


def month_start(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'MONTH')"


def midnight_literal(day: date) -> str:
    """Return the start of a day as a SQL literal."""
    return f"TIMESTAMP_NTZ '{day.isoformat()}'"
