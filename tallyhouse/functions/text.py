"""Expressions for whitespace trimming, id normalization and row fingerprints."""

from collections.abc import Iterable

from tallyhouse.functions.sql import identifier, literal

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that source systems use for a missing id (case-insensitive).
MISSING_IDS = ("", "nan", "none", "null")


def strip_space(text: str) -> str:
    """Trim Unicode whitespace from both ends. Spark's ``trim`` removes only ASCII spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def padded_pattern(pattern: str) -> str:
    """Build an anchored regex literal for ``pattern`` that allows surrounding whitespace."""
    return rf"r'^\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z'"


def byte_at(text: str, position: int) -> str:
    """Return the byte at a 1-based position in a string. Negative positions count from the end.

    Checking a few bytes is much cheaper than a regex match.
    """
    return f"substr(binary({text}), {position}, 1)"


def clean_id(text: str) -> str:
    """Trim an id and convert missing-value placeholders to null, preserving case.

    Nearly every id starts and ends with visible ASCII and is too long to be a placeholder.
    A fast path returns those ids unchanged, which is several times faster than trimming them.
    """
    last_byte = byte_at(text, -1)
    is_clean = (
        f"octet_length({text}) > {max(map(len, MISSING_IDS))} AND {text} >= '!' AND {text} <= '~' "
        f"AND {last_byte} >= binary('!') AND {last_byte} <= binary('~')"
    )
    stripped = strip_space(text)
    placeholders = f"array({', '.join(map(literal, MISSING_IDS))})"
    is_present = f"NOT array_contains({placeholders}, lower({stripped}))"
    return f"CASE WHEN {is_clean} THEN {text} WHEN {is_present} THEN {stripped} END"


def clean_device_id(text: str) -> str:
    """Clean and lowercase a device id, because devices report ids with inconsistent casing.

    The root collation keeps the result independent of the executors' locale.
    """
    return f"CAST(lower(collate({clean_id(text)}, 'UNICODE')) AS STRING)"


def row_fingerprint(columns: Iterable[str]) -> tuple[str, str]:
    """Return two 64-bit hashes that replace a wide row in equality comparisons.

    Spark's hash functions skip nulls, so a null indicator is hashed along with each column's value.
    """
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in map(identifier, columns)
    )
    return f"xxhash64(1, {hash_inputs})", f"xxhash64(2, {hash_inputs})"
