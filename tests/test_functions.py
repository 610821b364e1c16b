"""Tests for parsing IDs, timestamps and numbers from strings, and for exact arithmetic."""

import math
import random
import re
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.arithmetic import exact_sum, round_half_up, rounded_ratio
from tallyhouse.functions.numbers import (
    parse_currency,
    parse_integer,
    parse_number,
    parse_temperature,
)
from tallyhouse.functions.sql import SqlModel, identifier, literal, named_columns
from tallyhouse.functions.text import (
    WHITE_SPACE,
    clean_device_id,
    clean_id,
    row_fingerprint,
)
from tallyhouse.functions.timestamps import days_between, parse_timestamp
from tests.support import at, make_df, collect_tuples

# The dirty values below are synthetic test data.
ID_CASES = {
    " A-1\t": "A-1",
    "\u00a0ORD-000123\u3000\n": "ORD-000123",
    "two words": "two words",
    "NoNe": None,
    " null ": None,
    "nan": None,
    "  ": None,
    "NA": "NA",
    "N/A": "N/A",
    "nulls": "nulls",
    "größe": "größe",
    None: None,
}
TIMESTAMP_CASES = {
    "08/23/2019": datetime(2019, 8, 23),
    "02/05/2025": datetime(2025, 2, 5),
    "23/08/2019 7:05": datetime(2019, 8, 23, 7, 5),
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-1-2T3:04:05.1234567+09:00": datetime(2025, 1, 2, 3, 4, 5, 123456),
    "\u00a012-1-2025 1:00:00": datetime(2025, 12, 1, 1),
    "2025/03": datetime(2025, 3, 1),
    "2024-02-29": datetime(2024, 2, 29),
    "2024-02-30": None,
    "0000-01-01": None,
    "2025/01/02T03:04": None,
    "2025-01-02 03:04Z": None,
    "2025-01-02 03:04:5Z": None,
    "1/2-2025": None,
    "2025": None,
    "today": None,
    None: None,
}
NUMBER_CASES = {
    " 5 ": 5,
    "1e3": 1000,
    "5.": 5,
    "-.5": -0.5,
    "1e-999": 0,
} | dict.fromkeys(
    (
        "$5",
        "1,200",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "٣",
        ".",
        "",
        None,
    )
)


def parse_values(spark, parser, values) -> dict:
    df = make_df(spark, "text string", [(value,) for value in values]).repartition(2)
    result = df.selectExpr("text", f"{parser('text')} AS value").toArrow().to_pydict()
    return dict(zip(result["text"], result["value"]))


@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (clean_id, ID_CASES),
        (clean_device_id, {" DEV-7 ": "dev-7", "GERÄT-I": "gerät-i", "NULL": None}),
        (parse_timestamp, TIMESTAMP_CASES),
        (parse_number, NUMBER_CASES),
        (
            parse_currency,
            {"$12.50": 12.5, " -$ 3": None, "$-3$": -3, "$1,200": None, "$": None},
        ),
        (
            parse_temperature,
            {"36.5C": 36.5, "36.5 C": 36.5, "36.5c": None, "98.6F": None},
        ),
        (
            parse_integer,
            {" +7\t": 7, "2.0": None, str(-(2**63)): -(2**63), str(2**63): None},
        ),
    ],
)
def test_parsers_return_expected_values(spark, reader, cases):
    assert parse_values(spark, reader, cases) == cases


def generate_mutations(seeds, alphabet: str, count: int) -> set[str]:
    """Generate fuzz inputs by inserting, replacing or deleting up to three characters in a seed."""
    rng, mutations = random.Random(1), set()
    while len(mutations) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(text))
            inserted = rng.choice(["", *alphabet])
            text = text[:index] + inserted + text[index + rng.randint(0, 1) :]
        mutations.add(text)
    return mutations


def reference_parse_timestamp(text: str) -> datetime | None:
    text = text.strip(WHITE_SPACE)
    hh_mm = r"(?P<hour>\d\d?):(?P<minute>\d\d)"
    time = rf"(?: {hh_mm}(?::(?P<second>\d\d))?)?"
    iso_time = rf"(?:[ T]{hh_mm}(?::(?P<second>\d\d)(?:\.(?P<part>\d+))?(?:Z|[+-]\d\d:\d\d)?)?)?"
    year = r"(?P<year>\d{4})"
    month = r"(?P<month>\d\d?)"
    day = r"(?P<day>\d\d?)"
    patterns = [
        f"{year}-{month}-{day}{iso_time}",
        f"{year}/{month}/{day}{time}",
        f"{year}[-/]{month}",
    ]
    patterns += [
        sep.join((*order, year)) + time
        for order in ((month, day), (day, month))
        for sep in "/-"
    ]
    for pattern in patterns:
        if match := re.fullmatch(pattern, text, re.ASCII):
            fields = {
                name: digits for name, digits in match.groupdict().items() if digits
            }
            fields["microsecond"] = fields.pop("part", "").ljust(6, "0")[:6]
            try:
                return datetime(
                    **{"day": 1} | {name: int(n) for name, n in fields.items()}
                )
            except ValueError:
                continue
    return None


def test_parse_timestamp_matches_reference_on_fuzzed_input(spark):
    texts = generate_mutations(
        [text for text in TIMESTAMP_CASES if text],
        "0011223456789--//::  TZ+.\t\u00a0",
        40_000,
    )
    assert parse_values(spark, parse_timestamp, texts) == {
        t: reference_parse_timestamp(t) for t in texts
    }


def test_parse_number_matches_reference_on_fuzzed_input(spark):
    def reference_parse(text: str) -> float | None:
        text = text.strip(WHITE_SPACE)
        match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        return float(text) if match and math.isfinite(float(text)) else None

    texts = generate_mutations(
        [text for text in NUMBER_CASES if text], "0123456789.eE+- \n\u2003fx", 10_000
    )
    assert parse_values(spark, parse_number, texts) == {
        text: reference_parse(text) for text in texts
    }


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text(WHITE_SPACE + "nNaAoOeEuUlL-7~é\x00\x1f", max_size=7), min_size=50)
)
def test_clean_id_matches_reference_and_is_idempotent(spark, texts):
    stripped = {text: text.strip(WHITE_SPACE) for text in texts}
    expected = {
        t: None if s.lower() in ("", "nan", "none", "null") else s
        for t, s in stripped.items()
    }
    expected |= {cleaned: cleaned for cleaned in expected.values()}
    assert parse_values(spark, clean_id, expected) == expected


def test_days_between_floors_elapsed_days(spark):
    cases = {
        timedelta(hours=2): 0,
        timedelta(hours=-1): -1,
        timedelta(0): 0,
        timedelta(days=2): 2,
        timedelta(days=-2): -2,
        timedelta(days=200_000, microseconds=-1): 199_999,
    }
    df = make_df(
        spark,
        "a timestamp_ntz, b timestamp_ntz",
        [(at(), at() + delta) for delta in cases],
    )
    assert collect_tuples(df.selectExpr(days_between("a", "b"))) == [
        (days,) for days in cases.values()
    ]


def test_ratios_round_half_away_from_zero(spark):
    def reference_ratio(numerator: int, denominator: int) -> Decimal | None:
        if denominator == 0 or abs(numerator) >= 10**8 * abs(denominator):
            return None
        quotient = Fraction(numerator, denominator)
        hundredths = math.floor(abs(quotient) * 100 + Fraction(1, 2))
        return Decimal(hundredths if quotient > 0 else -hundredths) / 100

    pairs = [(n, d) for n in range(-210, 210) for d in (0, 3, 8, -8, 40, 200, 1000)]
    pairs += [(2**63 - 1, 1), (-(2**63), 2**62)]
    results = make_df(spark, "n bigint, d bigint", pairs).selectExpr(
        rounded_ratio("n", "d", 2), round_half_up("try_divide(n * 0.1D, d * 0.1D)", 2)
    )
    assert collect_tuples(results) == [(reference_ratio(*pair),) * 2 for pair in pairs]


def test_exact_sum_is_partition_independent_and_handles_extreme_values(spark):
    groups = {
        "cents": ([0.1] * 5_000, 500.0),
        "tiny": ([1e-12, 1e-12], 2e-12),
        "huge": ([1e300, 1e300, 0.5], 2e300),
        "endless": ([math.inf, 1.0], math.inf),
        "nothing": ([None], None),
    }
    rows = [(name, value) for name, (values, _) in groups.items() for value in values]
    amounts = make_df(spark, "name string, value double", rows).repartition(7)
    totals = amounts.groupBy("name").agg(*named_columns(total=exact_sum("value")))
    assert dict(collect_tuples(totals)) == {
        name: total for name, (_, total) in groups.items()
    }


@pytest.mark.parametrize("partitions", [1, 7, 64])
def test_exact_sum_preserves_precision_for_large_totals(spark, partitions):
    price = "IF(id % 4 = 0, 29999999.97D, 9999999.99D) AS value"
    amounts = spark.range(0, 400_000, numPartitions=partitions).selectExpr(
        "id % 4 = 0 AS k", price
    )
    totals = amounts.groupBy("k").agg(*named_columns(total=exact_sum("value")))
    assert collect_tuples(totals, "total") == [(2_999_999_997_000.0,)] * 2


def test_extra_date_formats_are_opt_in(spark):
    day = datetime(2025, 3, 9)
    formats = ["d MMM yyyy", "MMMM d, yyyy", "yyyy.MM.dd HH:mm"]
    valid = {" 9 mAR 2025\u00a0": day, "MARCH 09, 2025": day}
    valid["2025.03.09 02:30"] = day + timedelta(hours=2.5)
    invalid = [
        "30 Feb 2025",
        "9 March 2025",
        "9 Mar 2025 noon",
        "2025x03x09 02:30",
        None,
    ]
    df = make_df(spark, "text string", zip([*valid, *invalid]))
    parsed = df.selectExpr(
        "text", parse_timestamp("text", formats), parse_timestamp("text")
    )
    assert collect_tuples(parsed) == [
        (text, valid.get(text), None) for text in [*valid, *invalid]
    ]
    for fmt in ("MMM yyyy", "EEE d MMM yyyy"):
        with pytest.raises(ValueError, match=fmt):
            parse_timestamp("text", [fmt])


def test_row_fingerprint_distinguishes_null_positions(spark):
    rows = [("a", None), (None, "a"), ("", "a"), ("a", ""), (None, None), ("a", None)]
    hashes = make_df(spark, "x string, y string", rows).selectExpr(
        *row_fingerprint(["x", "y"])
    )
    assert len(set(collect_tuples(hashes))) == 5


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = "it's \\n ${spark.app.name} {x} `y` \n é 🔇"
    result = spark.sql(f"SELECT {literal(text)} AS {identifier('a `b`.c')}")
    assert (result.columns, collect_tuples(result)) == (["a `b`.c"], [(text,)])


def test_sql_model_does_not_leak_temp_views(spark):
    model = SqlModel(lambda numbers: f"SELECT 2 * id FROM {numbers}")
    assert collect_tuples(model(spark.range(2))) == [(0,), (2,)]
    assert model.inputs == ("numbers",)
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]
