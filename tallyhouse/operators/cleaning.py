"""Declarative cleaning: append parsed columns and data quality flags without dropping rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame

from tallyhouse.functions.arithmetic import flag
from tallyhouse.functions.sql import identifier, literal, named_columns

Parser = Callable[[str], str]


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


class MissingSourcePolicy(Enum):
    """How to handle a derived column whose source column is missing."""

    FAIL = auto()
    SKIP = auto()
    FILL = auto()


@dataclass(frozen=True)
class ParseRule:
    """Append ``target`` by parsing column ``source`` as a string with ``reader``."""

    target: str
    source: str
    reader: Parser
    if_absent: MissingSourcePolicy = MissingSourcePolicy.FAIL


@dataclass(frozen=True)
class FlagRule:
    """Append ``target``: 1 where the SQL ``condition`` is true, otherwise 0.

    The condition may use raw and derived columns. The rule is skipped if ``source`` is missing.
    """

    target: str
    source: str
    condition: str


Rule = ParseRule | FlagRule


def is_unparseable(raw: str, parsed: str) -> str:
    """Build a SQL predicate for a non-null raw value, including a blank, that parsed to null."""
    return f"{raw} IS NOT NULL AND {parsed} IS NULL"


def flag_unparseable(source: str, target: str) -> FlagRule:
    """Build the ``is_<source>_bad`` rule for values that failed to parse into ``target``."""
    return FlagRule(
        f"is_{source}_bad",
        source,
        is_unparseable(identifier(source), identifier(target)),
    )


def get_flag_columns(df: DataFrame) -> list[str]:
    """Return the names of a cleaned table's quality flag columns."""
    return [
        name for name in df.columns if name.startswith("is_") and name.endswith("_bad")
    ]


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnError`` with the table and column names if any column is missing."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks required column(s): {', '.join(missing)}"
        )


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], table_name: str = "The table"
) -> DataFrame:
    """Append the target columns in rule order. Preserves raw columns and does not shuffle."""
    input_columns = set(df.columns)
    parse_rules = [rule for rule in rules if isinstance(rule, ParseRule)]
    require_columns(
        df,
        (r.source for r in parse_rules if r.if_absent is MissingSourcePolicy.FAIL),
        table_name,
    )

    parse_exprs, output_exprs = [], []
    for rule in rules:
        target = identifier(rule.target)
        if isinstance(rule, FlagRule):
            if rule.source in input_columns:
                output_exprs.append(f"{flag(rule.condition)} AS {target}")
        elif rule.source in input_columns or rule.if_absent is MissingSourcePolicy.FILL:
            source = identifier(rule.source) if rule.source in input_columns else "NULL"
            parse_exprs.append(
                f"{rule.reader(f'CAST({source} AS STRING)')} AS {target}"
            )
            output_exprs.append(target)
    if not output_exprs:
        return df

    targets = {rule.target for rule in rules}
    passthrough = [identifier(name) for name in df.columns if name not in targets]
    return df.selectExpr(*passthrough, *parse_exprs).selectExpr(
        *passthrough, *output_exprs
    )


def profile_parsed_values(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Report the parsed value and row count for each distinct raw value of the given columns.

    Returns ``column_name``, ``raw_value``, ``value``, ``is_bad`` and ``row_count``. The table is
    scanned once and each distinct value is parsed once. All parsers must return the same type.
    """
    structs = ", ".join(
        f"named_struct('column_name', {literal(name)}, 'raw_value', string({identifier(name)}))"
        for name in parsers
    )
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {parser('raw_value')}"
        for name, parser in parsers.items()
    )
    return (
        df.selectExpr(f"inline(array({structs}))")
        .groupBy("column_name", "raw_value")
        .count()
        .selectExpr("*", f"CASE column_name {when_clauses} END AS value")
        .selectExpr(
            "column_name",
            "raw_value",
            "value",
            f"{flag(is_unparseable('raw_value', 'value'))} AS is_bad",
            "count AS row_count",
        )
    )


def count_flagged_values(cleaned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count flagged rows by ``flag_name`` and the ``raw_value`` that triggered the flag."""
    flag_rules = [
        rule
        for rule in rules
        if isinstance(rule, FlagRule) and rule.target in cleaned.columns
    ]
    stack_args = ", ".join(
        f"{literal(rule.target)}, string({identifier(rule.source)}), {identifier(rule.target)}"
        for rule in flag_rules
    )
    return (
        cleaned.selectExpr(
            f"stack({len(flag_rules)}, {stack_args}) AS (flag_name, raw_value, is_set)"
        )
        .filter("is_set = 1")
        .groupBy("flag_name", "raw_value")
        .agg(*named_columns(row_count="count(*)"))
    )
