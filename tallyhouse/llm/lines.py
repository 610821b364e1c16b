"""Corpus-wide removal of exact and near-duplicate lines."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.llm.documents import (
    join_findings,
    fingerprint,
    row_key,
    text_or_empty,
    remove_positions,
)
from tallyhouse.llm.edit_join import find_near_duplicate_ids
from tallyhouse.runtime import materialize, scratch_tables


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with an ``id`` that sorts in corpus order."""
    keyed = docs.select(
        "doc_id", row_key(), F.split(text_or_empty(), "\n").alias("lines")
    )
    exploded = keyed.selectExpr(
        "doc_id", "row_key", "posexplode_outer(lines) AS (number, line)"
    )
    non_blank = exploded.filter(F.btrim("line", F.lit(string.whitespace)) != "")
    return non_blank.selectExpr("struct(doc_id, row_key, number) AS id", "line")


def _find_duplicate_lines(
    docs: DataFrame, max_edits: int, least_chars: int
) -> DataFrame:
    """Return the duplicate line ``numbers`` and near-duplicate count (``near``) per affected document."""
    lines = _explode_lines(docs)
    near_duplicates = find_near_duplicate_ids(
        lines.filter(F.length("line") >= least_chars), max_edits
    )
    with scratch_tables(docs.sparkSession) as store:
        keyed = store(lines.select("id", fingerprint(F.col("line")).alias("key")))
        first_occurrences = keyed.groupBy("key").agg(
            *named_columns(first="min(id)", copies="count(*)")
        )
        exact_duplicates = keyed.join(
            store(first_occurrences.filter("copies > 1")), "key"
        ).filter("id > first")
        duplicates = exact_duplicates.selectExpr("id.*", "false AS near").union(
            near_duplicates.selectExpr("id.*", "true")
        )
        doc_aggs = named_columns(
            numbers="sort_array(collect_set(number))", near="count_if(near)"
        )
        return materialize(duplicates.groupBy("row_key").agg(*doc_aggs))


def _text_without_duplicates(duplicates: Column) -> Column:
    deduplicated = F.array_join(
        remove_positions(F.split("text", "\n"), duplicates["numbers"]), "\n"
    )
    return F.when(duplicates.isNull(), F.col("text")).otherwise(deduplicated)


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, least_chars: int = 20
) -> DataFrame:
    """Remove each line of ``text`` that equals, or is within ``max_edits`` of, an earlier line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position. An
    earlier line counts as a match even if it is removed itself. Lines shorter than ``least_chars``
    characters only match exactly. Blank lines and null texts are preserved. Different texts with
    the same id are ordered by a hash. Duplicate rows count as one document, so they all keep the
    same lines.

    Also adds ``removed_lines``, the 0-based positions of the removed lines, and ``n_near``, how
    many of those have no earlier exact duplicate. Uses only built-in SQL.
    """

    def build_columns(duplicates: Column) -> dict[str, Column]:
        return {
            "text": _text_without_duplicates(duplicates),
            "removed_lines": F.coalesce(duplicates["numbers"], F.array()),
            "n_near": F.coalesce(duplicates["near"], F.lit(0)),
        }

    return join_findings(
        docs, _find_duplicate_lines(docs, max_edits, least_chars), build_columns
    )
