"""Finding and removing passages of benchmark items in training documents, with built-in SQL only.

The benchmark's word windows are broadcast as a hash table. Every window of every document probes
it by hash, and a hit counts once the words themselves are equal. Only hits are shuffled.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.llm.documents import (
    join_findings,
    row_key,
    split_by_bitmap_filter,
    text_or_empty,
    remove_positions,
)
from tallyhouse.runtime import materialize, scratch_tables

# ASCII letters and digits, and everything beyond ASCII.
_WORD_CHAR = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Texts are scanned in stretches of this many windows, so that no row in the join is long.
_SEGMENT_LENGTH = 256
# A generous estimate of the bytes that a window takes in the broadcast table.
_WINDOW_BYTES = (
    "96 + 16 * (size(words) + size(items)) + octet_length(concat_ws('', words, items))"
)


def _normalized_words() -> Column:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(f"{_WORD_CHAR}+"), 0).alias("all_words")


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Each distinct window's ``words``, ``hash`` and ``items``. A short item is one window."""
    items = benchmark.select(F.col("item_id").cast("string"), _normalized_words())
    firsts = f"sequence(1, greatest(size(all_words) - {width - 1}, 1))"
    windows = items.selectExpr(
        "item_id",
        f"explode(transform({firsts}, at -> slice(all_words, at, {width}))) AS words",
    )
    distinct = windows.filter("size(words) > 0").groupBy("words")
    return distinct.agg(
        *named_columns(items="collect_set(item_id)", hash="xxhash64(words)")
    )


def _build_document_ngrams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Every window of the given widths, as ``seen``, with the position of its ``first`` word."""
    stretches = docs.select(row_key(), _normalized_words()).selectExpr(
        "row_key",
        f"""inline(transform(
            sequence(0, size(all_words), {_SEGMENT_LENGTH}),
            at -> struct(at, slice(all_words, at + 1, {_SEGMENT_LENGTH + max(widths) - 1}))
        )) AS (base, stretch)""",
    )
    last = f"least(size(stretch) - width, {_SEGMENT_LENGTH - 1})"
    positions = stretches.withColumn(
        "width", F.explode(F.lit(list(widths)))
    ).selectExpr("*", f"explode(IF({last} >= 0, sequence(0, {last}), NULL)) AS at")
    return positions.select(
        "row_key",
        *named_columns(first="base + at", seen="slice(stretch, at + 1, width)"),
    )


def _match_ngrams(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    # Written as an equality, the check would become part of the key and slow down every probe.
    verified = "xxhash64(seen) = hash AND array_contains(array(words), seen)"
    return scanned.join(F.broadcast(windows), F.expr(verified)).selectExpr(
        "row_key", "sequence(first, first + size(words) - 1) AS positions", "items"
    )


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, width: int, broadcast_bytes: int
) -> DataFrame:
    """One row per contaminated document, from one scan per block of the benchmark."""
    with scratch_tables(docs.sparkSession) as store:
        windows = store(_build_benchmark_ngrams(benchmark, width))
        size, widths = windows.selectExpr(
            f"coalesce(sum({_WINDOW_BYTES}), 1)", "sort_array(collect_set(size(words)))"
        ).first()
        scanned = _build_document_ngrams(docs, widths or [width])
        blocks = math.ceil(size / broadcast_bytes)
        hits = [
            store(
                _match_ngrams(
                    scanned, windows.filter(f"pmod(hash, {blocks}) = {block}")
                )
            )
            for block in range(blocks)
        ]
        merged = named_columns(
            positions="sort_array(array_distinct(flatten(collect_set(positions))))",
            items="sort_array(array_distinct(flatten(collect_set(items))))",
        )
        return materialize(
            reduce(DataFrame.union, hits).groupBy("row_key").agg(*merged)
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Mark the words that lie in a window of ``width`` words of a ``benchmark`` text.

    Words are runs of ASCII letters, digits and non-ASCII characters, and A-Z equal a-z. An item
    with fewer words is one window, and one without words matches nothing. Adds ``n_words``,
    ``hit_words`` (positions from zero), ``item_ids`` (distinct, as sorted strings) and
    ``contaminated``. An item whose ``item_id`` is null hits words but is not listed.

    A benchmark whose windows exceed ``broadcast_bytes`` is broadcast in blocks of that size.
    """

    def columns(found: Column) -> dict[str, Column]:
        return {
            "hit_words": F.coalesce(found["positions"], F.array()),
            "item_ids": F.coalesce(found["items"], F.array()),
            "contaminated": found.isNotNull(),
        }

    # Counted ahead of the join, so that a caller who does not select the texts never shuffles them.
    n_words = F.regexp_count(text_or_empty(), F.lit(f"{_WORD_CHAR}+")).cast("long")
    findings = _find_contaminated_docs(docs, benchmark, width, broadcast_bytes)
    return join_findings(docs.withColumn("n_words", n_words), findings, columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """The rows of ``docs`` in which ``find_contamination`` hits no word."""
    keys = _find_contaminated_docs(docs, benchmark, width, broadcast_bytes).select(
        "row_key"
    )
    suspects, clean = split_by_bitmap_filter(docs, row_key(), keys)
    return clean.union(suspects.join(keys, row_key() == keys["row_key"], "left_anti"))


def cut_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Cut each hit word out of ``text``, with the separators after it. All else stays as it is."""

    def columns(found: Column) -> dict[str, Column]:
        # The space in front makes the first piece the one without a word, in every text.
        pieces = F.split(
            F.concat(F.lit(" "), "text"), f"(?<!{_WORD_CHAR})(?={_WORD_CHAR})"
        )
        kept = remove_positions(
            pieces, F.transform(found["positions"], lambda position: position + 1)
        )
        cut = F.substr(F.array_join(kept, ""), F.lit(2))
        return {"text": F.when(found.isNull(), F.col("text")).otherwise(cut)}

    return join_findings(
        docs, _find_contaminated_docs(docs, benchmark, width, broadcast_bytes), columns
    )
