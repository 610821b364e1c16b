"""Document keys and helpers for adding result columns to documents with arbitrary extra columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

type Columns = Callable[[Column], dict[str, Column]]

_MAX_BITMAP_WORDS = 1 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def fingerprint(*values: Column) -> Column:
    """Hash string or binary values into a 128-bit shuffle key. Values must not be null."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def row_key() -> Column:
    """Hash id and text into a key that separates documents sharing only an id (even null) or text."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return fingerprint(doc_id, text_or_empty()).alias("row_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def extend(docs: DataFrame, value: Column, build_columns: Columns) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``build_columns`` derives from it."""
    temp_col = unique_column_name(docs, "value")
    return (
        docs.withColumn(temp_col, value)
        .withColumns(build_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, build_columns: Columns
) -> DataFrame:
    """Left join ``findings`` and add columns derived from the matching row, which may be null.

    ``findings`` must have at most one row per ``row_key``. If it is materialized, Spark broadcasts
    it only when it is below the broadcast threshold, and can otherwise split skewed partitions.
    """
    key = unique_column_name(docs, "key")
    finding_col = unique_column_name(docs, "found")
    finding_structs = findings.select(
        F.col("row_key").alias(key),
        F.struct(*findings.drop("row_key").columns).alias(finding_col),
    )
    joined = docs.withColumn(key, row_key()).join(finding_structs, key, "left")
    return joined.withColumns(build_columns(F.col(finding_col))).drop(key, finding_col)


def split_by_bitmap_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the single-column ``keys_df``, and the rest.

    Broadcasts a single-hash Bloom filter of at most 2^26 bits, regardless of the number of keys.
    False positives are possible, so an exact join must follow. The filter avoids most of that
    join's shuffle, but becomes less effective as it saturates.
    """

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        return F.pmod(hashed, F.lit(_MAX_BITMAP_WORDS)), F.shiftrightunsigned(
            hashed, 58
        ).cast("int")

    word_index, bit_index = get_bit_position(keys_df[0])
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(bits.alias("bits"))
    )
    word_index, bit_index = get_bit_position(key)
    is_set = (word_index == bitmap["word"]) & (
        F.bit_get(bitmap["bits"], bit_index) == 1
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element evaluation in lambdas."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at ``positions`` from a non-empty array in linear time."""

    def select_remaining(array: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(array) - 1), positions
        )
        return F.transform(remaining_positions, lambda position: array[position])

    return bind_once(items, select_remaining)


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping ``(start, end)`` spans. Starts and ends must both be ascending."""

    def merge(sorted_spans: Column) -> Column:
        def has_gap_before(position: Column) -> Column:
            has_gap = (
                F.get(sorted_spans, position)["start"]
                > F.get(sorted_spans, position - 1)["end"]
            )
            return F.coalesce(has_gap, F.lit(True))

        return F.zip_with(
            F.filter(sorted_spans, lambda _, position: has_gap_before(position)),
            F.filter(sorted_spans, lambda _, position: has_gap_before(position + 1)),
            lambda first, last: F.struct(
                first["start"].alias("start"), last["end"].alias("end")
            ),
        )

    return bind_once(spans, merge)
