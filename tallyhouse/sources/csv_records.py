"""Split large CSV files into records in parallel, with support for multiline fields.

A line with an odd number of quotes opens or closes a multiline field, so counting those lines per
file block tells each task whether its block starts inside one. Only lines of multiline records are
shuffled. If there are none, the files are read in place, without an intermediate copy.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.runtime import materialize

_BLOCK_COLUMNS = ["file", "block", "bytes"]
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def _count_preceding_lines() -> Column:
    """Count the preceding lines in each block, both in total and with an odd number of quotes.

    Uses a UDF because a window function would require a shuffle.
    """

    def count_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_block = None
        offset = np.zeros(2, np.int64)
        for blocks, quote_parity in batches:
            blocks, counts = blocks.to_numpy(), []
            deltas = np.column_stack(
                [np.ones(len(blocks), np.int64), quote_parity.to_numpy()]
            )
            starts = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
            for block, block_deltas in zip(
                blocks[np.append(0, starts)], np.split(deltas, starts)
            ):
                cumulative = block_deltas.cumsum(axis=0) + (
                    offset if block == current_block else 0
                )
                current_block, offset = block, cumulative[-1]
                counts.append(cumulative - block_deltas)
            yield pa.StructArray.from_arrays(
                [*np.concatenate(counts).T], ["lines", "odd"]
            )

    count_udf = F.arrow_udf(count_lines, "lines long, odd long").asNondeterministic()
    return count_udf(F.xxhash64("file", "block"), "odd")


def split_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return each non-header ``record`` with a ``position`` sort key that preserves file order.

    Returns None if the files must be parsed sequentially because they have stray quotes, bare
    carriage returns as line endings, or mismatched or multiline headers.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        *named_columns(
            file="_metadata.file_path",
            block="_metadata.file_block_start",
            bytes="_metadata.file_block_length",
            odd="""(octet_length(value) - octet_length(replace(value, '"'))) % 2""",
        ),
    )
    first_line = lines_df.filter("block = 0").first()
    if first_line is None:
        return None
    is_header = F.col("value") == first_line.value
    header_expr = (
        "IF(block = 0, struct(monotonically_increasing_id(), value), NULL) AS opening"
    )
    blocks_df = lines_df.selectExpr("*", header_expr).groupBy(_BLOCK_COLUMNS)
    blocks_df = blocks_df.agg(
        *named_columns(size="count(*)", odds="sum(odd)", header="min(opening).value"),
        F.count_if(is_header).alias("like_header"),
    )
    prefix_sum_expr = (
        "sum(odds) OVER (PARTITION BY file ORDER BY block) - odds AS earlier"
    )
    blocks_df = materialize(blocks_df.selectExpr("*", prefix_sum_expr))
    headers = [
        header for (header,) in blocks_df.select("header").dropna().distinct().take(2)
    ]
    if len(headers) != 1 or headers[0].count('"') % 2 or "\r" in headers[0][:-1]:
        return None
    if not headers[0].strip():
        return None

    line_expr = (
        r"regexp_replace(value, r'\r\z', '')" if headers[0].endswith("\r") else "value"
    )
    # Line counting is only needed if a record is multiline or identical to the header.
    if blocks_df.filter("odds > 0 OR like_header > int(block = 0)").isEmpty():
        position = "struct(file, block, monotonically_increasing_id() AS row)"
        records_df = lines_df.filter(~is_header).select(
            *named_columns(position=position, record=line_expr)
        )
        return records_df.filter("record != ''")

    numbered_df = lines_df.withColumn("before", _count_preceding_lines()).join(
        blocks_df, _BLOCK_COLUMNS
    )
    data_df = numbered_df.filter("block > 0 OR before.lines > 0").select(
        *named_columns(
            position="struct(file, block, before.lines AS row)", record=line_expr
        ),
        *named_columns(odd="odd", passed="earlier + before.odd"),
    )
    # Block boundaries depend on session config and parallelism, so materialize before they change.
    data_df = materialize(data_df)
    if data_df.count() != blocks_df.selectExpr("sum(size) - count(header)").first()[0]:
        raise RuntimeError(
            f"{path} changed, or was split differently, between two scans"
        )

    is_single_line = "odd = 0 AND passed % 2 = 0"
    grouped = data_df.filter(f"NOT ({is_single_line})").groupBy(
        "position.file", F.expr("passed DIV 2")
    )
    concat_expr = (
        r"array_join(sort_array(collect_list(struct(position, record))).record, '\n')"
    )
    multiline_df = grouped.agg(
        *named_columns(position="min(position)", record=concat_expr)
    )
    multiline_df = materialize(multiline_df.select("position", "record"))
    if not multiline_df.filter(~F.col("record").rlike(_RECORD_PATTERN)).isEmpty():
        return None
    return (
        data_df.filter(f"{is_single_line} AND record != ''")
        .select("position", "record")
        .union(multiline_df)
    )
