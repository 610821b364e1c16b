"""Exact substring deduplication across a corpus, using suffix arrays.

Suffixes only need to be compared if their first ``length`` bytes could be equal, so they are
bucketed by an anchor (minimizer): the substring with the smallest hash among those bytes. Equal
strings have equal anchors. Consecutive suffixes usually share an anchor and are shuffled together
as a single piece of text.

1. Count anchors. Pieces with a unique anchor contain no repeats and are not shuffled.
2. Deduplicate pieces. Split buckets that are still skewed, using longer anchors.
3. Sort the suffixes of a few buckets at a time (``suffix_sort``) and compare adjacent suffixes.
4. Join the repeated ranges back to every occurrence of their piece.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.llm import arrays
from tallyhouse.llm.documents import (
    join_findings,
    fingerprint,
    bind_once,
    merge_spans,
    row_key,
    text_or_empty,
)
from tallyhouse.llm.suffix_sort import flag_repeated_suffixes
from tallyhouse.runtime import Store, materialize, scratch_tables

# Anchor widths as fractions of the repeat length. At 1.0, each bucket has only one distinct piece.
_ANCHOR_WIDTH_RATIOS = (0.32, 0.8, 0.96, 1.0)
_STRIP_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def _find_anchor_changes(data: np.ndarray, length: int, width: int) -> np.ndarray:
    """Return a (first suffix, anchor position, anchor hash) row for each change of anchor."""
    changes = [np.empty((0, 3), np.int64)]
    prev_position = -1
    for offset in range(0, len(data) - length + 1, _STRIP_BYTES):
        strip = data[offset : offset + _STRIP_BYTES + length - 1]
        hashes = arrays.hash_windows(strip.astype(np.uint64), width)
        # Pack the position into the low bits so the minimum also gives the leftmost argmin.
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in arrays.doubling_steps(length - width + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        positions = (minima & _POSITION_MASK).view(np.int64)
        run_starts = np.flatnonzero(np.diff(positions, prepend=prev_position - offset))
        anchors = hashes[positions[run_starts]].view(np.int64)
        changes.append(
            np.column_stack(
                [offset + run_starts, offset + positions[run_starts], anchors]
            )
        )
        prev_position = offset + positions[-1]
    return np.concatenate(changes)


def _find_anchored_runs(texts: pa.Array, length: int, width: int) -> pa.ListArray:
    """Group each text's suffixes of at least ``length`` bytes into runs that share an anchor."""
    data, offsets = arrays.flatten_bytes(texts)
    starts, positions, anchors = _find_anchor_changes(data, length, width).T
    text_idx = np.searchsorted(offsets, positions, side="right") - 1
    stops = np.minimum(
        np.append(starts, len(data))[1:], offsets[text_idx + 1] - length + 1
    )
    starts = np.maximum(starts, offsets[text_idx])
    starts = starts - offsets[text_idx]
    stops = stops - offsets[text_idx]
    text_idx, anchors, starts, stops = np.stack([text_idx, anchors, starts, stops])[
        :, stops > starts
    ]
    # In periodic text, an anchor recurs every few bytes. Merge such runs up to about ``length``
    # bytes, but keep the first separate so that the anchor is still counted more than once.
    same_anchor = (np.diff(anchors) == 0) & (np.diff(text_idx) == 0)
    is_boundary = np.ones(len(text_idx) + 1, bool)
    is_boundary[2:-1] = ~(same_anchor[1:] & same_anchor[:-1]) | (
        np.diff(starts[1:] // length) != 0
    )
    runs = arrays.to_struct_array(
        anchor=anchors[is_boundary[:-1]],
        first=starts[is_boundary[:-1]].astype(np.int32),
        size=(stops[is_boundary[1:]] - starts[is_boundary[:-1]] + length - 1).astype(
            np.int32
        ),
    )
    return arrays.to_list_array(
        runs, np.searchsorted(text_idx[is_boundary[:-1]], np.arange(len(offsets)))
    )


def _anchored_runs_column(source: Column, length: int, width: int) -> Column:
    find_runs = partial(_find_anchored_runs, length=length, width=width)
    return arrays.map_text_chunks(
        source, find_runs, "array<struct<anchor: long, first: int, size: int>>"
    )


def _split_into_pieces(sources_df: DataFrame) -> DataFrame:
    """Extract one piece per run from each ``source``, whose document offset is ``base``."""

    def extract_pieces(source: Column) -> Column:
        def extract_piece(run: Column) -> Column:
            piece = source.substr(run["first"] + 1, run["size"])
            return F.struct(run["anchor"], run["first"] + F.col("base"), piece)

        return F.transform("runs", extract_piece)

    piece_cols = F.inline(bind_once(F.col("source"), extract_pieces)).alias(
        "anchor", "first", "piece"
    )
    pieces_df = sources_df.select("row_key", piece_cols)
    return pieces_df.withColumn("piece_key", fingerprint(F.col("piece")))


def _find_candidate_pieces(
    docs: DataFrame, length: int, width: int, store: Store
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once in the corpus."""
    texts_df = docs.select(row_key(), text_or_empty().cast("binary").alias("source"))
    with scratch_tables(docs.sparkSession) as temp_store:
        runs_df = temp_store(
            texts_df.select(
                "row_key",
                F.inline(_anchored_runs_column(F.col("source"), length, width)),
            )
        )
        repeated_anchors_df = temp_store(
            runs_df.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        candidates = runs_df.join(repeated_anchors_df, "anchor").groupBy("row_key")
        candidates = temp_store(
            candidates.agg(
                *named_columns(
                    runs="collect_set(struct(anchor, first, size))", base="0"
                )
            )
        )
        return store(_split_into_pieces(texts_df.join(candidates, "row_key")))


def _split_skewed_buckets(
    pieces_df: DataFrame,
    length: int,
    widths: list[int],
    bucket_pieces: int,
    store: Store,
) -> DataFrame:
    """Re-split the pieces in oversized buckets, using each anchor width in turn."""
    finished_dfs = []
    for width in widths:
        bucket_sizes_df = (
            pieces_df.select("anchor", "piece_key").distinct().groupBy("anchor").count()
        )
        skewed_anchors_df = store(
            bucket_sizes_df.filter(F.col("count") > bucket_pieces).select("anchor")
        )
        if skewed_anchors_df.isEmpty():
            break
        finished_dfs.append(pieces_df.join(skewed_anchors_df, "anchor", "left_anti"))
        sources_df = pieces_df.join(skewed_anchors_df, "anchor").select(
            "row_key",
            *named_columns(source="piece", base="first"),
            _anchored_runs_column(F.col("piece"), length, width).alias("runs"),
        )
        pieces_df = store(_split_into_pieces(sources_df))
    return reduce(DataFrame.unionByName, finished_dfs, pieces_df)


def _find_block_repeats(pieces: pa.StructArray, length: int) -> pa.RecordBatch:
    """Find the byte ranges of repeated substrings in a block of complete buckets."""
    data, offsets = arrays.flatten_bytes(pieces.field("piece"))
    suffix_counts = np.diff(offsets) - length + 1
    suffix_piece_idx = np.repeat(np.arange(len(pieces)), suffix_counts)
    suffixes = np.arange(len(suffix_piece_idx)) + suffix_piece_idx * (length - 1)
    is_repeated = flag_repeated_suffixes(data, suffixes, length)
    is_repeated[suffixes[pieces.field("count").to_numpy()[suffix_piece_idx] > 1]] = True
    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    piece_idx = np.searchsorted(offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "piece_key": pieces.field("piece_key").take(piece_idx),
            "start": starts - offsets[piece_idx],
            "end": stops - offsets[piece_idx] + length - 1,
        }
    )


def _find_piece_repeats(pieces_df: DataFrame, length: int) -> DataFrame:
    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["members"]
            estimated_bytes = (
                buckets.value_lengths().to_numpy().astype(np.int64) * 2 * length
            )
            for block in arrays.slice_by_size(estimated_bytes, arrays.CHUNK_BYTES):
                yield _find_block_repeats(buckets[block].flatten(), length)

    piece_counts_df = pieces_df.groupBy("anchor", "piece_key", "piece").count()
    agg_cols = named_columns(members="collect_list(struct(piece_key, piece, count))")
    buckets_df = piece_counts_df.groupBy("anchor").agg(*agg_cols).select("members")
    return buckets_df.mapInArrow(
        find_partition_repeats, "piece_key binary, start long, end long"
    )


def _remove_byte_spans(spans: Column) -> Column:
    def concat_gaps(source: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(spans["end"], F.lit(0).cast("long")),
            F.array_append(spans["start"], F.length(source).cast("long")),
            lambda start, end: source.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    return bind_once(text_or_empty().cast("binary"), concat_gaps)


def remove_repeats(
    docs: DataFrame, length: int = 200, bucket_pieces: int = 1_024
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Adds ``removed_spans``, the maximal ``(start, end)`` byte ranges, and ``kept_bytes``, which may
    contain partial characters. All occurrences are removed, including the first, even if they are
    in the same text, overlap, or come from duplicate rows. Matches never cross text boundaries, so
    texts shorter than ``length`` are unchanged. Each sorted bucket has at most ``bucket_pieces``
    pieces, each under ``3 * length`` bytes. The result does not depend on ``bucket_pieces``.
    """
    if length < 2:
        raise ValueError("A repeat must be at least two bytes long")
    first_width, *widths = sorted(
        {max(1, round(ratio * length)) for ratio in _ANCHOR_WIDTH_RATIOS}
    )
    with scratch_tables(docs.sparkSession) as store:
        pieces_df = _find_candidate_pieces(docs, length, first_width, store)
        pieces_df = _split_skewed_buckets(
            pieces_df, length, widths, bucket_pieces, store
        )
        repeats_df = pieces_df.join(
            store(_find_piece_repeats(pieces_df, length)), "piece_key"
        )
        ranges_sql = "sort_array(collect_set(struct(first + start AS start, first + end AS end)))"
        spans_df = repeats_df.groupBy("row_key").agg(
            merge_spans(F.expr(ranges_sql)).alias("spans")
        )
        findings_df = materialize(spans_df)

    def build_output_columns(finding: Column) -> dict[str, Column]:
        removed_spans = F.coalesce(finding["spans"], F.array())
        return {
            "removed_spans": removed_spans,
            "kept_bytes": _remove_byte_spans(removed_spans),
        }

    return join_findings(docs, findings_df, build_output_columns)
