"""Size-balanced sharding using longest-processing-time (LPT) scheduling of whole groups.

Groups are assigned to the least-loaded shard in descending order of size. Groups of equal size are
interchangeable, so the scheduler only needs the number of groups per size. Groups totalling N bytes
have fewer than sqrt(2N) distinct sizes. These are streamed through a single task whose only state
is the heap. Groups and rows remain distributed across the cluster.
"""

import bisect
import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.llm.documents import fingerprint, row_key, text_or_empty
from tallyhouse.runtime import Store, materialize, scratch_tables

ROW_OVERHEAD_BYTES = 8

_NUM_HASH_BUCKETS = 4_096
_SIZES_PER_BATCH = 256


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Counter[int]:
    """Assign equal-sized groups, each to the least-loaded shard, and return the count per shard.

    ``heap`` holds ``(load, shard)`` pairs and is updated in place. With many groups, shards are
    first filled to a common load level in bulk, which is equivalent to assigning one at a time.
    """
    shard_counts: Counter[int] = Counter()

    def count_groups_needed(level: int) -> dict[int, int]:
        return {
            shard: -((load - level) // size) for load, shard in heap if load < level
        }

    if num_groups > 8 * len(heap):
        levels = range(heap[0][0], heap[0][0] + size * num_groups + 1, size)
        num_reachable = bisect.bisect_right(
            levels,
            num_groups,
            key=lambda level: sum(count_groups_needed(level).values()),
        )
        shard_counts.update(count_groups_needed(levels[num_reachable - 1]))
        heap[:] = sorted(
            (load + size * shard_counts[shard], shard) for load, shard in heap
        )
    for _ in range(num_groups - shard_counts.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        shard_counts[shard] += 1
    return shard_counts


def _compute_shard_quotas(groups_df: DataFrame, num_shards: int) -> DataFrame:
    """Return the target ``shards`` and cumulative group counts (``totals``) for each group size."""

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            for start in range(0, len(batch), _SIZES_PER_BATCH):
                sizes, counts = (
                    batch.slice(start, _SIZES_PER_BATCH).to_pydict().values()
                )
                quotas = [
                    assign_to_least_loaded(heap, size, count)
                    for size, count in zip(sizes, counts)
                ]
                yield pa.record_batch(
                    {
                        "bytes": sizes,
                        "shards": [list(shard_counts) for shard_counts in quotas],
                        "totals": [
                            list(accumulate(shard_counts.values()))
                            for shard_counts in quotas
                        ],
                    }
                )

    sizes_df = (
        groups_df.groupBy("bytes")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("bytes"))
    )
    return sizes_df.mapInArrow(
        schedule, "bytes long, shards array<long>, totals array<long>"
    )


def _with_row_number(
    df: DataFrame, partition_col: str, key: str, store: Store
) -> DataFrame:
    """Add a gapless, zero-based ``number`` per ``partition_col``, using hash buckets of ``key``."""
    bucketed_df = df.selectExpr(
        "*", f"pmod(xxhash64({key}), {_NUM_HASH_BUCKETS}) AS slice"
    )
    offset = F.sum("count").over(
        Window.partitionBy(partition_col).orderBy("slice")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy(partition_col, "slice")
        .count()
        .select(partition_col, "slice", offset.alias("start"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_col, "slice").orderBy(key)
    )
    joined_df = bucketed_df.join(store(offsets_df), [partition_col, "slice"])
    return joined_df.select(
        *df.columns, (F.col("start") + row_number - 1).alias("number")
    )


def _assign_group_shards(rows_df: DataFrame, num_shards: int) -> DataFrame:
    with scratch_tables(rows_df.sparkSession) as store:
        groups_df = store(
            rows_df.groupBy("group_key").agg(*named_columns(bytes="sum(size)"))
        )
        numbered_df = _with_row_number(groups_df, "bytes", "group_key", store)
        assigned_df = numbered_df.join(
            store(_compute_shard_quotas(groups_df, num_shards)), "bytes"
        ).selectExpr(
            "group_key",
            "int(shards[size(filter(totals, total -> total <= number))]) AS shard",
        )
        return materialize(assigned_df)


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group: str = "text",
    carry: list[Column | str] | None = None,
) -> DataFrame:
    """Add each row's ``size`` in bytes, its ``shard`` and a gapless, zero-based ``slot`` within it.

    Rows with the same ``group`` value share a shard, with null treated as an empty string. Shard
    sizes differ by at most the size of the largest group, and a group larger than the average shard
    gets its own. Ties go to the lowest shard id. Slots are ordered by a hash of id and text,
    independent of partitioning, and duplicate rows get distinct slots. Only the columns in
    ``carry`` (all by default) are shuffled and returned.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    rows_df = docs.select(
        F.struct(*(carry or ["*"])).alias("carried"),
        row_key(),
        fingerprint(F.coalesce(F.col(group).cast("string"), F.lit(""))).alias(
            "group_key"
        ),
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
    )
    with scratch_tables(docs.sparkSession) as store:
        rows_df = store(rows_df)
        assigned_df = materialize(
            rows_df.join(_assign_group_shards(rows_df, num_shards), "group_key").drop(
                "group_key"
            )
        )
    passthrough_cols = [
        F.col("carried")[name].alias(name)
        for name in assigned_df.schema["carried"].dataType.names
        if name.lower() not in ("size", "shard", "slot")
    ]
    numbered_df = _with_row_number(assigned_df, "shard", "row_key", materialize)
    return numbered_df.select(
        *passthrough_cols, "size", "shard", F.col("number").alias("slot")
    )


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write a new ``shard=N`` partition per shard, with consecutive, sorted slots in each file."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)
