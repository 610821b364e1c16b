"""Test sharding against a sequential longest-processing-time (LPT) scheduler."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.sharding import assign_shards, assign_to_least_loaded, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, documents, generate_text
from tests.support import assert_same_rows, make_df, collect_tuples


def reference_greedy_loads(sizes: list[int], loads: list[int]) -> list[int]:
    loads = list(loads)
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 900), min_size=1, max_size=6),
    st.integers(1, 20),
    st.integers(1, 400),
)
def test_bulk_assignment_matches_sequential_assignment(loads, size, num_groups):
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    groups_per_shard = assign_to_least_loaded(heap, size, num_groups)
    expected = reference_greedy_loads([size] * num_groups, loads)
    assert [
        load + size * groups_per_shard[shard] for shard, load in enumerate(loads)
    ] == expected
    assert sorted(heap) == sorted((load, shard) for shard, load in enumerate(expected))


def test_groups_are_colocated_and_loads_match_greedy_reference(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 3)) for _ in range(2_000)]
    texts += ["hot"] * 1_000 + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (0, texts[0]), (None, None), (None, None)]
    docs = make_df(spark, SCHEMA, rows)
    assignments = collect_tuples(assign_shards(docs, 7))
    assert_same_rows([row[:2] for row in assignments], rows)
    assert_same_rows(assign_shards(docs.repartition(5), 7), assignments)

    group_sizes = Counter()
    loads = Counter()
    group_shard_pairs = set()
    slots_by_shard = defaultdict(list)
    for _, text, size, shard, slot in assignments:
        assert size == len((text or "").encode()) + 8
        group_sizes[text or ""] += size
        loads[shard] += size
        group_shard_pairs.add((text or "", shard))
        slots_by_shard[shard].append(slot)
    assert len(group_shard_pairs) == len(group_sizes)
    assert [loads[shard] for shard in range(7)] == reference_greedy_loads(
        list(group_sizes.values()), [0] * 7
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_written_in_slot_order_with_custom_group_column(spark, tmp_path):
    docs = documents(spark, ["text"] * 40).selectExpr("*", "doc_id % 2 AS source")
    write_shards(assign_shards(docs, 3, group="source"), str(tmp_path / "shards"))
    shard_dirs = sorted((tmp_path / "shards").glob("shard=*"))
    assert [shard_dir.name for shard_dir in shard_dirs] == ["shard=0", "shard=1"]
    for shard_dir in shard_dirs:
        shard_data = pq.read_table(sorted(shard_dir.glob("*.parquet"))).to_pydict()
        assert (
            shard_data["slot"] == list(range(20))
            and len(set(shard_data["source"])) == 1
        )
