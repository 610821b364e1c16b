"""Exact Jaccard similarity self-join of token sets using a token-group matrix.

The matrix is from Li, Yu and Koudas, "LES3" (VLDB 2021). Similar sets are grouped, and each group
stores the union of its members' tokens. A query's overlap with that union is an upper bound on its
overlap with any member, so groups whose bound is below the threshold are pruned.

The matrix is sparse and keyed by token. Prefix filtering limits each query to the rows of its
rarest tokens, since two similar sets must share one of those (Chaudhuri et al., ICDE 2006).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.operators.components import find_connected_components
from tallyhouse.runtime import Store

# Minimum token count charged per set, which caps the number of members in a group.
_MIN_WEIGHT = 128
# Both set sizes must allow enough overlap, assuming this is the first token the sets share.
_SIZE_FILTER = "size <= largest_partner AND smallest <= partner"


def _assign_blocks(
    sets: DataFrame, key_column: str, token_budget: int, store: Store
) -> DataFrame:
    """Add a ``block`` id per key, salting large keys to about ``token_budget`` tokens per block."""
    num_blocks = (
        f"least(count(*), ceil(sum(greatest(size, {_MIN_WEIGHT})) / {token_budget}))"
    )
    large_keys = store(
        sets.groupBy(key_column)
        .agg(*named_columns(parts=num_blocks))
        .filter("parts > 1")
    )
    block = f"xxhash64({key_column}, pmod(xxhash64(node), coalesce(parts, 1))) AS block"
    return sets.join(large_keys, key_column, "left").selectExpr(*sets.columns, block)


def _drop_singleton_tokens(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Drop tokens that occur in only one set, and sets left with too few tokens to match.

    Tokens are sorted by ascending frequency. A set's first ``prefix`` tokens include at least one
    token from every similar set.
    """
    exploded = sets.selectExpr(
        "node", "size(tokens) AS size", "explode(tokens) AS token"
    )
    shared_tokens = store(exploded.groupBy("token").count().filter("count > 1"))
    sorted_tokens = named_columns(
        tokens="sort_array(collect_list(struct(count, token))).token"
    )
    ranked = (
        exploded.join(shared_tokens, "token")
        .groupBy("node", "size")
        .agg(*sorted_tokens)
    )
    prefix = (
        f"int(size(tokens) - (bigint(size) * {percent} + 99) DIV 100 + 1) AS prefix"
    )
    return ranked.selectExpr("*", prefix).filter("prefix > 0")


def _build_bitsets(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    bits = np.zeros((shape[0], -(-shape[1] // 64)), np.uint64)
    np.add.at(
        bits, (rows, columns >> 6), np.uint64(1) << (columns & 63).astype(np.uint64)
    )
    return bits


def _search_group(
    members: pa.StructArray, union: np.ndarray, queries: pa.StructArray, percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the node and similar member indices for each query that passes the overlap bound."""

    def encode_sets(sets: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        tokens = sets.field("tokens").flatten().to_numpy()
        rows = np.repeat(np.arange(len(sets)), sets.field("tokens").value_lengths())
        columns = np.minimum(np.searchsorted(union, tokens), len(union) - 1)
        in_union = union[columns] == tokens
        bits = _build_bitsets(
            rows[in_union], columns[in_union], (len(sets), len(union))
        )
        return bits, sets.field("size").to_numpy().astype(np.int64)

    (member_bits, member_sizes), (query_bits, query_sizes) = encode_sets(
        members
    ), encode_sets(queries)
    upper_bounds = np.bitwise_count(query_bits).sum(axis=1, dtype=np.int64)
    nodes = queries.field("node").to_numpy()
    for query in np.flatnonzero(100 * upper_bounds >= percent * query_sizes):
        overlaps = np.bitwise_count(member_bits & query_bits[query]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = 100 * overlaps >= percent * (
            query_sizes[query] + member_sizes - overlaps
        )
        yield nodes[query], np.flatnonzero(is_similar)


def _find_batch_links(
    batch: pa.RecordBatch, percent: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Yield similarity edges per group. With ``spanning``, emit only enough for connectivity."""
    for members, union, queries in zip(
        batch["members"], batch["token_union"], batch["queries"]
    ):
        targets = members.values.field("node").to_numpy().copy()
        links = []
        matches = _search_group(
            members.values, union.values.to_numpy(), queries.values, percent
        )
        for node, member_indices in matches:
            neighbors = set(targets[member_indices].tolist())
            links += [(node, other) for other in neighbors if other != node]
            if spanning and neighbors:
                targets[member_indices] = min(neighbors)
        if links:
            yield pa.record_batch([*np.array(links).T], ["node", "other"])


class TokenGroups:
    """Similarity index over ``sets``, with a unique long ``node`` and distinct long ``tokens``.

    Two sets are similar if their Jaccard index is at least ``percent`` / 100. Each group and each
    query block holds about ``token_budget`` tokens. The index is valid for the lifetime of ``store``.
    """

    def __init__(
        self, sets: DataFrame, percent: int, token_budget: int, store: Store
    ) -> None:
        self._percent = percent
        self._budget = token_budget
        self._store = store
        # MinHash of the frequent tokens: the collision probability approximates set similarity.
        min_hash = F.expr("array_min(slice(tokens, prefix, size(tokens)))")
        labelled = store(
            _drop_singleton_tokens(sets, percent, store).withColumn("label", min_hash)
        )
        grouped = _assign_blocks(
            labelled, "label", token_budget, store
        ).withColumnRenamed("block", "grp")
        self._sets = store(grouped)
        members = named_columns(members="collect_list(struct(node, size, tokens))")
        token_union = F.expr("sort_array(array_distinct(flatten(members.tokens)))")
        groups = (
            self._sets.groupBy("grp")
            .agg(*members)
            .withColumn("token_union", token_union)
        )
        self._groups = store(groups)
        # Positional filter: the maximum size of a similar set if this is the first shared token.
        max_match_size = (
            f"bigint(shared - at) * {100 + percent} DIV {percent} - size AS partner"
        )
        prefixes = self._sets.selectExpr(
            "node",
            "grp",
            "size",
            "size(tokens) AS shared",
            "slice(tokens, 1, prefix) AS rarest",
        )
        probes = prefixes.selectExpr("*", "posexplode(rarest) AS (at, token)")
        self._probes = probes.selectExpr("token", "node", "grp", "size", max_match_size)

    @staticmethod
    def _matrix(probes: DataFrame, *extra_keys: str) -> DataFrame:
        size_bounds = named_columns(
            smallest="min(size)", largest_partner="max(partner)"
        )
        return probes.groupBy("token", "grp", *extra_keys).agg(*size_bounds)

    def _visits(
        self, probes: DataFrame, matrix: DataFrame, condition: str = "true"
    ) -> DataFrame:
        joined = probes.drop("grp").join(self._store(matrix), "token")
        return joined.filter(f"{_SIZE_FILTER} AND {condition}").select("node", "grp")

    def _search(self, candidates: DataFrame, spanning: bool) -> DataFrame:
        """Join each query to its candidate groups and search those that pass the overlap bound."""
        percent = self._percent

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_batch_links(batch, percent, spanning)

        queries = candidates.join(self._sets.select("node", "size", "tokens"), "node")
        blocks = _assign_blocks(queries, "grp", self._budget, self._store).groupBy(
            "grp", "block"
        )
        blocks = blocks.agg(
            *named_columns(queries="collect_list(struct(node, size, tokens))")
        )
        paired = blocks.join(self._groups, "grp")
        return self._store(paired.mapInArrow(search_partition, "node long, other long"))

    def links(self) -> DataFrame:
        """Return every pair of similar sets as ``node`` and ``other``, in both directions."""
        candidates = self._visits(self._probes, self._matrix(self._probes))
        return self._search(self._store(candidates.distinct()), spanning=False)

    def components(self) -> DataFrame:
        """Return each linked ``node`` with its ``root``, the smallest node in its component.

        A large cluster of near-duplicates spans many groups that are all candidates for each other,
        so the search runs in two passes. First, each query searches only its own group and the top
        candidate group for each token. After that, only queries outside a token's largest component
        can still be missing an edge for that token. In the second pass, those queries search all of
        the token's groups that contain other components.
        """
        best_group = named_columns(best="max(struct(largest_partner, smallest, grp))")
        top_groups = (
            self._matrix(self._probes)
            .groupBy("token")
            .agg(*best_group)
            .select("token", "best.*")
        )
        first_pass = self._visits(self._probes, top_groups).union(
            self._sets.select("node", "grp")
        )
        first_pass = self._store(first_pass.distinct())
        roots = find_connected_components(
            self._search(first_pass, spanning=True), "node", "other"
        )

        with_roots = self._probes.join(roots, "node", "left")
        probes = self._store(with_roots.withColumn("root", F.coalesce("root", "node")))
        sizes = probes.groupBy("token", "root").count().groupBy("token")
        token_stats = sizes.agg(
            *named_columns(main="max(struct(count, root)).root", roots="count(*)")
        )
        probes = probes.join(self._store(token_stats.filter("roots > 1")), "token")
        matrix = self._matrix(probes, "root").withColumnRenamed("root", "other_root")
        second_pass = self._visits(
            probes.filter("root != main"), matrix, "root != other_root"
        )
        second_pass = self._store(
            second_pass.distinct().join(first_pass, ["node", "grp"], "left_anti")
        )
        if (
            second_pass.isEmpty()
            or (links := self._search(second_pass, spanning=True)).isEmpty()
        ):
            return roots
        return find_connected_components(links.union(roots), "node", "other")
