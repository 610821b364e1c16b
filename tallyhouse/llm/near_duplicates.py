"""Near-duplicate document detection by Jaccard similarity of word shingles.

Text is ASCII-lowercased and split into words on ASCII whitespace. A document's shingle set holds
its distinct sequences of ``width`` consecutive words, or a single shingle if it has fewer words. A
text without words has an empty set and matches nothing, not even identical texts. Shingles are
compared by 64-bit hashes. The join itself is exact: see ``token_groups``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.llm import arrays
from tallyhouse.llm.documents import (
    fingerprint,
    row_key,
    split_by_bitmap_filter,
    unique_column_name,
    text_or_empty,
)
from tallyhouse.llm.token_groups import TokenGroups
from tallyhouse.runtime import Store, materialize, scratch_tables

# The prefilter samples this multiple of the fraction of unshared shingles that a match allows.
_PREFILTER_MARGIN = 2.5


class SimilarityConfig(NamedTuple):
    """Documents match if ``100 * intersection >= percent * union`` on shingles of ``width`` words.

    ``group_tokens`` bounds per-task memory and has no effect on results.
    """

    width: int = 5
    percent: int = 80
    group_tokens: int = 1 << 15


def _shingle_sets(texts: pa.Array, width: int, fraction: float) -> pa.StructArray:
    """Return each text's shingle set ``size`` and ``tokens`` in the lowest ``fraction`` of hash space."""
    data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
    words = arrays.split_words(data, offsets, arrays.NOT_SPACE[data])
    counts = np.diff(words.offsets)
    # Zero-pad each text so that a short one still produces a single shingle.
    hashes = np.zeros(len(words.ids) + width * len(texts), np.uint64)
    positions = np.arange(len(words.ids)) + width * arrays.parent_indices(words.offsets)
    hashes[positions] = arrays.hash_strings(words.vocabulary)[words.ids]
    windows = arrays.hash_windows(hashes, width)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    counts = np.clip(counts - width + 1, np.sign(counts), None)
    tokens = np.concatenate(
        [np.sort(windows[start : start + n]) for start, n in zip(starts, counts)]
    )
    offsets = arrays.lengths_to_offsets(counts)
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    is_sampled = is_first[:-1] & (tokens <= min(int(fraction * 2**64), 2**64 - 1))
    sample_offsets = arrays.lengths_to_offsets(
        arrays.count_per_sequence(is_sampled, offsets)
    )
    return arrays.to_struct_array(
        size=arrays.count_per_sequence(is_first[:-1], offsets),
        tokens=arrays.to_list_array(tokens[is_sampled].view(np.int64), sample_offsets),
    )


def _shingles(width: int, fraction: float = 1.0) -> Column:
    schema = "size long, tokens array<long>"
    return arrays.map_text_chunks(
        text_or_empty(), lambda texts: _shingle_sets(texts, width, fraction), schema
    )


def _prefilter_documents(
    docs: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return one narrow row per document, with ``may_link`` false if too many shingles are unshared.

    Counting the shingles in one hash range across all documents is enough. The remaining shingles
    could only increase the unshared count, so there are no false negatives.
    """
    max_unshared_percent = 100 - similarity.percent
    with scratch_tables(docs.sparkSession) as local_store:
        profiles = docs.select(
            "doc_id",
            row_key(),
            fingerprint(text_or_empty()).alias("text_key"),
            _shingles(
                similarity.width, _PREFILTER_MARGIN * max_unshared_percent / 100
            ).alias("shingles"),
        )
        # Node ids are read back from the stored table, so a task retry cannot change them.
        with_node_ids = profiles.selectExpr(
            "*", "shingles.*", "monotonically_increasing_id() AS node"
        )
        profiles = local_store(with_node_ids.drop("shingles"))
        by_token = profiles.selectExpr("node", "explode(tokens) AS token").groupBy(
            "token"
        )
        unshared_tokens = by_token.agg(
            *named_columns(node="min(node)", holders="count(*)")
        ).filter("holders = 1")
        with_counts = profiles.drop("tokens").join(
            unshared_tokens.groupBy("node").count(), "node", "left"
        )
        may_link = f"size > 0 AND 100 * coalesce(count, 0) <= {max_unshared_percent} * size AS may_link"
        return store(with_counts.selectExpr("* EXCEPT (count)", may_link))


@contextmanager
def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator[tuple[DataFrame, TokenGroups, Store]]:
    """Yield the documents with a ``node`` shared by identical texts, the node index and its store."""
    if similarity.width < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the percentage must be 1 to 100"
        )
    with scratch_tables(docs.sparkSession) as store:
        profiles = _prefilter_documents(docs, similarity, store)
        text_aggs = named_columns(first="min(struct(node, row_key))")
        distinct_texts = store(
            profiles.filter("may_link").groupBy("text_key").agg(*text_aggs)
        )
        prefiltered, _ = split_by_bitmap_filter(
            docs, row_key(), distinct_texts.select("first.row_key")
        )
        candidates = prefiltered.select(row_key(), "text").join(
            distinct_texts.select("first.*"), "row_key"
        )
        tokens = _shingles(similarity.width)["tokens"].alias("tokens")
        shingle_sets = store(
            candidates.select("node", "text").distinct().select("node", tokens)
        )
        doc_nodes = profiles.join(distinct_texts, "text_key", "left").selectExpr(
            "doc_id", "row_key", "size", "coalesce(first.node, node) AS node"
        )
        yield doc_nodes, TokenGroups(
            shingle_sets, similarity.percent, similarity.group_tokens, store
        ), store


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Tag each document with its component's representative, ``first``: the smallest id, nulls last."""
    with _build_index(docs, similarity) as (doc_nodes, index, store):
        with_roots = doc_nodes.join(index.components(), "node", "left")
        with_roots = store(with_roots.withColumn("root", F.coalesce("root", "node")))
        component_aggs = named_columns(
            first="min(struct(doc_id IS NULL, doc_id, row_key))", members="count(*)"
        )
        return materialize(
            with_roots.join(
                store(with_roots.groupBy("root").agg(*component_aggs)), "root"
            )
        )


def find_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    It is null only if every id in the component is null.
    """
    return _assign_components(docs, similarity).select(
        "doc_id",
        *named_columns(
            n_shingles="size", component_id="first.doc_id", component_size="members"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the smallest id per connected component, plus every row without words."""
    representatives = _assign_components(docs, similarity).filter(
        "row_key = first.row_key AND size > 0"
    )
    join_key = unique_column_name(docs, "key")
    keyed = docs.withColumn(join_key, row_key())
    retained_docs = keyed.join(
        representatives.select(F.col("row_key").alias(join_key)), join_key, "left_semi"
    )
    return (
        retained_docs.dropDuplicates([join_key])
        .drop(join_key)
        .unionByName(docs.filter(~text_or_empty().rlike(r"\S")))
    )


def find_similar_texts(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity links ``(text_id, other_id)`` and memberships ``(doc_id, text_id)``.

    Identical texts that contain words are represented by their smallest ``doc_id``. Every similar
    pair of distinct texts is listed once, so the link count can be quadratic in the size of a
    near-duplicate cluster.
    """
    with _build_index(docs, similarity) as (doc_nodes, index, store):
        text_ids = store(
            doc_nodes.groupBy("node").agg(*named_columns(text_id="min(doc_id)"))
        )
        edges = index.links().filter("node < other").join(text_ids, "node")
        edges = edges.join(text_ids.toDF("other", "other_id"), "other")
        sorted_pairs = edges.selectExpr("array_sort(array(text_id, other_id)) AS ids")
        links = sorted_pairs.selectExpr("ids[0] AS text_id", "ids[1] AS other_id")
        memberships = doc_nodes.join(text_ids, "node").select("doc_id", "text_id")
        return materialize(links), materialize(memberships)
