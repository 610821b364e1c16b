"""Byte-level BPE encoding and decoding with a given rank file.

Each task splits its texts into pre-tokens, deduplicates them and stores their bytes in linked
lists. A ``RankQueue`` then yields the mergeable pairs in ascending rank order. Each merge enqueues
at most two new pairs, and pairs invalidated by a merge are skipped when popped. A pre-token of a
million bytes therefore costs no more than the same number of bytes of ordinary words.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays, pre_tokens
from tallyhouse.llm.documents import extend, text_or_empty
from tallyhouse.llm.rank_queue import RankQueue

# Larger chunks contain more duplicate pre-tokens, which are merged only once per chunk.
_CHUNK_BYTES = 16 << 20


class Tokenizer:
    """A BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.no_token = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self.no_token)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        pair_keys, merged_ids = zip(
            *sorted(merges), (np.iinfo(np.int64).max, self.no_token)
        )
        self._pairs = np.array(pair_keys)
        self._merged = np.array(merged_ids, np.int32)
        self.byte_pair_ranks = self.merge_ranks(self.byte_ids[:, None], self.byte_ids)

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a file with one base64 token and its rank per line. Only the driver needs the file."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``no_token`` if it cannot be merged."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], self.no_token
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Pre-tokens already in the vocabulary skip merging."""
        pieces = pa.concat_arrays(
            [pre_tokens.split(chunk) for chunk in arrays.iter_chunks(texts)]
        )
        dict_encoded = pieces.flatten().dictionary_encode()
        vocab_ids = pc.index_in(dict_encoded.dictionary, self.tokens)
        merged = _TokenLinkedList(
            self, dict_encoded.dictionary.filter(vocab_ids.is_null())
        ).merge_all()
        singletons = arrays.to_list_array(
            np.arange(self.no_token, dtype=np.int32), range(self.no_token + 1)
        )
        row_indices = vocab_ids.fill_null(-1).to_numpy().copy()
        row_indices[row_indices < 0] = len(singletons) + np.arange(len(merged))
        ids = pa.concat_arrays([singletons, merged]).take(
            row_indices[dict_encoded.indices.to_numpy()]
        )
        return arrays.to_list_array(ids.values, ids.offsets.take(pieces.offsets))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, self.no_token)
        )
        tokens = self.tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(arrays.to_list_array(tokens, offsets), pa.scalar(b""))


class _TokenLinkedList:
    """A doubly linked list of tokens, with unmergeable sentinel nodes around each pre-token."""

    def __init__(self, tokenizer: Tokenizer, pieces: pa.Array) -> None:
        data, offsets = arrays.flatten_bytes(pieces)
        self.tokenizer = tokenizer
        self.none = tokenizer.no_token
        self.tokens = np.insert(tokenizer.byte_ids[data], offsets, self.none)
        self.borders = offsets + np.arange(len(offsets))
        nodes = np.arange(len(self.tokens), dtype=np.int32)
        self.previous, self.next = nodes - 1, nodes + 1
        initial_ranks = tokenizer.byte_pair_ranks[data, np.roll(data, -1)]
        self.ranks = np.insert(initial_ranks, offsets, self.none)
        self.ranks[self.borders[1:] - 1] = self.none
        self.queue = RankQueue(self.none)
        self.queue.push(self.ranks, nodes)

    def _disjoint(self, nodes: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, keeping every other one from the left in runs like ``aaaa``."""
        overlaps = nodes[1:] == self.next[nodes[:-1]]
        if not overlaps.any():
            return nodes
        indices = np.arange(len(nodes))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return nodes[(indices - run_starts) % 2 == 0]

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        """Merge pairs of one rank in a batch, with the same result as merging left to right."""
        nodes = self._disjoint(candidates)
        prev_nodes, removed_nodes = self.previous[nodes], self.next[nodes]
        next_nodes, merged_tokens = self.next[removed_nodes], np.full(len(nodes), rank)
        left_tokens = self.tokens[prev_nodes]
        adjacent = (next_nodes[:-1] == nodes[1:]).nonzero()[0] + 1
        prev_nodes[adjacent], left_tokens[adjacent] = nodes[adjacent - 1], rank
        left_ranks = self.tokenizer.merge_ranks(left_tokens, merged_tokens)
        right_ranks = self.tokenizer.merge_ranks(merged_tokens, self.tokens[next_nodes])
        # In some vocabularies a merge can create a lower-ranked pair, which must be merged next.
        preempting = (np.minimum(left_ranks, right_ranks) < rank).nonzero()[0]
        if len(preempting):
            deferred = candidates[candidates > nodes[preempting[0]]]
            self.queue.push(self.ranks[deferred], deferred)
            nodes, prev_nodes, removed_nodes, next_nodes, left_ranks, right_ranks = (
                arr[: preempting[0] + 1]
                for arr in (
                    nodes,
                    prev_nodes,
                    removed_nodes,
                    next_nodes,
                    left_ranks,
                    right_ranks,
                )
            )
        self.tokens[nodes], self.tokens[removed_nodes], self.ranks[removed_nodes] = (
            rank,
            self.none,
            self.none,
        )
        self.next[nodes], self.previous[next_nodes] = next_nodes, nodes
        # Assign left ranks last: the pair between adjacent merges takes its rank from the second.
        self.ranks[nodes], self.ranks[prev_nodes] = right_ranks, left_ranks
        self.queue.push(
            np.concatenate([left_ranks, right_ranks]),
            np.concatenate([prev_nodes, nodes]),
        )

    def merge_all(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each pre-token."""
        while self.queue:
            rank, nodes = self.queue.pop()
            valid_nodes = nodes[self.ranks[nodes] == rank]
            if len(valid_nodes):
                valid_nodes.sort()
                self._merge(rank, valid_nodes)
        is_token = self.tokens != self.none
        lengths = arrays.count_per_sequence(is_token, self.borders)
        return arrays.to_list_array(
            self.tokens[is_token], arrays.lengths_to_offsets(lengths)
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column, which is empty for null or empty text.

    Within a pre-token, the lowest-ranked pair is merged first and ties are broken left to right.
    Special tokens are not supported and are encoded as ordinary text.
    """
    text = F.make_valid_utf8(text_or_empty())
    ids = arrays.map_text_chunks(text, tokenizer.encode, "array<int>", _CHUNK_BYTES)
    return docs.withColumn("token_ids", ids)


def decode(encoded_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return encoded_docs.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")("token_ids")
    )


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass. Chaining them would make Spark encode twice.

    If ``packed`` is true, ids are serialized as little-endian 32-bit integers for data loaders.
    """

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        decoded = tokenizer.decode(ids)
        if packed:
            ids = arrays.to_binary_array(
                ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
            )
        return arrays.to_struct_array(token_ids=ids, decoded=decoded)

    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    result = arrays.map_text_chunks(
        F.make_valid_utf8(text_or_empty()), encode_and_decode, schema, _CHUNK_BYTES
    )
    return extend(
        docs,
        result,
        lambda struct: {name: struct[name] for name in ("token_ids", "decoded")},
    )
