"""A priority queue for small integer ranks, built on a hierarchical bitmap."""

import numpy as np

_WORD_BITS = 64


class RankQueue:
    """A bucket queue that groups positions by rank.

    The lowest bitmap level has one bit per non-empty bucket, and each higher level has one bit per
    nonzero word in the level below. Finding the lowest rank takes one find-first-set per level,
    regardless of the number of queued positions.
    """

    def __init__(self, num_ranks: int) -> None:
        self._ranks = num_ranks
        self._buckets: dict[int, bytearray] = {}
        self._levels: list[list[int]] = []
        while not self._levels or num_ranks > 1:
            num_ranks = -(-num_ranks // _WORD_BITS)
            self._levels.append([0] * num_ranks)

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions to their buckets, skipping those with the sentinel rank ``num_ranks``."""
        order = ranks.astype(np.min_scalar_type(self._ranks)).argsort(kind="stable")
        ranks = np.append(ranks[order], self._ranks)
        sorted_positions = positions[order].astype(np.int32, copy=False).data
        start = 0
        last_indices = (ranks[1:] != ranks[:-1]).nonzero()[0]
        for rank, last_idx in zip(ranks[last_indices].tolist(), last_indices.tolist()):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank] += sorted_positions[start : last_idx + 1]
            start = last_idx + 1

    def _open(self, rank: int) -> None:
        self._buckets[rank] = bytearray()
        for level in self._levels:
            rank, bit = divmod(rank, _WORD_BITS)
            level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank with all of its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for level in self._levels:
            index, bit = divmod(index, _WORD_BITS)
            level[index] ^= 1 << bit
            if level[index]:
                break
        return rank, np.frombuffer(self._buckets.pop(rank), np.int32)
