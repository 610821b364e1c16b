"""Blockwise suffix sorting with a difference-cover sample.

The method is from Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only
the suffixes at the cover's positions are ranked up front. For any two suffixes, some shift smaller
than the period moves both onto sampled positions. If their first ``PERIOD`` bytes are equal, one
rank comparison therefore determines their order, regardless of the length of their common prefix.
"""

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm import arrays

PERIOD = 64
# Every remainder modulo the period is the difference of two of these numbers.
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_SAMPLED = np.isin(np.arange(PERIOD), DIFFERENCE_COVER)
_SAMPLED_AFTER = np.array([np.roll(_SAMPLED, -position) for position in range(PERIOD)])
# For each pair of positions modulo the period, the smallest shift that moves both onto the sample.
_SHIFTS = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :]).argmax(axis=2)


def _prefixes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view of the first ``width`` bytes of every suffix, padded with zeros."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data), f"S{width}", padded, strides=(1,))


def _rank_sampled_suffixes(prefixes: np.ndarray) -> np.ndarray:
    """Rank the sampled suffixes by prefix doubling, with decreasing negative ranks past the end."""
    size, step = len(prefixes), PERIOD
    sample = np.flatnonzero(np.resize(_SAMPLED, size))
    ranks = size - 1 - np.arange(size + PERIOD, dtype=np.int32)
    keys = prefixes[sample]
    while True:
        unique_keys, dense_ranks = np.unique(keys, return_inverse=True)
        ranks[sample] = dense_ranks
        if len(unique_keys) == len(sample):
            return ranks
        next_positions = sample + step
        next_ranks = np.where(
            next_positions < size,
            ranks[np.minimum(next_positions, size)],
            size - 1 - next_positions,
        )
        keys = dense_ranks * (size + step) + next_ranks
        step = 2 * step


def _break_ties(
    order: np.ndarray, prefix_differs: np.ndarray, ranks: np.ndarray
) -> None:
    """Quicksort each run of suffixes with equal prefixes in place, vectorized across all runs."""
    is_run_start = np.concatenate([[True], prefix_differs, [True]])
    tied = np.arange(len(order))
    rng = np.random.default_rng(0)
    while len(tied := tied[~(is_run_start[tied] & is_run_start[tied + 1])]):
        suffixes = order[tied]
        run_starts = np.flatnonzero(is_run_start[tied])
        run_ids = np.cumsum(is_run_start[tied]) - 1
        pivots = suffixes[
            rng.integers(run_starts, np.append(run_starts[1:], len(tied)))
        ][run_ids]
        shifts = _SHIFTS[suffixes % PERIOD, pivots % PERIOD]
        partition_keys = 3 * run_ids + np.sign(
            ranks[suffixes + shifts] - ranks[pivots + shifts]
        )
        permutation = np.argsort(partition_keys, kind="stable")
        order[tied] = suffixes[permutation]
        is_run_start[tied[1:]] = np.diff(partition_keys[permutation]) != 0


def iter_sorted_buckets(
    data: np.ndarray, suffixes: np.ndarray, bucket_size: int = 1 << 14
) -> Iterator[np.ndarray]:
    """Yield the suffix array of the given positions of ``data``, one bucket at a time.

    Suffixes are range-partitioned by their first two bytes into buckets of about ``bucket_size``.
    """
    prefixes = _prefixes(data, PERIOD)
    ranks = _rank_sampled_suffixes(prefixes)
    bucket_keys = _prefixes(data, 2)[suffixes].view(">u2").astype(np.uint16)
    bucketed = suffixes[np.argsort(bucket_keys, kind="stable")]
    counts = np.bincount(bucket_keys)
    offsets = arrays.lengths_to_offsets(counts[counts > 0])
    for bucket in arrays.slice_by_size(np.diff(offsets), bucket_size):
        bucket_suffixes = bucketed[offsets[bucket.start] : offsets[bucket.stop]]
        order = bucket_suffixes[np.argsort(prefixes[bucket_suffixes], kind="stable")]
        sorted_prefixes = prefixes[order]
        _break_ties(order, sorted_prefixes[1:] != sorted_prefixes[:-1], ranks)
        yield order


def flag_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Flag the positions in ``suffixes`` that share their first ``length`` bytes with another.

    Such suffixes are adjacent in the suffix array, and share a bucket if ``length`` is at least 2.
    """
    is_repeated = np.zeros(len(data), bool)
    prefixes = _prefixes(data, length)
    for order in iter_sorted_buckets(data, suffixes):
        sorted_prefixes = prefixes[order]
        match_idx = np.flatnonzero(sorted_prefixes[1:] == sorted_prefixes[:-1])
        is_repeated[order[match_idx]] = is_repeated[order[match_idx + 1]] = True
    return is_repeated
