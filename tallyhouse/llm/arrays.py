"""Vectorized operations on Arrow batches of text within a Spark task.

A batch of sequences is stored as a flat array plus ``offsets``: sequence ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for each step's temporary arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 20


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_sequence(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each sequence."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size exceeds ``limit`` by less than their last item."""
    chunk_ids = lengths_to_offsets(sizes)[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def iter_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES, row_bytes: int = 0
) -> Iterator[pa.Array]:
    """Split a batch into chunks of about ``limit`` bytes, with ``row_bytes`` overhead per text."""
    sizes = pc.binary_length(texts).to_numpy() + row_bytes
    return (texts[chunk_slice] for chunk_slice in slice_by_size(sizes, limit))


def map_text_chunks(
    texts: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = CHUNK_BYTES,
    row_bytes: int = 0,
) -> Column:
    """Apply ``func`` to a non-null text column in size-bounded chunks, using an Arrow UDF."""

    def process_batch(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(batch, limit, row_bytes)]
        )
        # Spark reuses Python workers, so Arrow's pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(process_batch, result_type)(texts)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words: indices into ``vocabulary``, byte ranges and per-text offsets."""

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedBatch:
    """Split each text into words, defined as maximal runs of bytes where ``word_mask`` is true."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    words = to_binary_array(
        data[word_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    ids = words.indices.to_numpy().astype(np.int64)
    return TokenizedBatch(
        ids, words.dictionary, starts, ends, np.searchsorted(starts, offsets)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute 64-bit hashes that are deterministic across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of uint64 values."""
    hashes = first * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += second
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes


def doubling_steps(width: int) -> Iterator[int]:
    """Yield increments that grow a window from 1 to ``width``, at most doubling it each time."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        current_width += step
        yield step


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` uint64 values."""
    for step in doubling_steps(width):
        values = hash_pairs(values[:-step], values[step:])
    return values
