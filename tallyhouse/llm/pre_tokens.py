"""Pre-tokenization for the public 50k byte-level vocabularies.

``split`` finds the matches of ``SPLIT_PATTERN`` for a whole batch by comparing the classes of
adjacent characters, which is many times faster than matching them one by one.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.functions.text import WHITE_SPACE
from tallyhouse.llm import arrays

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _classify_chars(chars: pa.Array) -> np.ndarray:
    is_space = pc.is_in(chars, pa.array(list(WHITE_SPACE)))
    masks = (pc.utf8_is_alpha(chars), pc.utf8_is_numeric(chars), is_space)
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in masks]
    return np.select(conditions, [_LETTER, _NUMBER, _SPACE], _OTHER).astype(np.uint8)


_ASCII_CLASSES = np.resize(_classify_chars(pa.array(map(chr, range(128)))), 256)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the UTF-8 character it belongs to."""
    classes = _ASCII_CLASSES[data]
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    chars = arrays.to_binary_array(data[non_ascii], offsets).cast(pa.string())
    classes[non_ascii] = np.repeat(_classify_chars(chars), np.diff(offsets))
    return classes


def split(texts: pa.Array) -> pa.ListArray:
    """Split each text into pre-tokens, returned as bytes."""
    data, offsets = arrays.flatten_bytes(texts)
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_token_start = is_text_boundary.copy()
    is_token_start[1:-1] |= classes[1:] != classes[:-1]

    # The last whitespace character before a word starts a new token, which includes the word if
    # that character is a plain space.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_boundary[1:-1]
    )
    is_token_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation
    is_token_start[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, byte in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + step]]
            matches = matches[data[matches + step] == byte]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    token_offsets = np.flatnonzero(is_token_start)
    return arrays.to_list_array(
        arrays.to_binary_array(data, token_offsets),
        np.searchsorted(token_offsets, offsets),
    )
