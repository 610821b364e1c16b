"""Thresholded edit distance and a cheap lower-bound filter, as built-in SQL expressions."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.documents import bind_once

# The band of 2 * threshold + 1 cells, plus a carry bit, must fit in a signed 64-bit integer.
MAX_THRESHOLD = 30

_NGRAM_WIDTHS = {"singles": 1, "pairs": 2, "triples": 3}


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def banded_distance(left: Column, right: Column, threshold: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``threshold + 1``.

    Uses the bit-vector algorithm of Myers (1999) on the diagonal band of Hyyrö (2003). The state
    is one column of the band, encoded as vertical deltas: ``vp`` and ``vn`` flag the cells that are
    one more and one less than the cell above. Bit ``threshold`` lies on the main diagonal.
    """
    if not 0 <= threshold <= MAX_THRESHOLD:
        raise ValueError(f"The threshold must be between 0 and {MAX_THRESHOLD}")
    band_mask = (1 << 2 * threshold + 1) - 1
    upper_mask = (1 << threshold) - 1

    def bitwise_nor(*masks: Column) -> Column:
        return _bitwise_or_all(*masks).bitwiseXOR(band_mask)

    def build_state(
        vp: Column, vn: Column, target_bit: Column, distance: Column
    ) -> Column:
        fields = {"up": vp, "down": vn, "goal": target_bit, "distance": distance}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def build_match_masks(left_chars: Column) -> Column:
        def match_mask(char: Column, pos: Column) -> Column:
            bits = (
                F.when(
                    F.get(left_chars, pos + (bit - threshold)) == char,
                    _long_literal(1 << bit),
                ).otherwise(0)
                for bit in range(2 * threshold + 1)
            )
            return reduce(operator.add, bits)

        return F.transform(F.split(right, ""), match_mask)

    def advance_column(state: Column, eq_mask: Column) -> Column:
        vp = state["up"]
        vn = state["down"]
        target_bit = state["goal"]

        def shift_band(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            hn = d0.bitwiseAND(vp)
            shifted_d0 = F.shiftright(d0, 1)
            distance = state["distance"] + (d0.bitwiseAND(target_bit) == 0).cast("int")
            new_vp = hn.bitwiseOR(bitwise_nor(shifted_d0, hp))
            return build_state(new_vp, shifted_d0.bitwiseAND(hp), target_bit, distance)

        carry_bits = (eq_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
        return bind_once(
            _bitwise_or_all(carry_bits, eq_mask, vn).bitwiseAND(band_mask), shift_band
        )

    length_diff = F.length(left) - F.length(right)
    final_diagonal = F.call_function(
        "shiftleft", _long_literal(1), threshold + length_diff
    )
    initial_state = build_state(
        _long_literal(band_mask ^ upper_mask),
        _long_literal(upper_mask),
        final_diagonal,
        F.abs(length_diff),
    )
    distance = F.aggregate(
        bind_once(F.split(left, ""), build_match_masks), initial_state, advance_column
    )["distance"]
    is_trivial = (F.abs(length_diff) > threshold) | (left == "") | (right == "")
    return F.least(
        F.when(is_trivial, F.abs(length_diff)).otherwise(distance), F.lit(threshold + 1)
    )


def sketch(text: Column) -> Column:
    """Build a 64-bit sketch per n-gram width. Each bit is the parity of the n-grams hashed to it."""

    def compute_parity_bits(chars: Column, width: int) -> Column:
        def toggle_bit(acc: Column, pos: Column) -> Column:
            ngram_hash = F.hash(
                *(F.get(chars, pos + offset) for offset in range(width))
            )
            return acc.bitwiseXOR(
                F.call_function("shiftleft", _long_literal(1), ngram_hash)
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.size(chars) - 1), _long_literal(0), toggle_bit
        )

    def build_sketch(chars: Column) -> Column:
        return F.struct(
            *(
                compute_parity_bits(chars, n).alias(name)
                for name, n in _NGRAM_WIDTHS.items()
            )
        )

    return bind_once(F.split(text, ""), build_sketch)


def may_be_within(left: Column, right: Column, threshold: int) -> Column:
    """Check whether two sketches could come from texts within ``threshold`` edits.

    There are no false negatives, because one edit replaces at most n n-grams of width n.
    """
    conditions = (
        F.bit_count(left[name].bitwiseXOR(right[name])) <= 2 * width * threshold
        for name, width in _NGRAM_WIDTHS.items()
    )
    return reduce(operator.and_, conditions)
