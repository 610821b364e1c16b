"""Test suffix sorting and repeated substring removal against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, iter_sorted_buckets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import make_df, collect_tuples

PERIODIC_BYTES = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"abc\xff", b"\0\1"]), st.integers(1, 150)
    ),
    min_size=1,
    max_size=5,
).map(lambda runs: b"".join(pattern * count for pattern, count in runs))


def reference_remove_repeats(texts: list[str | None], length: int) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    window_counts = Counter(itertools.chain(*windows))
    results = []
    for data, doc_windows in zip(encoded, windows):
        removed_mask = np.zeros(len(data) + 1, bool)
        for i, window in enumerate(doc_windows):
            if window_counts[window] > 1:
                removed_mask[i : i + length] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2).tolist()
        )
        results.append(
            (list(map(tuple, spans)), bytes(itertools.compress(data, ~removed_mask)))
        )
    return results


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, derandomize=True)
@given(PERIODIC_BYTES, st.integers(1, 3))
def test_concatenated_buckets_match_suffix_array(data, stride):
    suffixes = np.arange(0, len(data), stride)
    buckets = iter_sorted_buckets(
        np.frombuffer(data, np.uint8), suffixes, bucket_size=40
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        suffixes, key=lambda offset: data[offset:]
    )


def test_long_repeats_match_brute_force(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 300)
    long_text = generate_text(rng, 30_000)
    texts = ["".join(apply_random_edits(rng, passage, 4, "é🔇z")) for _ in range(12)]
    texts += [
        long_text,
        long_text[32_600:33_100],
        "ab" * 400,
        "é" * 101,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    # Boundary cases: one byte below the minimum length, exactly at it, and split across two texts.
    texts += [f"<{long_text[:199]}>", f"<{long_text[500:700]}>", long_text[900:1050]]
    texts += [long_text[1050:1200], "q" * 200, "r" * 201, "s" * 203]
    result = remove_repeats(documents(spark, texts))
    assert collect_sorted_by_id(
        result, "removed_spans", "kept_bytes"
    ) == reference_remove_repeats(texts, 200)


def test_skewed_buckets_are_split_without_missing_repeats(spark):
    rng = random.Random(5)
    affixes = ["".join(rng.choices("ab", k=12)) for _ in range(400)]
    texts = [
        f"{prefix}common line{suffix}" for prefix, suffix in itertools.pairwise(affixes)
    ]
    result = remove_repeats(documents(spark, texts), length=22, bucket_pieces=2)
    assert collect_sorted_by_id(
        result, "removed_spans", "kept_bytes"
    ) == reference_remove_repeats(texts, 22)


def test_removes_repeats_from_multi_megabyte_texts(spark):
    long_text = generate_text(random.Random(6), 400_000)
    texts = [f"<{long_text}", f"{long_text}>", "a" * 3_000_000]
    result = remove_repeats(documents(spark, texts))
    assert collect_sorted_by_id(result, "removed_spans", "kept_bytes") == [
        ([(1, len(long_text) + 1)], b"<"),
        ([(0, len(long_text))], b">"),
        ([(0, 3_000_000)], b""),
    ]


def test_duplicate_rows_count_as_repeats(spark):
    rows = [
        (1, "the same text"),
        (1, "the same text"),
        (1, "something else"),
        (None, "unlike all"),
    ]
    actual = collect_tuples(
        remove_repeats(make_df(spark, SCHEMA, rows), length=8), "kept_bytes"
    )
    assert sorted(actual) == [(b"",), (b"",), (b"something else",), (b"unlike all",)]
