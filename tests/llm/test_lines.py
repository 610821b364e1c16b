"""Tests for edit distance, the similarity join and line deduplication, against brute force."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import edit_join
from tallyhouse.llm.edit_distance import banded_distance, may_be_within, sketch
from tallyhouse.llm.lines import deduplicate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def generate_variants(
    seed: int, lengths: list[int], variants_per_base: int, max_edits: int
) -> list[str]:
    rng, alphabet = random.Random(seed), "abé🔇"
    bases = [rng.choices(alphabet, k=length) for length in lengths]
    return [
        "".join(apply_random_edits(rng, base, rng.randint(0, max_edits), alphabet))
        for base in bases
        for _ in range(variants_per_base)
    ]


def reference_close_pairs(lines, threshold: int):
    """Return all pairs of distinct lines within ``threshold``, using Spark's ``levenshtein``."""
    distinct_lines = lines.groupBy("line").agg(F.min("id").alias("id"))
    pairs = distinct_lines.crossJoin(distinct_lines.toDF("other", "earlier_id")).filter(
        "earlier_id < id"
    )
    distances = pairs.selectExpr(
        "id", "earlier_id", "levenshtein(line, other) AS distance"
    )
    return collect_tuples(distances.filter(F.col("distance") <= threshold))


@pytest.mark.parametrize("threshold", [0, 1, 2, 5, 30])
def test_banded_distance_matches_levenshtein(spark, threshold):
    texts = generate_variants(threshold, [0, 2, 9, 70, 200], 14, 2 * threshold + 2)
    pairs = make_df(spark, "a string, b string", itertools.product(texts, repeat=2))
    exact_distance = F.levenshtein("a", "b")
    left = F.col("a")
    right = F.col("b")
    distance_matches = banded_distance(left, right, threshold) == F.least(
        exact_distance, F.lit(threshold + 1)
    )
    no_false_negative = may_be_within(sketch(left), sketch(right), threshold) | (
        exact_distance > threshold
    )
    assert set(collect_tuples(pairs.select(distance_matches, no_false_negative))) == {
        (True, True)
    }


@pytest.mark.parametrize(("threshold", "crowd"), [(1, 1_000), (2, 6), (3, 25)])
def test_join_finds_all_pairs_within_threshold(spark, threshold, crowd):
    rng = random.Random(threshold)
    texts = generate_variants(7, [1, 4, 12, 40], 30, 5) + [
        None,
        "",
        "ab" * 20,
        "ba" * 20,
    ]
    texts += [
        f"Shared start of a template, number {rng.randrange(10**5)}" for _ in range(60)
    ]
    texts += [
        "{} shared middle part {}".format(*rng.sample(range(999), 2)) for _ in range(60)
    ]
    lines = make_df(
        spark, "id long, line string", enumerate(rng.sample(texts, len(texts)))
    )
    expected = reference_close_pairs(lines, threshold)
    assert_same_rows(edit_join.find_similar_lines(lines, threshold, crowd), expected)
    if threshold == 2:
        assert_same_rows(
            edit_join.find_near_duplicate_ids(lines, threshold, crowd),
            {p[:1] for p in expected},
        )


def test_shared_segment_avoids_quadratic_candidate_pairs(spark, monkeypatch):
    rng = random.Random(8)
    candidate_counts = []
    original_pairs = edit_join._pairs
    base = generate_text(rng, 30)
    texts = [f"{base} {generate_text(rng, 4)}" for _ in range(1_500)]
    texts += [
        f"{base[:pos]}{letter}{base[pos + 1 :]}"
        for pos in range(100)
        for letter in "XYZ"
    ]

    def spy_on_pairs(later, earlier, threshold):
        candidate_counts.append(
            later.select("bucket").join(earlier.select("bucket"), "bucket").count()
        )
        return original_pairs(later, earlier, threshold)

    monkeypatch.setattr(edit_join, "_pairs", spy_on_pairs)
    result = edit_join.find_near_duplicate_ids(
        make_df(spark, "id long, line string", enumerate(texts)), 2, 16
    )
    assert sorted(collect_tuples(result)) == list(zip(range(1_501, 1_800)))
    assert sum(candidate_counts) < 30 * len(texts)


def test_removes_duplicate_lines_and_keeps_first_occurrence(spark):
    line = "All rights are reserved here."
    long_line = generate_text(random.Random(9), 12_000)
    texts = [
        f"{line}\n\nshort\n{line}",
        "All rights are reserved here!!\nshort\nshorts\n\nkept",
        "All rights are reserved here!!??",
        long_line,
        f"x{long_line[:-1]}\n ",
    ]
    result = deduplicate_lines(documents(spark, texts + EDGE_CASE_TEXTS))
    assert collect_sorted_by_id(result, "text", "removed_lines", "n_near") == [
        (f"{line}\n\nshort", [3], 0),
        ("shorts\n\nkept", [0, 1], 1),
        ("", [0], 1),
        (long_line, [], 0),
        (" ", [0], 1),
        *((text, [], 0) for text in EDGE_CASE_TEXTS),
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "b")]
    result = deduplicate_lines(make_df(spark, SCHEMA, rows))
    assert_same_rows(result.select("doc_id", "text"), [(1, "a"), (1, "a"), (None, "b")])
