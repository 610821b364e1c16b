"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random

import pytest

from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_components,
    find_similar_texts,
)
from tallyhouse.llm.token_groups import TokenGroups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    words,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def reference_similar_pairs(
    texts: list, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def generate_near_duplicates(seed: int, vocab_size: int) -> list[str | None]:
    """Generate near-duplicate clusters by applying small random edits to earlier texts."""
    rng, texts = random.Random(seed), []
    vocabulary = words(rng, vocab_size)
    for size in (2, 6, 15, 40, 40, 90):
        cluster = [rng.choices(vocabulary, k=size)]
        for _ in range(60):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(1, 3), vocabulary
                )
            )
        texts += map(" ".join, cluster)
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Ab\tC", "aB c ", "É b", "é b"]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("similarity", "vocabulary"),
    [
        (SimilarityConfig(3, 90), 500),
        (SimilarityConfig(1, 75, 300), 60),
        (SimilarityConfig(2, 70, 1), 9),
    ],
)
def test_components_match_brute_force(spark, similarity, vocabulary):
    texts = generate_near_duplicates(vocabulary, vocabulary)
    roots = list(range(len(texts)))
    for edge in reference_similar_pairs(texts, similarity):
        low, high = sorted(roots[node] for node in edge)
        roots = [low if root == high else root for root in roots]
    components_df = find_duplicate_components(documents(spark, texts), similarity)
    assert collect_sorted_by_id(
        components_df, "n_shingles", "component_id", "component_size"
    ) == [
        (len(shingles(text, similarity.width)), root, roots.count(root))
        for text, root in zip(texts, roots)
    ]


def test_similarity_join_returns_all_similar_pairs_of_distinct_texts(spark):
    texts = generate_near_duplicates(4, 30)
    similarity = SimilarityConfig(2, 80, 500)
    edges_df, memberships_df = find_similar_texts(documents(spark, texts), similarity)
    canonical_ids = [
        texts.index(text) if shingles(text, 2) else n for n, text in enumerate(texts)
    ]
    assert collect_sorted_by_id(memberships_df, "text_id") == list(zip(canonical_ids))
    expected = [
        pair
        for pair in reference_similar_pairs(texts, similarity)
        if set(pair) <= set(canonical_ids)
    ]
    assert sorted(collect_tuples(edges_df)) == expected


def test_large_cluster_probes_few_groups_per_text(spark, monkeypatch):
    rng = random.Random(5)
    probe_counts = []
    original_search = TokenGroups._search
    base_words = words(rng, 200)
    texts = [
        " ".join(apply_random_edits(rng, base_words, 1, words(rng, 1)) + [str(n)])
        for n in range(1_500)
    ]

    def search_spy(index, probes_df, spanning):
        probe_counts.append(probes_df.count())
        return original_search(index, probes_df, spanning)

    monkeypatch.setattr(TokenGroups, "_search", search_spy)
    components_df = find_duplicate_components(
        documents(spark, texts), SimilarityConfig(3, 90, 2_000)
    )
    assert set(collect_tuples(components_df, "component_id")) == {(0,)}
    assert sum(probe_counts) < 15 * len(texts)


def test_deduplication_keeps_one_row_per_component(spark):
    long_text = " ".join(words(random.Random(6), 60_000))
    # With one-word shingles, sharing four of five words is exactly at the Jaccard threshold.
    expected = [
        (2, "a b c d"),
        (5, "a b c x y"),
        (6, long_text),
        (8, None),
        (8, None),
        (None, "alone"),
    ]
    duplicates = [
        (3, "a b c d e"),
        (2, "a b c d"),
        (None, "A B C D"),
        (7, f"{long_text} more"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            make_df(spark, SCHEMA, duplicates + expected), SimilarityConfig(1)
        ),
        expected,
    )
