"""Tests for benchmark n-gram matching against brute force, and for document and span removal."""

import random
import re

import pytest

from tallyhouse.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import make_df, get_physical_plan, disable_broadcast_joins

ITEM_SCHEMA = "item_id long, text string"


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_search(text: str | None, items: list[tuple], width: int) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        n = min(width, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions |= set(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 6_000], ids=["one block", "several blocks"]
)
def test_hits_match_brute_force_search(spark, broadcast_bytes):
    rng = random.Random(3)

    def make_text(num_words: int) -> str:
        words = rng.choices(["a", "A", "b", "é", "É", "7", "x y"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [
        (item_id, make_text(rng.randint(3, 12)))
        for item_id in (2, 2, 9, 10, 11, 100, None)
    ]
    items += [(5, None), (6, "..."), (7, "X"), (8, items[0][1])]
    texts = [
        *(make_text(rng.randrange(60)) for _ in range(150)),
        make_text(30_000),
        *EDGE_CASE_TEXTS,
    ]
    benchmark = make_df(spark, ITEM_SCHEMA, items)
    result = find_contamination(documents(spark, texts), benchmark, 4, broadcast_bytes)
    assert collect_sorted_by_id(
        result, "n_words", "hit_words", "item_ids", "contaminated"
    ) == [reference_search(text, items, 4) for text in texts]


def test_counts_do_not_shuffle_text_column(spark):
    benchmark = make_df(spark, ITEM_SCHEMA, [(1, "one two")])
    with disable_broadcast_joins(spark):
        result = find_contamination(
            documents(spark, ["one two three", "four"]), benchmark
        )
        plan = get_physical_plan(result.select("doc_id", "n_words", "contaminated"))
    post_join_plan, join_node, _ = plan.partition("SortMergeJoin")
    assert join_node and "text#" not in post_join_plan


def test_removes_contaminated_documents_or_spans(spark):
    benchmark = make_df(spark, ITEM_SCHEMA, [(1, "What is the capital of Atlantis?")])
    texts = [
        "> Quiz: WHAT is  the capital? Nobody knows.",
        "the capital of",
        "What is it?",
        None,
    ]
    docs = documents(spark, texts)
    assert collect_sorted_by_id(drop_contaminated(docs, benchmark, 3), "text") == [
        ("What is it?",),
        (None,),
    ]
    assert collect_sorted_by_id(cut_contamination(docs, benchmark, 3), "text") == list(
        zip(["> Quiz: Nobody knows.", "", "What is it?", None])
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
