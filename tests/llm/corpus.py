"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\n",
    "x",
    "\x00",
    "É é 🔇 ǅ İ",
    "a\r\nb\x0bc\x0cd",
    "12 34 !?",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, SCHEMA, enumerate(texts)).coalesce(3)


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def apply_random_edits(
    rng: random.Random, items: Iterable, num_edits: int, vocabulary: Iterable
) -> list:
    """Return a copy of ``items`` with random insertions, deletions and substitutions."""
    items, vocabulary = list(items), list(vocabulary)
    for _ in range(num_edits):
        pos = rng.randint(0, len(items))
        items[pos : pos + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return items


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by ``doc_id``."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [tuple(row[1:]) for row in rows]
