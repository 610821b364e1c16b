"""Tests for report counts and digests on the small samples, against pure-Python references."""

import struct
import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import reports
from tests.llm.corpus import collect_sorted_by_id
from tests.llm.test_bpe import expected_ids
from tests.llm.test_quality import plain_signals
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_secrets import STRONG_PATTERNS, plain_strong_spans


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> list[str]:
    return read_texts(folder)


def read_texts(folder: str) -> list[str]:
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def sha256_hex(data: bytes) -> str:
    return sha256(data).hexdigest()


def test_quality_signals(spark, folder, texts):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = collect_sorted_by_id(
        reports.quality_verdicts(spark, folder), *columns, "base_failed", "kept"
    )
    assert [row[:-1] for row in actual] == [
        (*s[:5], s[-1]) for s in map(plain_signals, texts)
    ]
    assert not any(base_failed and kept for *_, base_failed, kept in actual)


def test_repeated_bytes(spark, folder, texts):
    columns = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert collect_sorted_by_id(reports.repeated_bytes(spark, folder), *columns) == [
        (
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            sha256_hex(deduplicated),
        )
        for text, (spans, deduplicated) in zip(
            texts, reference_remove_repeats(texts, 200)
        )
    ]


def test_token_round_trip(spark, folder, texts):
    columns = ("n_tokens", "ids_sha256", "decoded_sha256")
    assert collect_sorted_by_id(reports.token_round_trip(spark, folder), *columns) == [
        (
            len(ids),
            sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
            sha256_hex(text.encode()),
        )
        for text, ids in zip(texts, expected_ids(reports.default_tokenizer(), texts))
    ]


def test_balanced_shards(spark, folder, texts):
    actual = collect_sorted_by_id(
        reports.balanced_shards(spark, folder), "size", "text_crc32", "law", "shard"
    )
    encoded = [text.encode() for text in texts]
    assert [row[:3] for row in actual] == [
        (len(e) + 8, zlib.crc32(e), "bytes") for e in encoded
    ]
    assert {row[3] for row in actual} == set(range(24))


def test_exposed_secrets(spark, sample_dir):
    texts = read_texts(sample_dir)
    columns = ("n_assign", "n_access", "n_hex", "base_sha256")
    assert any(map(plain_strong_spans, texts))
    assert collect_sorted_by_id(
        reports.exposed_secrets(spark, sample_dir), *columns
    ) == [
        (
            *(
                sum(span[0] == secret_type for span in spans)
                for secret_type in STRONG_PATTERNS
            ),
            sha256_hex(",".join("{}:{}:{}".format(*span) for span in spans).encode()),
        )
        for spans in map(plain_strong_spans, texts)
    ]
