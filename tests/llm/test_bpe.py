"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe
from tallyhouse.llm.pre_tokens import SPLIT_PATTERN, split
from tallyhouse.llm.rank_queue import RankQueue
from tallyhouse.llm.reports import default_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import make_df

BYTE_RANKS = {bytes([value]): value for value in range(256)}
SPLIT_FRAGMENTS = [
    *"'  \n\u00a0\u2003\x1csSlrevé1½!🔇",
    "'s",
    "'ll",
    "'re",
    "'ve",
    "'d",
    "'m",
    "'t",
]


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return default_tokenizer()


def expected_ids(tokenizer: bpe.Tokenizer, texts: list[str | None]) -> list[list[int]]:
    ranks = {token: rank for rank, token in enumerate(tokenizer.tokens.to_pylist())}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return [reference_encoding.encode_ordinary(text or "") for text in texts]


def test_queue_pops_lowest_rank_first():
    rng = random.Random(1)
    queue = RankQueue(300_000)
    positions_by_rank = {}
    for position in range(3_000):
        rank = rng.choice([0, 63, 64, 4_095, 4_096, 299_999, rng.randrange(300_000)])
        queue.push(np.array([300_000, rank]), np.array([-1, position]))
        positions_by_rank.setdefault(rank, []).append(position)
        while positions_by_rank and rng.random() < 0.4:
            rank, positions = queue.pop()
            assert (rank, list(positions)) == (
                min(positions_by_rank),
                positions_by_rank.pop(min(positions_by_rank)),
            )
        assert bool(queue) == bool(positions_by_rank)


@settings(deadline=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("aab ", max_size=60), min_size=1, max_size=4),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    tokenizer = bpe.Tokenizer(
        BYTE_RANKS | {t.encode(): 256 + rank for rank, t in enumerate(tokens)}
    )
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected_ids(
        tokenizer, texts
    )


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(SPLIT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_split_matches_regex(texts):
    matches = [
        [match.encode() for match in regex.findall(SPLIT_PATTERN, text)]
        for text in texts
    ]
    assert split(pa.array(texts)).to_pylist() == matches


def test_split_matches_tiktoken_across_code_points():
    code_points = [cp for cp in range(0x110000) if not 0xD800 <= cp < 0xE000]
    code_points = [cp for cp in code_points if cp < 0x40000 or cp % 997 == 0]
    # A character's first byte merges with the preceding "a", "1" or "!" only within a pre-token.
    merges = [prefix + byte for prefix in (b"a", b"1", b"!") for byte in BYTE_RANKS]
    tokenizer = bpe.Tokenizer(
        BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(merges)}
    )
    texts = ["".join(f"{prefix}{chr(cp)}\n" for prefix in "a1!") for cp in code_points]
    pairs = zip(
        tokenizer.encode(pa.array(texts)).to_pylist(), expected_ids(tokenizer, texts)
    )
    assert [
        hex(cp)
        for cp, (actual, expected) in zip(code_points, pairs)
        if actual != expected
    ][:5] == []


def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "I'll say it's  <|endoftext|>\n\n  done  ",
        generate_text(rng, 5_000),
    ]
    texts += [
        "a" * 30_001,
        "".join(rng.choices("etaoin", k=30_000)),
        " " * 999,
        "=-" * 4_000,
    ]
    docs = documents(spark, texts)
    ids = expected_ids(tokenizer, texts)
    decoded = [(text or "").encode() for text in texts]
    packed = [struct.pack(f"<{len(token_ids)}I", *token_ids) for token_ids in ids]
    for result, expected in (
        (bpe.decode(bpe.encode(docs, tokenizer), tokenizer), ids),
        (bpe.round_trip(docs, tokenizer, packed=True), packed),
    ):
        assert collect_sorted_by_id(result, "token_ids", "decoded") == list(
            zip(expected, decoded)
        )


def test_million_byte_pre_token_round_trips(tokenizer):
    text = "".join(random.Random(3).choices("etaoinshr", k=1_000_000))
    ids = tokenizer.encode(pa.array([text]))
    assert len(ids[0]) < 600_000 and tokenizer.decode(ids).to_pylist() == [
        text.encode()
    ]


def test_unknown_ids_decode_to_null(spark, tokenizer):
    id_arrays = [[0], None, [], [0, None], [-1], [50_256]]
    encoded = make_df(spark, "doc_id long, token_ids array<int>", enumerate(id_arrays))
    decoded = bpe.decode(encoded, tokenizer)
    assert collect_sorted_by_id(decoded, "decoded") == list(
        zip([b"!", b"", b"", None, None, None])
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})
