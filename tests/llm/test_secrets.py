"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import random
import re

from tallyhouse.llm.secrets import (
    COMPLEMENTARY_ROLES,
    CREDENTIAL_PATTERNS,
    CredentialPattern,
    find_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
BARE_KEY = "MadeUp/Key" * 4
# Maps each strong kind to (regex matching the full span, minimum length of its last capture group).
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
TEXT_FRAGMENTS = [
    *(
        "password=",
        "Api_Key': '",
        "token = ",
        "secret:",
        "pwd=",
        "abcd1234",
        "0f" * 9,
        "AKIA",
    ),
    *(
        "user=",
        "host: ",
        "db://me:pw@",
        "https://",
        ACCESS_KEY_ID,
        BARE_KEY,
        "é🔇",
        "toKen=abcdefghij",
    ),
    *("X9", " ", " ", " ", " " * 17, "\n", "\n\n", "\n[other]\n"),
]


def reference_strong_matches(text: str) -> list[tuple[str, re.Match]]:
    return [
        (kind, match)
        for kind, (pattern, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]


def plain_strong_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span(), True) for kind, match in reference_strong_matches(text)
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_weak_spans(text: str, max_distance: int) -> set[tuple]:
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n(?= *(\[\w+\])? *\n)", text)
    ]
    strong_spans = {
        match.span(match.lastindex) for _, match in reference_strong_matches(text)
    }
    candidates = [
        (
            kind,
            rule,
            *match.span(1),
            sum(offset <= match.start(1) for offset in scope_boundaries),
        )
        for kind, rule in CREDENTIAL_PATTERNS.items()
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if len(match[1]) >= rule.least
        and (rule.strong or match.span(1) not in strong_spans)
    ]
    return {
        (kind, start, end, False)
        for kind, rule, start, end, scope in candidates
        for _, other_rule, other_start, other_end, other_scope in candidates
        if not rule.strong
        and {rule.role, other_rule.role} in map(set, COMPLEMENTARY_ROLES)
        and scope == other_scope
        and max(other_start - end, start - other_end) <= max_distance
    }


def test_strong_and_weak_spans_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, "x" * 500_000 + ACCESS_KEY_ID, "f" * 200_000]
    for text, (spans,) in zip(
        texts,
        collect_sorted_by_id(find_secrets(documents(spark, texts), 20), "secrets"),
    ):
        assert [span for span in spans if span.strong] == plain_strong_spans(text or "")
        assert {span for span in spans if not span.strong} == reference_weak_spans(
            text or "", 20
        )


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        f"{ACCESS_KEY_ID} {BARE_KEY}": ["access", "bare_key"],
        f"{ACCESS_KEY_ID}{' ' * 200}{BARE_KEY}": ["access", "bare_key"],
        f"{ACCESS_KEY_ID}{' ' * 201}{BARE_KEY}": ["access"],
        f"{ACCESS_KEY_ID}\n\n{BARE_KEY}": ["access"],
        "user = ada\n[backup]\npwd = h0rse": [],
        "user = ada\npwd = h0rse\nhost = db.example:5432": [
            "login",
            "weak_password",
            "host",
        ],
        "postgres://ada:h0rse@db.example/sales": [
            "url_login",
            "url_password",
            "url_host",
        ],
        f"see https://example.org for {BARE_KEY}": [],
    }
    actual = collect_sorted_by_id(find_secrets(documents(spark, cases)), "secrets.kind")
    assert actual == list(zip(cases.values()))


def test_minimum_length_hex_string_is_detected_at_any_offset(spark):
    prefixes = [("wé " * 30)[:size] for size in range(70)]
    texts = [
        prefix + "0" * size + suffix
        for prefix in prefixes
        for size in (31, 32)
        for suffix in ("", " x")
    ]
    actual = collect_sorted_by_id(find_secrets(documents(spark, texts)), "secrets")
    assert actual == [(plain_strong_spans(text),) for text in texts]


def test_pattern_without_prefilter_is_applied_to_every_line(spark):
    patterns = {
        **CREDENTIAL_PATTERNS,
        "pin": CredentialPattern("secret", r"pin (\d{4})", strong=True),
    }
    actual = collect_sorted_by_id(
        find_secrets(documents(spark, ["hello\nmy pin 1234"]), parts=patterns),
        "secrets",
    )
    assert actual == [([("pin", 13, 17, True)],)]


def test_assignment_span_starts_at_key_name(spark):
    cases = {
        "🔇 Token = 'abcd1234'": [("assign", 2, 19, True)],
        "password = abc1234": [],
        f"\r\u2028\x00secret:{'0f' * 16}": [
            ("assign", 3, 42, True),
            ("hex", 10, 42, True),
        ],
        f"\x85apikey={ACCESS_KEY_ID}": [
            ("assign", 1, 28, True),
            ("access", 8, 28, True),
        ],
        "user=ada passwd=abcd1234": [("login", 5, 8, False), ("assign", 9, 24, True)],
    }
    assert collect_sorted_by_id(
        find_secrets(documents(spark, cases)), "secrets"
    ) == list(zip(cases.values()))
