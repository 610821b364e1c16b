"""Test quality signals against a Python reference and check the risk bound of certified cutoffs."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import quality
from tallyhouse.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import make_df, collect_tuples

RULES = {"noise": quality.Rule("noise", tuple(step / 100 for step in range(50, 100)))}


def plain_signals(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_signals_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "é🔇 ", "#|", "\n", "\r\n", " ", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["one two three four five"] * 5,
        generate_text(rng, 120_000) * 2,
    ]
    signals_df = quality.measure(documents(spark, texts))
    assert collect_sorted_by_id(signals_df, *quality.SIGNALS, "base_failed") == list(
        map(plain_signals, texts)
    )


@pytest.mark.parametrize(("events", "trials"), [(0, 59), (3, 100), (40, 900)])
def test_clopper_pearson_bound_matches_exact_binomial_tail(events, trials):
    rate = clopper_pearson_upper_bound(events, trials, 0.05)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert tail == pytest.approx(0.05) == binomial_cdf(events, trials, rate)
    assert (
        clopper_pearson_upper_bound(0, 0, 0.05)
        == clopper_pearson_upper_bound(trials, trials, 0.05)
        == 1
    )


def make_labelled_df(spark, strata: dict[str | None, int]):
    """Return synthetic signal and label DataFrames with balanced classes in each stratum.

    Noise is uniform on [0, 1) for good documents and on [0.8, 1) for bad ones.
    """
    rng = np.random.default_rng(2)
    rows = [
        (lang, is_good, False, noise)
        for lang, count in strata.items()
        for is_good in (0, 1)
        for noise in rng.uniform(0 if is_good else 0.8, 1, count)
    ]
    schema = "doc_id long, lang string, quality int, base_failed boolean, noise double"
    df = make_df(spark, schema, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    return df.drop("quality"), df.select("doc_id", "quality")


def test_false_rejection_rate_is_within_risk_limit_for_every_stratum(spark):
    signals_df, labels_df = make_labelled_df(
        spark, {f"lang{i}": 800 for i in range(30)}
    )
    cutoff_rows = quality.calibrate(
        signals_df, labels_df, risk=0.1, rules=RULES
    ).collect()
    true_risks = [1 - row.cutoffs["noise"] for row in cutoff_rows]
    assert len(true_risks) == 30 and 0.02 <= min(true_risks) and max(true_risks) <= 0.1
    for row in cutoff_rows:
        bonferroni_bound = clopper_pearson_upper_bound(
            row.falsely_rejected, row.holdout, 0.05 / 30
        )
        assert (
            row.risk_bound == pytest.approx(bonferroni_bound)
            and bonferroni_bound <= 0.1
        )


def test_insufficient_labels_certify_no_cutoffs_even_when_duplicated(spark):
    signals_df, labels_df = make_labelled_df(spark, {"rare": 20, None: 800})
    explode_expr = "explode(sequence(1, 30)) AS copy"
    duplicated_dfs = (
        df.selectExpr("*", explode_expr) for df in (signals_df, labels_df)
    )
    cutoffs_df = quality.calibrate(*duplicated_dfs, risk=0.1, rules=RULES)
    cutoff = cutoffs_df.filter("stratum IS NULL").first().cutoffs["noise"]
    cases = [("rare", 2.0), ("unseen", 2.0), (None, 2.0), (None, cutoff), (None, None)]
    rows = [(n, *case, False) for n, case in enumerate(cases)] + [(9, None, 0.0, True)]
    test_df = make_df(
        spark, "doc_id long, lang string, noise double, base_failed boolean", rows
    )
    actual = collect_sorted_by_id(
        quality.apply_cutoffs(test_df, cutoffs_df, rules=RULES), "kept", "failed_rules"
    )
    assert actual == [
        (True, []),
        (True, []),
        (False, ["noise"]),
        *[(True, [])] * 2,
        (False, []),
    ]


def test_contradictory_and_null_labels_are_ignored(spark):
    signals_df, labels_df = make_labelled_df(spark, {"en": 800})
    contradictory_df = labels_df.union(labels_df.selectExpr("doc_id", "1 - quality"))
    for invalid_labels_df in (
        contradictory_df,
        labels_df.selectExpr("doc_id", "NULL AS quality"),
    ):
        assert (
            collect_tuples(
                quality.calibrate(signals_df, invalid_labels_df, rules=RULES)
            )
            == []
        )
