"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

Calibration uses split fixed-sequence testing, from Angelopoulos et al., "Learn then Test" (2021).
The bad documents and a quarter of the good ones form the design set, which determines a sequence of
increasingly strict cutoffs. The remaining good documents form the holdout set. Candidates are
accepted in order while the exact binomial bound on false rejection in the holdout stays within the
target risk. Stopping at the first failure corrects for multiple testing across candidates, and a
Bonferroni correction does so across strata.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import named_columns
from tallyhouse.llm import arrays
from tallyhouse.llm.binomial import clopper_pearson_upper_bound
from tallyhouse.llm.documents import extend, unique_column_name, text_or_empty
from tallyhouse.llm.labels import resolve_labels, flag
from tallyhouse.runtime import materialize, scratch_tables

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
FAILS_BASE_RULES = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

_SYMBOLS = arrays.byte_lookup_table(b"#*$%&|<>")
# Exclude UTF-8 continuation bytes so that each code point in a word is counted once.
_WORD_CHARS = arrays.NOT_SPACE & ~arrays.byte_lookup_table(bytes(range(0x80, 0xC0)))
_REPEAT_WINDOW = 8
_NUM_FOLDS = 4


class Rule(NamedTuple):
    """A SQL quality metric (higher is worse) and its candidate cutoffs in ascending order."""

    measure: str
    cutoffs: Sequence[float]


RULES = {
    "symbols": Rule(
        "try_divide(n_symbols, n_words)", (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 1.0, 2.0)
    ),
    "long_words": Rule(
        "try_divide(word_chars, n_words)", (7.0, 8.0, 9.0, 10.0, 12.0, 15.0, 25.0)
    ),
    "short_words": Rule(
        "try_divide(n_words, word_chars)", (0.25, 0.3, 0.35, 0.4, 0.5, 0.7)
    ),
    "repeated_lines": Rule(
        "try_divide(n_dup_lines, n_lines)", (0.1, 0.2, 0.3, 0.45, 0.6, 0.8)
    ),
    "repeated_words": Rule(
        "try_divide(n_repeat_words, n_words)", (0.05, 0.1, 0.15, 0.2, 0.25)
    ),
}


def _count_lines(
    data: np.ndarray, offsets: np.ndarray, words: arrays.TokenizedBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = arrays.split_words(data, offsets, data != ord("\n"))
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    keys = arrays.parent_indices(lines.offsets) * len(lines.ids) + lines.ids
    is_duplicate = has_words.copy()
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return tuple(
        arrays.count_per_sequence(mask, lines.offsets)
        for mask in (has_words, is_duplicate)
    )


def _count_repeated_words(words: arrays.TokenizedBatch) -> np.ndarray:
    """Count the words in repeated n-grams per text, verifying hash matches against word ids."""
    num_words = len(words.ids)
    # Ids are disjoint between texts, so a window spanning two texts cannot match another window.
    ids = (arrays.parent_indices(words.offsets) * num_words + words.ids).view(np.uint64)
    hashes = arrays.hash_windows(ids, _REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    is_candidate = pc.is_in(
        hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
    )
    starts = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))
    windows = ids[starts[:, None] + np.arange(_REPEAT_WINDOW)].ravel()
    window_bytes = arrays.to_binary_array(
        windows, np.arange(len(starts) + 1) * _REPEAT_WINDOW * ids.itemsize
    )
    window_ids = window_bytes.dictionary_encode().indices.to_numpy()
    starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(num_words, bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return arrays.count_per_sequence(is_repeated, words.offsets)


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    data, offsets = arrays.flatten_bytes(texts)
    words = arrays.split_words(data, offsets, arrays.NOT_SPACE[data])
    n_lines, n_dup_lines = _count_lines(data, offsets, words)
    return arrays.to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=arrays.count_per_sequence(_WORD_CHARS[data], offsets),
        n_symbols=arrays.count_per_sequence(_SYMBOLS[data], offsets),
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns and ``base_failed``. Null or empty texts get zeros and fail.

    Words are separated by ASCII whitespace. ``n_lines`` counts non-blank lines, and
    ``n_repeat_words`` counts the words in 8-grams that occur more than once in the text.
    """
    signals = arrays.map_text_chunks(
        text_or_empty(), _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    signals_df = extend(
        docs, signals, lambda result: {name: result[name] for name in SIGNALS}
    )
    return signals_df.withColumn("base_failed", F.expr(FAILS_BASE_RULES))


def _tighten_limits(
    grades: np.ndarray,
    bad_counts: np.ndarray,
    good_counts: np.ndarray,
    limits: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield stricter limits one step at a time, greedily maximizing bad-to-good rejection ratio.

    A cell's grade for a rule is the number of cutoffs it exceeds. The cell is rejected if any
    grade is above its rule's limit. Ties go to the looser cutoff, then to the later rule.
    """
    while True:
        is_passing = (grades <= limits).all(axis=1)
        candidates = []
        for rule_idx, current_limit in enumerate(limits):
            for limit in range(current_limit):
                newly_rejected = is_passing & (grades[:, rule_idx] > limit)
                if (gain := bad_counts[newly_rejected].sum()) > (
                    loss := good_counts[newly_rejected].sum()
                ):
                    candidates.append((gain / (loss + 1), limit, rule_idx))
        if not candidates:
            return
        _, limit, rule_idx = max(candidates)
        while limits[rule_idx] > limit:
            limits = limits - (np.arange(len(limits)) == rule_idx)
            yield limits


def _select_validated_cutoffs(
    cells: pa.Table, rules: Mapping[str, Rule], risk: float, alpha: float
) -> pa.Table:
    """Select the strictest candidate cutoffs that pass holdout validation for one stratum."""
    grades = np.array(cells["grades"].to_pylist())
    bad_counts, design_counts, holdout_counts = (
        cells[name].to_numpy() for name in ("bad", "design", "holdout")
    )
    best_limits, false_rejections, risk_bound = (
        np.array([len(rule.cutoffs) for rule in rules.values()]),
        0,
        0.0,
    )
    for limits in _tighten_limits(
        grades, bad_counts, design_counts * _NUM_FOLDS, best_limits
    ):
        num_rejected = holdout_counts[(grades > limits).any(axis=1)].sum()
        if (
            upper_bound := clopper_pearson_upper_bound(
                num_rejected, holdout_counts.sum(), alpha
            )
        ) > risk:
            break
        best_limits, false_rejections, risk_bound = limits, num_rejected, upper_bound
    cutoffs = {
        name: rule.cutoffs[limit]
        for (name, rule), limit in zip(rules.items(), best_limits)
        if limit < len(rule.cutoffs)
    }
    return pa.table(
        {
            "stratum": cells["stratum"][:1],
            "cutoffs": pa.array([cutoffs], pa.map_(pa.string(), pa.float64())),
            "holdout": [int(holdout_counts.sum())],
            "falsely_rejected": [int(false_rejections)],
            "risk_bound": [risk_bound],
        }
    )


def _count_exceeded_cutoffs(rule: Rule) -> Column:
    return sum(
        F.when(F.expr(rule.measure) > cutoff, 1).otherwise(0) for cutoff in rule.cutoffs
    )


def calibrate(
    signals_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Choose ``cutoffs`` per ``stratum`` from all documents with a ``quality`` label (1 is good).

    With probability ``confidence``, every stratum has a false rejection rate of at most ``risk``
    among good documents that pass the base rules, provided that labelled documents are a random
    sample. ``risk_bound`` is the upper bound for each stratum. Null is treated as its own stratum.
    Strata with too few labels get no cutoffs. Duplicate rows count once.

    Each task receives one stratum's counts per combination of grades, so its input size depends on
    the rules rather than on the corpus size.
    """
    graded_df = signals_df.filter("NOT base_failed").select(
        "doc_id",
        F.col(stratum).cast("string").alias("stratum"),
        F.array(*map(_count_exceeded_cutoffs, rules.values())).alias("grades"),
    )
    labelled_df = graded_df.distinct().join(
        resolve_labels(labels, flag("quality")), "doc_id"
    )
    in_design_set = f"pmod(xxhash64(doc_id), {_NUM_FOLDS}) = 0"
    count_cols = named_columns(
        bad="count_if(NOT label)",
        design=f"count_if(label AND {in_design_set})",
        holdout=f"count_if(label AND NOT {in_design_set})",
    )
    with scratch_tables(signals_df.sparkSession) as store:
        cells_df = store(labelled_df.groupBy("stratum", "grades").agg(*count_cols))
        alpha = (1 - confidence) / max(1, cells_df.select("stratum").distinct().count())
        cutoffs_df = cells_df.groupBy("stratum").applyInArrow(
            lambda cells: _select_validated_cutoffs(cells, rules, risk, alpha),
            "stratum string, cutoffs map<string, double>, holdout long, falsely_rejected long,"
            " risk_bound double",
        )
        return materialize(cutoffs_df)


def apply_cutoffs(
    signals_df: DataFrame,
    cutoffs_df: DataFrame,
    stratum: str = "lang",
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Add ``kept``, ``failed_rules`` and the stratum's ``risk_bound``.

    A metric equal to its cutoff passes. Strata without cutoffs use only the base rules.
    """
    temp_name = unique_column_name(signals_df, "certified")
    calibration = F.col(temp_name)
    lookup_df = cutoffs_df.select(
        F.struct("stratum", "cutoffs", "risk_bound").alias(temp_name)
    )
    joined_df = signals_df.join(
        lookup_df,
        F.col(stratum).cast("string").eqNullSafe(calibration["stratum"]),
        "left",
    )
    failures = [
        F.when(
            F.expr(rule.measure)
            > F.try_element_at(calibration["cutoffs"], F.lit(rule_name)),
            rule_name,
        )
        for rule_name, rule in rules.items()
    ]
    failed_rules = F.array_compact(F.array(*failures))
    output_cols = {
        "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
        "failed_rules": failed_rules,
        "risk_bound": F.coalesce(calibration["risk_bound"], F.lit(0.0)),
    }
    return joined_df.withColumns(output_cols).drop(temp_name)
