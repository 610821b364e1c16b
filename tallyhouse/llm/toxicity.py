"""Toxicity scoring with multiple-instance learning: a document is toxic if any sentence is.

A logistic model scores each sentence from its words and their stems, and a noisy-OR combines the
scores. Labels are at the document level. The noisy-OR gradient attributes each label to the
sentences that best explain it, so the fitted model can also identify toxic sentences.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import extend, text_or_empty
from tallyhouse.llm.labels import resolve_labels, flag, sample_per_label
from tallyhouse.runtime import scratch_tables

_WORD_BYTES = arrays.byte_lookup_table(
    b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(0x80, 0x100))
)
_SENTENCE_TERMINATORS = arrays.byte_lookup_table(b".!?\n")
_MAX_SENTENCE_WORDS = 64
_STEM_LENGTHS = np.arange(3, 9)

# Logit of a sentence with no active features. Its score is shifted to exactly zero; otherwise any
# sufficiently long text would be classified as toxic.
_BASELINE_LOGIT = -2.0
# Minimum likelihood-ratio test statistic for feature selection (p = 0.01).
_MIN_TEST_STATISTIC = 6.6
_MAX_FEATURES = 20_000
_TRAINING_STEPS = 400


class _Sentences(NamedTuple):
    """The sentences of a batch, as word ranges. ``features`` has one row per distinct word."""

    data: np.ndarray
    text_starts: np.ndarray
    words: arrays.TokenizedBatch
    features: np.ndarray
    word_offsets: np.ndarray
    owner: np.ndarray

    def code_point_spans(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of the given sentences within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        base, starts, ends = (
            offsets - np.searchsorted(continuations, offsets)
            for offsets in (
                self.text_starts[self.owner[indices]],
                self.words.starts[self.word_offsets[indices]],
                self.words.ends[self.word_offsets[indices + 1] - 1],
            )
        )
        return starts - base, ends - base


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word and its stems. A stem that is not a proper prefix hashes to zero."""
    data, offsets = arrays.flatten_bytes(vocabulary)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    packed = (positions << 8 | data).view(np.uint64)
    prefix_sums = np.cumsum(np.append(np.uint64(0), arrays.hash_pairs(packed, packed)))
    chars = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    stem_ends = chars.take(
        np.searchsorted(chars, offsets[:-1, None]) + _STEM_LENGTHS, mode="clip"
    )
    stem_ends = np.where(stem_ends < offsets[1:, None], stem_ends, offsets[:-1, None])
    stem_hashes = prefix_sums[stem_ends] - prefix_sums[offsets[:-1, None]]
    return np.column_stack([~np.diff(prefix_sums[offsets]), stem_hashes])


def _split_sentences(texts: pa.Array) -> _Sentences:
    # Each step maps one character to one character, so code point offsets stay valid.
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), "[。！？…]", ".")
    texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    data, offsets = arrays.flatten_bytes(texts)
    words = arrays.split_words(data, offsets, _WORD_BYTES[data])
    sentence_ends = np.searchsorted(
        words.starts, np.flatnonzero(_SENTENCE_TERMINATORS[data])
    )
    boundaries = np.sort(np.concatenate([sentence_ends, words.offsets]))
    positions = np.arange(len(words.ids)) - np.repeat(
        boundaries[:-1], np.diff(boundaries)
    )
    sentence_starts = np.flatnonzero(positions % _MAX_SENTENCE_WORDS == 0)
    text_ids = np.searchsorted(words.offsets, sentence_starts, side="right") - 1
    word_offsets = np.append(sentence_starts, len(words.ids))
    return _Sentences(
        data, offsets, words, _word_features(words.vocabulary), word_offsets, text_ids
    )


def _lookup_feature_indices(
    features: np.ndarray, known_features: np.ndarray
) -> np.ndarray:
    """Return each feature's index in ``known_features``, or ``len(known_features)`` if absent."""
    indices = pc.index_in(features.ravel(), pa.array(known_features)).fill_null(
        len(known_features)
    )
    return indices.to_numpy().reshape(features.shape)


def _hazards(evidence: np.ndarray) -> np.ndarray:
    """Compute ``-log(1 - score)`` per sentence, which is additive under a noisy-OR."""
    return np.logaddexp(0, _BASELINE_LOGIT + evidence) - np.logaddexp(
        0, _BASELINE_LOGIT
    )


class ToxicityModel(NamedTuple):
    """Feature hashes, their positive weights, and the noisy-OR leak (baseline hazard)."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        sentences = _split_sentences(texts)
        word_weights = np.append(self.weights, 0)[
            _lookup_feature_indices(sentences.features, self.features)
        ].sum(1)
        evidence = np.add.reduceat(
            word_weights[sentences.words.ids], sentences.word_offsets[:-1]
        )
        hazards = _hazards(evidence)
        text_ids = sentences.owner
        scores = -np.expm1(-self.leak - np.bincount(text_ids, hazards, len(texts)))
        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_ids, sentence_scores)
        cutoffs = np.where(
            scores >= threshold, np.minimum(max_scores, threshold), np.inf
        )
        flagged = np.flatnonzero(
            (sentence_scores >= cutoffs[text_ids]) & (evidence > 0)
        )
        starts, ends = sentences.code_point_spans(flagged)
        spans = arrays.to_struct_array(
            start=starts, end=ends, score=sentence_scores[flagged]
        )
        offsets = np.searchsorted(text_ids[flagged], np.arange(len(texts) + 1))
        return arrays.to_struct_array(
            score=scores, sentences=arrays.to_list_array(spans, offsets)
        )


def _select_features(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Select statistically significant features that are at least twice as common in toxic texts."""

    def extract_text_features(chunk: pa.Array) -> np.ndarray:
        sentences = _split_sentences(chunk)
        words = sentences.words
        distinct, ids = np.unique(sentences.features, return_inverse=True)
        text_words = pc.unique(
            arrays.parent_indices(words.offsets) << 32 | words.ids
        ).to_numpy()
        keys = np.sort(
            (text_words >> 32 << 32)[:, None] | ids[text_words & 0xFFFFFFFF], axis=None
        )
        hashes = distinct[keys[np.diff(keys, prepend=-1) > 0] & 0xFFFFFFFF]
        return hashes[hashes != 0]

    def log_likelihood(hits: np.ndarray, total: int) -> np.ndarray:
        return sum(n * np.log(np.maximum(n, 1) / total) for n in (hits, total - hits))

    hashes = np.concatenate(
        [
            extract_text_features(chunk)
            for chunk in arrays.iter_chunks(texts.filter(is_toxic))
        ]
    )
    features, toxic_counts = np.unique(hashes, return_counts=True)
    features, toxic_counts = features[toxic_counts > 1], toxic_counts[toxic_counts > 1]
    clean_counts = sum(
        np.bincount(
            _lookup_feature_indices(extract_text_features(chunk), features),
            minlength=len(features) + 1,
        )[:-1]
        for chunk in arrays.iter_chunks(texts.filter(~is_toxic))
    )
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    alt_log_likelihood = log_likelihood(toxic_counts, n_toxic) + log_likelihood(
        clean_counts, n_clean
    )
    statistic = 2 * (
        alt_log_likelihood - log_likelihood(toxic_counts + clean_counts, len(is_toxic))
    )
    statistic[toxic_counts * n_clean < 2 * clean_counts * n_toxic] = 0
    top_indices = np.argsort(-statistic, kind="stable")[:_MAX_FEATURES]
    return features[top_indices[statistic[top_indices] >= _MIN_TEST_STATISTIC]]


def _find_occurrences(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each occurrence's feature and sentence index, and each such sentence's text index."""
    parts, text_offset, sentence_offset = [], 0, 0
    for chunk in arrays.iter_chunks(texts):
        sentences = _split_sentences(chunk)
        feature_ids = _lookup_feature_indices(sentences.features, features)[
            sentences.words.ids
        ]
        word, form = np.nonzero(feature_ids < len(features))
        matched, sentence_ids = np.unique(
            arrays.parent_indices(sentences.word_offsets)[word], return_inverse=True
        )
        text_ids = text_offset + sentences.owner[matched]
        parts.append(
            (feature_ids[word, form], sentence_offset + sentence_ids, text_ids)
        )
        text_offset = text_offset + len(chunk)
        sentence_offset = sentence_offset + len(matched)
    return tuple(map(np.concatenate, zip(*parts)))


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> ToxicityModel:
    """Maximize the L1-regularized noisy-OR likelihood using projected RMSprop."""
    features = _select_features(texts, is_toxic)
    feature_ids, sentence_ids, text_ids = _find_occurrences(texts, features)
    weights = np.zeros(len(features))
    log_leak = -3.0
    mean_square = 0.0
    for learning_rate in np.linspace(0.3, 0.01, _TRAINING_STEPS):
        evidence = np.bincount(sentence_ids, weights[feature_ids], len(text_ids))
        hazards = np.exp(log_leak) + np.bincount(
            text_ids, _hazards(evidence), len(texts)
        )
        text_grads = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
        )
        sentence_grads = text_grads[text_ids] / (
            1 + np.exp(-_BASELINE_LOGIT - evidence)
        )
        grads = (
            np.bincount(feature_ids, sentence_grads[sentence_ids], len(features))
            + penalty
        )
        grads = np.append(grads, text_grads.sum() * np.exp(log_leak) - 0.5)
        mean_square = 0.8 * mean_square + 0.2 * grads**2
        steps = learning_rate * grads / np.sqrt(mean_square + 1e-12)
        weights = np.maximum(weights - steps[:-1], 0)
        log_leak = min(log_leak - steps[-1], -1.0)
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], float(np.exp(log_leak))
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3_000,
    bytes_per_label: int = 32 << 20,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the driver from a bounded sample of the texts with a ``toxic`` label.

    Each text is weighted by the inverse of its sampling rate. If the sample does not contain both
    classes, the returned model scores everything zero.
    """
    with scratch_tables(docs.sparkSession) as store:
        resolved = resolve_labels(labels, flag("toxic"))
        sample = sample_per_label(
            docs, resolved, rows_per_label, bytes_per_label, store
        ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("rank", "ascending")])
    is_toxic = sample["label"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
    weights = sample["population"].to_numpy() / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    return _fit(
        sample["text"].combine_chunks(), is_toxic, weights / weights.min(), penalty
    )


def _score_column(model: ToxicityModel, threshold: float) -> Column:
    return arrays.map_text_chunks(
        F.make_valid_utf8(text_or_empty()),
        lambda texts: model.score(texts, threshold),
        "score double, sentences array<struct<start: long, end: long, score: double>>",
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 at or above the threshold) and ``toxic_sentences``.

    ``toxic_sentences`` lists ``(start, end, score)``, with code point offsets, for sentences that
    meet the threshold, or for the highest-scoring ones if only the combined score meets it. A text
    without words gets the model's baseline score, which is below 1/3.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        return {
            "score": result["score"],
            "predicted": (result["score"] >= threshold).cast("int"),
            "toxic_sentences": result["sentences"],
        }

    return extend(docs, _score_column(model, threshold), build_columns)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold."""
    return docs.filter(_score_column(model, threshold)["score"] < threshold)
