"""Two-stage language identification: predict the family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on hashed byte
n-grams. The SVM for two closely related languages is trained on only those two, so its weights
focus on the few features that distinguish them. Each SVM is fitted in its own task.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import arrays
from tallyhouse.llm.documents import extend, text_or_empty
from tallyhouse.llm.labels import resolve_labels, sample_per_label
from tallyhouse.runtime import scratch_tables

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused. Any other language forms its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indic": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_LETTERS = arrays.byte_lookup_table(
    b"abcdefghijklmnopqrstuvwxyz'" + bytes(range(0x80, 0x100))
)
_LETTER_OR_SPACE = np.where(_LETTERS, np.arange(256), ord(" ")).astype(np.uint32)
# Each text's dense feature row also uses memory, which limits a chunk to 128 texts.
_CHUNK_OPTIONS = {"limit": 256 << 10, "row_bytes": 2 << 10}
_TOLERANCE = 0.01


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative n-gram frequencies, plus an intercept term."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "   ", " "
    )
    data, offsets = arrays.flatten_bytes(padded)
    letters = _LETTER_OR_SPACE[data]
    row_offsets = arrays.parent_indices(offsets) << _FEATURE_BITS
    ngrams, counts = np.zeros(len(data), np.uint32), 0
    # Each text ends in spaces, so an n-gram that overlaps the previous text picks up only padding.
    for lag in range(_MAX_NGRAM_LENGTH):
        ngrams |= np.roll(letters, lag) << np.uint32(8 * lag)
        hashed = ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _FEATURE_BITS)
        counts = counts + np.bincount(
            row_offsets | hashed, minlength=len(texts) * _NUM_FEATURES
        )
    counts = counts.reshape(len(texts), _NUM_FEATURES).astype(np.float32)
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    return np.pad(np.sqrt(frequencies), ((0, 0), (0, 1)), constant_values=0.1)


def fit_svm(features: np.ndarray, targets: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss to ``targets`` of 1 and -1 and return its weights.

    Uses dual coordinate descent (Hsieh et al., ICML 2008), which converges linearly.
    """
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(targets))
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    violation = np.inf
    hessian_diag = np.einsum("ij,ij->i", features, features) + ridge
    while violation > _TOLERANCE:
        violation = 0.0
        for row in rng.permutation(len(targets)):
            gradient = targets[row] * (features[row] @ weights) - 1 + ridge * duals[row]
            if delta := max(-duals[row], -gradient / hessian_diag[row]):
                duals[row] += delta
                weights += float(delta * targets[row]) * features[row]
                violation = max(violation, abs(delta) * hessian_diag[row])
    return weights


class OneVsOneClassifier(NamedTuple):
    """A multiclass classifier with one row of weights per pair of classes.

    ``sides`` lists the classes, each a group of one or more languages.
    """

    sides: Sequence[tuple[str, ...]]
    weights: np.ndarray

    def winners(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class index and a confidence based on its minimum margin.

        Ties are broken by the largest minimum margin, then by the lowest index.
        """
        num_classes = len(self.sides)
        margins = np.full((len(features), num_classes, num_classes), np.inf)
        i, j = np.triu_indices(num_classes, 1)
        margins[:, i, j] = features @ self.weights.T
        margins[:, j, i] = -margins[:, i, j]
        confidences = 0.5 + 0.5 * np.tanh(2 * margins.min(axis=2))
        predictions = ((margins > 0).sum(axis=2) + confidences / 2).argmax(axis=1)
        return predictions, confidences[np.arange(len(features)), predictions]


class LanguageModel(NamedTuple):
    """A family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: Sequence[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        features = _extract_features(texts).astype(np.float64)
        family_ids, scores = self.families.winners(features)
        language_codes = np.empty(len(texts), object)
        for family_id in np.unique(family_ids):
            in_family, classifier = family_ids == family_id, self.languages[family_id]
            predictions, confidences = classifier.winners(features[in_family])
            language_codes[in_family] = [
                classifier.sides[class_id][0] for class_id in predictions
            ]
            scores[in_family] *= confidences
        return arrays.to_struct_array(
            lang=pa.array(language_codes, pa.string()), score=scores
        )


def _fit_pairwise_svms(
    sample: DataFrame,
    class_pairs: Sequence[tuple[tuple[str, ...], ...]],
    rows_per_class: int,
    cost: float,
) -> dict[tuple, np.ndarray]:
    """Fit one SVM per class pair, splitting each class's row quota evenly among its languages."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("label", "ascending"), ("rank", "ascending")])
        chunks = arrays.iter_chunks(table["text"].combine_chunks(), **_CHUNK_OPTIONS)
        weights = fit_svm(
            np.vstack([*map(_extract_features, chunks)]), table["side"].to_numpy(), cost
        )
        return pa.table({"duel": table["duel"][:1], "weights": [weights.tobytes()]})

    quotas = [
        (pair_id, language, target, -(-rows_per_class // len(languages)))
        for pair_id, pair in enumerate(class_pairs)
        for target, languages in zip((1, -1), pair)
        for language in languages
    ]
    if not quotas:
        return {}
    quotas = sample.sparkSession.createDataFrame(
        pa.table([*map(pa.array, zip(*quotas))], ["duel", "label", "side", "most"])
    )
    training_rows = sample.join(quotas, "label").filter("rank <= most")
    fitted = training_rows.groupBy("duel").applyInArrow(
        fit, "duel long, weights binary"
    )
    return {
        class_pairs[pair_id]: np.frombuffer(weights, np.float32)
        for pair_id, weights in fitted.collect()
    }


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def train(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    rows_per_language: int = 1_000,
    bytes_per_language: int = 16 << 20,
    cost: float = 4.0,
) -> LanguageModel:
    """Fit a model on a bounded sample of texts with a ``lang`` label and at least one letter."""
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    with scratch_tables(docs.sparkSession) as store:
        labels = resolve_labels(docs, F.col("lang").cast("string"))
        sample = sample_per_label(
            docs, labels, rows_per_language, bytes_per_language, store
        )
        sample = sample.filter(_has_letter())
        family_members: dict[object, tuple[str, ...]] = {}
        for (language,) in sorted(sample.select("label").distinct().collect()):
            family = family_by_language.get(language, (language,))
            family_members[family] = (*family_members.get(family, ()), language)
        class_lists = [
            list(family_members.values()),
            *(list(zip(members)) for members in family_members.values()),
        ]
        class_pairs = [
            pair for classes in class_lists for pair in combinations(classes, 2)
        ]
        weights = _fit_pairwise_svms(sample, class_pairs, rows_per_language, cost)

    def build_classifier(classes: Sequence[tuple[str, ...]]) -> OneVsOneClassifier:
        weight_rows = [weights[pair] for pair in combinations(classes, 2)]
        return OneVsOneClassifier(
            classes, np.array(weight_rows, np.float64).reshape(-1, _NUM_FEATURES + 1)
        )

    family_classifier, *language_classifiers = map(build_classifier, class_lists)
    return LanguageModel(family_classifier, language_classifiers)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1 that increases with the margins of both stages.

    Texts that are null or contain no letters get ``und`` and a score of zero, as do all texts if
    the model was trained on no languages.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def build_columns(prediction: Column) -> dict[str, Column]:
        return {
            "lang_pred": F.when(_has_letter(), prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), prediction["score"]).otherwise(0.0),
        }

    text = F.make_valid_utf8(text_or_empty())
    predictions = arrays.map_text_chunks(
        text, model.predict, "lang string, score double", **_CHUNK_OPTIONS
    )
    return extend(docs, predictions, build_columns)
