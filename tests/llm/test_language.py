"""Tests for language identification on held-out texts."""

import random

import numpy as np
import pytest

from tallyhouse.llm import language, reports
from tests.llm.corpus import collect_sorted_by_id, documents, words
from tests.support import make_df

LABELLED_SCHEMA = "doc_id long, lang string, text string"
# Synthetic languages. Alphabets within a family differ by a single letter.
ALPHABETS = {
    "da": "abcdefgæ",
    "no": "abcdefgø",
    "sv": "abcdefgä",
    "es": "mnopqrsñ",
    "pt": "mnopqrsã",
    "zz": "абвгдежз",
}


def generate_samples(seed: int, samples_per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    samples = [
        (lang, " ".join(words(rng, 40, alphabet)))
        for lang, alphabet in ALPHABETS.items()
        for _ in range(samples_per_language)
    ]
    return [(doc_id, *sample) for doc_id, sample in enumerate(samples)]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    invalid_rows = [
        (900, None, "abc"),
        (901, "xx", None),
        (902, "yy", "123"),
        (None, "ww", "abc"),
    ]
    docs = make_df(spark, LABELLED_SCHEMA, generate_samples(1, 60) * 2 + invalid_rows)
    return language.train(docs, rows_per_language=40)


def test_distinguishes_similar_languages_within_family(spark, model):
    assert model.families.sides == [("da", "no", "sv"), ("es", "pt"), ("zz",)]
    assert [
        len(classifier.weights) for classifier in (model.families, *model.languages)
    ] == [3, 3, 1, 0]
    predictions = language.identify_language(
        make_df(spark, LABELLED_SCHEMA, generate_samples(2, 30)), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, model):
    rng = random.Random(3)
    mixed_text = " ".join(
        words(rng, 2_000, ALPHABETS["es"]) + words(rng, 200_000, ALPHABETS["sv"])
    )
    texts = [None, "", "12 + 3 🔇", mixed_text, "abæ", "мир", "abæ"]
    predictions = collect_sorted_by_id(
        language.identify_language(documents(spark, texts), model), "lang_pred", "score"
    )
    assert predictions[:3] == [("und", 0.0)] * 3 and predictions[3][0] == "sv"
    assert predictions[4] == pytest.approx(predictions[6])


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "en", "hello")], "en")]
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    model = language.train(make_df(spark, LABELLED_SCHEMA, rows))
    assert (
        language.identify_language(documents(spark, ["hi"]), model).first().lang_pred
        == expected
    )


def test_svm_minimises_objective():
    rng = np.random.default_rng(4)
    features = rng.normal(size=(200, 5)) / 3
    labels = np.sign(features[:, 0] + rng.normal(size=200) / 5)
    weights = language.fit_svm(features, labels, cost=1.0)
    slack = np.maximum(1 - labels * (features @ weights), 0)
    assert weights == pytest.approx(2 * (slack * labels) @ features, abs=0.05)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    ground_truth = reports.read_table(spark, sample_dir).select("doc_id", "lang")
    held_out = reports.predicted_languages(spark, sample_dir).filter("held_out")
    accuracy = held_out.join(ground_truth, "doc_id").selectExpr(
        "avg(int(lang = lang_pred))"
    )
    assert accuracy.first()[0] >= 0.98
