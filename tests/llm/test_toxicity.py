"""Test held-out accuracy and sentence spans of a toxicity model trained on document labels."""

import random

import pytest

from tallyhouse.llm import reports, toxicity
from tallyhouse.llm.labels import sample_per_label
from tallyhouse.runtime import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, words
from tests.support import make_df, collect_tuples

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms, two of which share a stem.
INSULTS = ["zurglot", "zurglim", "wyx"]
VOCABULARY = words(random.Random(0), 300)


def sentences(rng: random.Random, count: int) -> list[str]:
    return [" ".join(rng.choices(VOCABULARY, k=8)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(600):
        doc_sentences = sentences(rng, rng.randint(2, 12))
        if doc_id % 4 == 0:
            doc_sentences[
                rng.randrange(len(doc_sentences))
            ] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(doc_sentences))
        labels.append((doc_id, int((doc_id % 4 == 0) != (rng.random() < 0.03))))
    labels += [(600, 1), (601, 0), (None, 1), (5, None), (9_999, 1)]
    return toxicity.train(
        documents(spark, texts + EDGE_CASE_TEXTS), make_df(spark, LABEL_SCHEMA, labels)
    )


def test_toxic_sentence_spans_use_code_point_offsets(spark, model):
    clean_text = ". ".join(sentences(random.Random(2), 5))
    texts = [
        f"Été 🔇 İ. {clean_text}! You «WYX», you. {clean_text}",
        "an unseen form: zurglax",
        clean_text,
    ]
    scored_df = toxicity.score_toxicity(documents(spark, texts), model)
    actual = collect_sorted_by_id(scored_df, "predicted", "toxic_sentences")
    assert [predicted for predicted, _ in actual] == [1, 1, 0]
    assert [
        [text[s.start : s.end] for s in spans]
        for text, (_, spans) in zip(texts, actual)
    ] == [
        ["You «WYX», you"],
        [texts[1]],
        [],
    ]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    scored_df = toxicity.score_toxicity(documents(spark, ["", "wyx. zurglot"]), model)
    (base_score, _), (combined_score, spans) = collect_sorted_by_id(
        scored_df, "score", "toxic_sentences"
    )
    assert 1 - combined_score == pytest.approx(
        (1 - base_score) * (1 - spans[0].score) * (1 - spans[1].score)
    )


def test_long_texts_are_scored_without_truncation_or_false_positives(spark, model):
    long_text = ". ".join(sentences(random.Random(3), 30_000))
    texts = [f"{long_text}. wyx", long_text, *EDGE_CASE_TEXTS]
    filtered_df = toxicity.drop_toxic(documents(spark, texts), model)
    assert collect_sorted_by_id(filtered_df, "text") == list(zip(texts[1:]))


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(0, 1), (1, 0)]], ids=["none", "one", "two"]
)
def test_no_documents_are_dropped_with_insufficient_labels(spark, labels):
    docs = documents(spark, ["wyx", "..."])
    model = toxicity.train(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert toxicity.drop_toxic(docs, model).count() == 2


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    text_expr = "repeat(id + 1000, 1 + id % 2 * 24) AS text"
    docs = spark.range(5_000).selectExpr("id AS doc_id", text_expr)
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    sample, repartitioned_sample = (
        sorted(
            collect_tuples(
                sample_per_label(df, labels_df, 50, 1_000, materialize), "label", "text"
            )
        )
        for df in (docs, docs.repartition(5))
    )
    assert (
        sample == repartitioned_sample
        and [label for label, _ in sample] == [0] * 50 + [1] * 10
    )


def test_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = reports.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(
        reports.read_table(spark, data_dir, "labels"), "doc_id"
    )
    outcomes = collect_tuples(labelled_df, "toxic", "predicted")
    # About 7% of the sample's toxic documents contain no toxic terms, which limits recall.
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.9
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.95
