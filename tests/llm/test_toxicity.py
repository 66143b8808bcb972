"""The insults in this file are nonsense words, made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from moodline.llm import toxicity
from moodline.llm.text_cnn import CnnSettings, TextCnn
from moodline.llm.toxicity import calibrate_thresholds, flag_by_language, rate_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import create_df

FAST_CNN_SETTINGS = CnnSettings(steps=250)
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with_phrase(seed, phrase):
    words = generate_text(seed, 30).split()
    words.insert(random.Random(seed).randint(0, 30), phrase)
    return " ".join(words)


def example(n):
    return generate_text_with_phrase(
        n, ["Snarfle!", "grobnik", "«zwork»"][n % 3] if n % 4 == 0 else ""
    )


@pytest.fixture(scope="module")
def model():
    labels = (np.arange(200) % 4 == 0).astype(int)
    return TextCnn.fit(pa.array(map(example, range(200))), labels, FAST_CNN_SETTINGS)


def test_model_classifies_unseen_texts(model):
    scores = model.score(pa.array(map(example, range(200, 400))))
    assert np.mean((scores >= 0.7) == (np.arange(200, 400) % 4 == 0)) >= 0.98


def test_score_uses_full_text_and_is_independent_of_batch(model):
    texts = ["ok " * 30_000 + "grobnik", "", "ok " * 30_000, "grobniks", example(1)]
    batch_scores = model.score(pa.array(texts))
    assert (batch_scores >= 0.7).tolist() == [True, False, False, True, False]
    assert batch_scores == pytest.approx(
        [model.score(pa.array([t]))[0] for t in texts], rel=1e-4
    )


def test_wider_filters_learn_word_order():
    texts = pa.array(
        generate_text_with_phrase(n, "you blort" if n % 2 else "blort you")
        for n in range(800)
    )
    labels = np.arange(800) % 2

    def evaluate_accuracy(widths):
        classifier = TextCnn.fit(texts[:600], labels[:600], CnnSettings(widths=widths))
        return np.mean((classifier.score(texts[600:]) > 0.5) == labels[600:])

    assert evaluate_accuracy((1,)) < 0.65 and evaluate_accuracy((1, 2, 3)) > 0.9


def test_handles_edge_case_documents_and_labels(spark):
    rows = [(100 + n, example(n), "en") for n in range(160)]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(120)]
    labels += [(100, 0), (100, 1), (None, 1), (1, 0), (2, None), (999, 1)]
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + rows))

    scored_df = rate_toxicity(
        docs_df, create_df(spark, LABEL_SCHEMA, labels), FAST_CNN_SETTINGS
    )

    assert_same_rows(
        scored_df.filter("score BETWEEN 0 AND 1").select("doc_id"),
        docs_df.select("doc_id"),
    )
    assert (
        scored_df.filter("doc_id IN (1, 2, 3)").select("score").distinct().count() == 1
    )
    flagged_df = scored_df.filter("flagged AND doc_id >= 100").select("doc_id")
    assert_same_rows(flagged_df, [(100 + n,) for n in range(0, 160, 4)])


@pytest.mark.parametrize("bound", [{"max_texts": 10}, {"max_bytes": 1_000}])
def test_training_sample_is_bounded_and_balanced(spark, monkeypatch, bound):
    monkeypatch.setattr(
        toxicity.TextCnn, "fit", lambda texts, labels, _: sorted(labels)
    )
    docs_df = documents(spark, [(n, f"{n:100}") for n in range(200)])
    labels_df = create_df(spark, LABEL_SCHEMA, [(n, int(n < 20)) for n in range(200)])
    assert toxicity.train_classifier(docs_df, labels_df, **bound) == [0] * 5 + [1] * 5


def test_calibrates_thresholds_per_language(spark):
    class_scores = {
        "low": (0.125, 0.25),
        "wide": (0.125, 0.875),
        None: (0.75, 0.875),
        "rare": (0, 0.25),
    }
    rows = [
        (lang, score, label)
        for lang, pair in class_scores.items()
        for label, score in enumerate(pair)
    ]
    rows = [(n, *row) for n, row in enumerate(rows + rows[:6] * 9)]
    scored_df = create_df(
        spark, "doc_id bigint, lang string, score double, toxic int", rows
    )

    thresholds_df = calibrate_thresholds(scored_df, scored_df)

    assert_same_rows(thresholds_df, [("low", 0.25), ("wide", 0.7), ("", 0.751)])
    misclassified_df = flag_by_language(scored_df, thresholds_df).filter(
        "flagged != (toxic = 1)"
    )
    assert_same_rows(misclassified_df.select("lang", "threshold"), [("rare", 0.7)])


def test_calibrates_thresholds_on_held_out_scores(spark, monkeypatch):
    class OverfitModel:
        """Stub that returns exact labels for training texts and weakly separated scores otherwise."""

        def __init__(self, texts, labels, settings):
            self.known = dict(zip(texts.to_pylist(), map(float, labels)))

        def score(self, texts):
            fallback_scores = (
                (t, 0.25 if "grobnik" in t else 0.125) for t in texts.to_pylist()
            )
            return np.array(
                [self.known.get(text, fallback) for text, fallback in fallback_scores]
            )

    monkeypatch.setattr(toxicity.TextCnn, "fit", OverfitModel)
    docs_df = documents(
        spark, [(n, f"{n} {'grobnik' * (n % 2)}", "en") for n in range(60)]
    )

    scored_df = rate_toxicity(
        docs_df, create_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(40)])
    )

    assert_same_rows(scored_df.select("threshold").distinct(), [(0.25,)])
    assert_same_rows(
        scored_df.select("doc_id", "flagged"), [(n, n % 2 == 1) for n in range(60)]
    )


def test_scores_documents_with_single_training_label(spark):
    scored_df = rate_toxicity(
        documents(spark, [(1, "a a"), (2, "b")]),
        create_df(spark, LABEL_SCHEMA, [(1, 1)]),
    )
    assert scored_df.filter("score BETWEEN 0 AND 1 AND threshold = 0.7").count() == 2


def test_handles_empty_labels_and_documents(spark):
    empty_labels_df = create_df(spark, LABEL_SCHEMA, [])
    assert rate_toxicity(documents(spark, []), empty_labels_df).collect() == []
    scored_df = rate_toxicity(documents(spark, [(1, "a")]), empty_labels_df)
    assert_same_rows(scored_df, [(1, None, 0.5, 0.7, False)])
