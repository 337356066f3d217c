"""Test ordinal quality and toxicity models on held-out data. Texts and insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import get_data_dir, rows
from tests.llm.samples import generate_words
from tillhouse.llm.arrays import sigmoid
from tillhouse.llm.frames import read_table
from tillhouse.llm.ordinal import RatedSample, SparseRows
from tillhouse.llm.quality import (
    fit_quality,
    filter_by_quality,
    quality_features,
    score_quality,
)
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tillhouse.session import create_literal_df

LABELED_SCHEMA = "doc_id long, grade int, text string"
TOXIC_WORDS = ("blorp", "snarf", "grubnik")


def abusive(chance: random.Random, grade: int) -> str:
    insults = (
        [f"{TOXIC_WORDS[grade - 1]}{chance.choice(('', 's', 'ish!'))}"] if grade else []
    )
    return " ".join(generate_words(chance, 20) + insults + generate_words(chance, 20))


def spoiled(chance: random.Random, grade: int) -> str:
    words = generate_words(chance, 80)
    return " ".join(f"{w}###" if i % 4 >= grade else w for i, w in enumerate(words))


def make_labeled_texts(spark, generate_text, grades: int):
    rng = random.Random(0)
    records = [
        (doc_id, doc_id % grades, generate_text(rng, doc_id % grades))
        for doc_id in range(1000)
    ]
    return create_literal_df(spark, records, LABELED_SCHEMA)


@pytest.fixture(scope="module")
def toxicity(spark):
    docs = make_labeled_texts(spark, abusive, grades=4)
    return docs.where("doc_id >= 800"), fit_toxicity(docs, docs.where("doc_id < 800"))


@pytest.fixture(scope="module")
def quality(spark):
    docs = make_labeled_texts(spark, spoiled, grades=5)
    labels_df = docs.where("doc_id < 800")
    return docs.where("doc_id >= 800"), fit_quality(docs, labels_df, rows_per_grade=100)


def test_fit_recovers_known_weights_and_thresholds():
    rng, n_samples = np.random.default_rng(0), 20_000
    values = (rng.random((n_samples, 2)) < 0.3).astype(float)
    exceedance_probs = sigmoid((values @ [2.0, -1.0])[:, None] - [-1.0, 0.5, 2.0])
    grades = (rng.random((n_samples, 1)) < exceedance_probs).sum(axis=1)
    features = SparseRows(
        np.full(n_samples, 2), np.tile([0, 1], n_samples), values.ravel()
    )
    model = RatedSample(
        quality_features, np.arange(2), features, grades, np.ones(n_samples)
    ).fit(0.01)
    assert model.weights == pytest.approx([2, -1], abs=0.1)
    assert model.thresholds == pytest.approx([-1, 0.5, 2], abs=0.1)


def test_predicts_held_out_severity_grades(toxicity):
    held_out_df, model = toxicity
    assert len(model.thresholds) == 3 and all(np.diff(model.thresholds) > 0)
    scored_df = score_toxicity(held_out_df, model)
    for grade, predicted, toxic_prob in rows(
        scored_df, "grade", "expected_severity", "toxic_probability"
    ):
        assert round(predicted) == grade and (toxic_prob > 0.5) == (grade > 0)


def test_predicts_held_out_quality_grades(quality):
    held_out_df, model = quality
    scored_df = score_quality(held_out_df, model, good_from=3)
    for grade, predicted, good_prob in rows(
        scored_df, "grade", "expected_grade", "good_probability"
    ):
        assert round(predicted) == grade and (good_prob > 0.5) == (grade >= 3)


def test_edge_case_rows_are_scored_on_full_text_and_not_modified(
    spark, toxicity, quality
):
    clean_text = " ".join(generate_words(random.Random(1), 200_000))
    low_quality_text = spoiled(random.Random(2), grade=0)
    texts = [
        None,
        "",
        " \n",
        clean_text[:400],
        clean_text[:400],
        clean_text,
        f"{clean_text} grubnik",
        low_quality_text,
    ]
    records = [
        (doc_id or None, text, "own", "own") for doc_id, text in enumerate(texts)
    ]
    schema = "doc_id long, text string, row string, good_probability string"
    docs = create_literal_df(spark, records, schema)
    assert drop_toxic(docs, toxicity[1]).collect() == [*records[:6], records[7]]
    assert filter_by_quality(docs, quality[1]).collect() == records[3:7]
    assert score_quality(docs, quality[1]).first()[1:] == (None, "own", 0.0, 0.0)
    assert score_toxicity(docs.limit(0), toxicity[1]).isEmpty()


@pytest.mark.parametrize(
    "made",
    [[], [(1, 0, "a"), (1, 0, "a"), (2, None, "b"), (None, 1, "c"), (3, 1, None)]],
)
def test_toxicity_is_zero_with_fewer_than_two_valid_grades(spark, made):
    docs = create_literal_df(spark, made, LABELED_SCHEMA)
    scored_df = score_toxicity(
        create_literal_df(spark, [("a",)], "text string"), fit_toxicity(docs, docs)
    )
    assert rows(scored_df) == [("a", 0.0, 0.0)]


@pytest.mark.parametrize(
    ("flag", "fit", "score", "recall"),
    [
        ("quality", fit_quality, score_quality, 0.99),
        ("toxic", fit_toxicity, score_toxicity, 0.85),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, flag, fit, score, recall):
    docs = read_table(spark, get_data_dir("sf0.1"), "documents")
    labels_df = read_table(spark, get_data_dir("sf0.1"), "labels").withColumn(
        "grade", F.col(flag)
    )
    model = fit(docs, labels_df.where("doc_id % 4 != 0"))
    scored_df = score(docs.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), model)
    y_true, y_prob = np.array(rows(scored_df, "grade", scored_df.columns[-1])).T
    assert np.mean((y_prob >= 0.5) == y_true) >= 0.98
    assert np.mean(y_prob[y_true == 1] >= 0.5) >= recall
