import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_docs_df,
    random_words,
    stored,
)
from tests.support import collect_sorted_rows
from tillworks.llm import toxicity
from tillworks.llm.ordinal import fit_ordinal
from tillworks.llm.tables import read_table

# Synthetic placeholders for insults, in order of increasing severity.
INSULTS = ["", "grumb", "snarlo", "vexxor"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def graded_model(spark):
    rng = random.Random(1)
    grades = [rng.choice([0, 0, 1, 2, 3]) for _ in range(400)]
    texts = [
        " ".join([*random_words(seed, 30), INSULTS[grade] + rng.choice("aeiou")])
        for seed, grade in enumerate(grades)
    ]
    edge_case_labels = [(None, 3), (0, None), (1, 0), (9999, 7)]
    return toxicity.fit_severity_model(
        create_docs_df(spark, texts),
        labels(spark, [*enumerate(grades), *edge_case_labels]),
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0, 0.8, 2, 3])
    thresholds = np.array([0.5, 2, 4])
    features = rng.random((6000, 4)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(*np.nonzero(features), 4, grades, np.ones(len(features)), 0.5)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.2)


def test_classifies_held_out_documents(spark, medium_shop):
    docs_df = read_table(spark, medium_shop, "documents")
    labels_df = read_table(spark, medium_shop, "labels")
    predictions = collect_by_id(
        toxicity.grade_severity(
            docs_df,
            toxicity.fit_severity_model(docs_df, labels_df.filter("doc_id % 4 != 0")),
        )
    )
    ground_truth = stored(medium_shop, "labels", "doc_id", "toxic")
    held_out = [
        (toxic, predictions[doc_id].toxic)
        for doc_id, toxic in ground_truth
        if doc_id % 4 == 0
    ]
    assert held_out.count((0, True)) <= 1 and held_out.count(
        (1, True)
    ) > held_out.count((1, False))


def test_expected_severity_matches_grade_for_unseen_suffixes(spark, graded_model):
    predictions = collect_by_id(
        toxicity.grade_severity(
            create_docs_df(spark, [f"w1 {word.upper()}ish!" for word in INSULTS]),
            graded_model,
        )
    )
    assert np.all(np.diff(graded_model.thresholds) > 0)
    assert [
        (predictions[grade].grade, predictions[grade].toxic) for grade in range(4)
    ] == [(g, g > 0) for g in range(4)]
    assert [
        predictions[grade].expected_severity for grade in range(4)
    ] == pytest.approx(range(4), abs=0.3)


def test_drop_toxic_keeps_edge_case_rows_and_scores_long_text_in_full(
    spark, graded_model
):
    long_text = " ".join(random_words(1, 200_000))
    docs_df = create_docs_df(
        spark,
        [
            *enumerate([*EDGE_CASE_TEXTS, long_text]),
            (0, None),
            (None, "w1"),
            (-1, f"{long_text} vexxora"),
        ],
    )
    filtered_df = toxicity.drop_toxic(docs_df, graded_model)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(docs_df.filter("NOT doc_id <=> -1"))
    assert (
        toxicity.grade_severity(create_docs_df(spark, []), graded_model).collect() == []
    )


@pytest.mark.parametrize(
    ("grades", "expected"),
    [([], (0, 0, False)), ([2], (2, 2, True)), ([0, 0, 1], (1 / 3, 0, False))],
)
def test_predicts_mean_grade_when_labels_are_uninformative(spark, grades, expected):
    docs_df = create_docs_df(spark, ["same"] * 3)
    model = toxicity.fit_severity_model(docs_df, labels(spark, list(enumerate(grades))))
    assert tuple(toxicity.grade_severity(docs_df, model).first())[1:] == pytest.approx(
        expected, abs=0.01
    )
