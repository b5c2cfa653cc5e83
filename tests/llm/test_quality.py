"""Tests for the quality classifier: held-out accuracy and ordinal regression parameter recovery."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.llm.corpus import read_table
from marketpanel.llm.ordinal import fit_ordinal
from marketpanel.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    fit_quality_model,
    grade_documents,
    ratings_from_flags,
)
from marketpanel.llm.text_features import SparseRows
from tests.llm.support import documents, prose
from tests.support import make_dataframe, sample_data_dir, collect_sorted_rows


def make_ratings(spark, rows):
    return make_dataframe(spark, rows, "doc_id long, grade int")


def test_held_out_predictions_follow_grade_order(spark):
    docs = read_table(spark, sample_data_dir("sf0.1"), "documents")
    ratings = ratings_from_flags(read_table(spark, sample_data_dir("sf0.1"), "labels"))
    is_held_out = F.col("doc_id") % 4 == 0
    graded = grade_documents(docs, fit_quality_model(docs, ratings.where(~is_held_out)))
    by_grade = (
        graded.join(ratings.where(is_held_out), "doc_id")
        .toPandas()
        .groupby("grade")
        .mean()
    )
    assert by_grade.expected_grade.is_monotonic_increasing
    assert by_grade.kept[CLEAN] > 0.99
    assert by_grade.kept[JUNK] < 0.03
    assert by_grade.kept[TOXIC] < 0.06


def test_generalizes_to_unseen_words_with_shared_subwords(spark):
    # The toxic words are synthetic, and each toxic document gets a unique one.
    rows = [
        (i, prose(i, 60) + (f" grumbl{prose(-i, 1)}{i}" * (i % 4 == 1)))
        for i in range(200)
    ]
    ratings = [(i, TOXIC if i % 4 == 1 else CLEAN) for i in range(160)]
    docs = documents(spark, rows)
    graded = grade_documents(
        docs, fit_quality_model(docs, make_ratings(spark, ratings))
    )
    assert collect_sorted_rows(graded, "doc_id", "kept") == [
        (i, i % 4 != 1) for i in range(200)
    ]


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.5, 1.0]
    thresholds = [-1.0, 0.5, 2.0]
    feature_mask = rng.random((20_000, 3)) < 0.4
    grades = 10 * np.searchsorted(
        thresholds, feature_mask @ weights + rng.logistic(size=20_000)
    )
    features = SparseRows(20_000, *feature_mask.nonzero(), np.ones(feature_mask.sum()))
    model = fit_ordinal(features, grades, penalty=1e-4)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert model.weights == pytest.approx(weights, abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)
    assert model.probabilities(features).sum(axis=1) == pytest.approx(1)


def test_handles_edge_case_documents_and_ratings(spark):
    rows = [(i, prose(i, 40) if i % 2 else "BUY!! " * i) for i in range(1, 61)]
    ratings = [(i, CLEAN if i % 2 else JUNK) for i in range(1, 41)]
    ratings += [(2, CLEAN), (41, None), (None, JUNK), (999, JUNK), (70, JUNK)]
    rows += [(70, None), (71, ""), (73, prose(73, 200_000)), (None, "x"), rows[0]]
    docs = documents(spark, rows)
    graded = grade_documents(
        docs, fit_quality_model(docs, make_ratings(spark, ratings))
    )
    expected = sorted((i, i % 2 == 1) for i, _ in rows if i not in (None, 70, 71))
    assert (
        collect_sorted_rows(graded.where("doc_id NOT IN (70, 71)"), "doc_id", "kept")
        == expected
    )
    null_text_grade, empty_text_grade = collect_sorted_rows(
        graded.where("doc_id IN (70, 71)"), "expected_grade"
    )
    assert null_text_grade == empty_text_grade


def test_keeps_all_documents_when_ratings_are_empty(spark):
    docs = documents(spark, [(1, "any text"), (2, None)])
    model = fit_quality_model(documents(spark, []), make_ratings(spark, []))
    assert collect_sorted_rows(grade_documents(docs, model)) == [
        (1, 2.0, 1.0, True),
        (2, 2.0, 1.0, True),
    ]
    assert grade_documents(documents(spark, []), model).count() == 0


def test_maps_flags_to_grades(spark):
    flags = [(0, 0), (0, None), (1, 1), (1, 0), (1, None), (None, 0)]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(flags)]
    ratings = collect_sorted_rows(
        ratings_from_flags(
            make_dataframe(spark, rows, "doc_id long, quality int, toxic int")
        )
    )
    assert [grade for _, grade in ratings] == [JUNK, JUNK, TOXIC, CLEAN, None, None]
