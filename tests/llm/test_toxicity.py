import random

import numpy as np
import pytest

from lotwatch.llm import queries
from lotwatch.llm.linear import SparseRows
from lotwatch.llm.toxicity import SeverityModel, fit_cumulative_link
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    make_edge_case_documents,
    words,
)

# Synthetic insults in order of increasing severity.
INSULTS = [[], ["zwonk"], ["kvetzy"], ["xyxzor"]]


def make_grades_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(7)
    texts = [
        " ".join(words(rng, rng.randint(5, 60)) + INSULTS[i % 4]) for i in range(400)
    ]
    df = documents(spark, texts)
    grade_rows = [(i, i % 4) for i in range(300)] + [(None, 1), (301, None), (302, -1)]
    return df, SeverityModel.fit(df, make_grades_df(spark, grade_rows))


def test_fit_recovers_weights_and_thresholds_from_simulated_data():
    rng = np.random.default_rng(0)
    samples = rng.normal(size=(20_000, 2))
    weights = [1.5, -0.7]
    thresholds = [-1.0, 0.5, 2.0]
    grades = np.searchsorted(
        thresholds, samples @ weights + rng.logistic(size=len(samples))
    )
    features = SparseRows(len(samples), *np.nonzero(samples), samples.ravel())
    fitted = fit_cumulative_link(features, grades, width=2, penalty=0.1)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.07)


def test_expected_severity_matches_held_out_grades(graded):
    df, model = graded
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    for row in model.score(df.filter("doc_id >= 300")).collect():
        assert row.severity == pytest.approx(row.doc_id % 4, abs=0.25)
        assert (row.toxicity >= 0.5) == (row.doc_id % 4 > 0)


def test_predicts_held_out_toxicity_labels_on_sample(spark, sample):
    labels = index_by_doc_id(
        queries.read(spark, sample, "labels").filter(queries.is_held_out())
    )
    predictions = index_by_doc_id(queries.toxicity_severity(spark, sample))
    assert (
        np.mean(
            [predictions[doc_id].toxic for doc_id, row in labels.items() if row.toxic]
        )
        >= 0.7
    )
    assert (
        np.mean(
            [
                predictions[doc_id].toxic
                for doc_id, row in labels.items()
                if not row.toxic
            ]
        )
        <= 0.02
    )


def test_edge_case_rows_are_scored_non_toxic(spark, graded):
    rows = (
        graded[1].score(make_edge_case_documents(spark, "severity", "grade")).collect()
    )
    assert len(rows) == 12 and all(
        0 <= row.toxicity < 0.5 and row.grade == "kept" for row in rows
    )
    assert graded[1].score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("known", [[], [(3, 0), (0, 0)]])
def test_severity_is_zero_without_toxic_examples(spark, known):
    df = make_edge_case_documents(spark)
    model = SeverityModel.fit(df, make_grades_df(spark, known), top_grades=3)
    assert {row.severity for row in model.score(df).collect()} == {0}


def test_fit_handles_grades_missing_from_training_data(spark):
    df = make_edge_case_documents(spark)
    model = SeverityModel.fit(df, make_grades_df(spark, [(3, 2), (4, 2)]))
    assert all(
        row.severity == pytest.approx(2, abs=0.01) for row in model.score(df).collect()
    )
