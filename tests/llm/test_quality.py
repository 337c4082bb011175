import random

import numpy as np
import pytest

from lotwatch.llm import queries
from lotwatch.llm.quality import QualityClassifier, document_statistics
from lotwatch.llm.texts import TextBatch
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    make_edge_case_documents,
    words,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    prose = [
        " ".join(words(rng, rng.randint(20, 200))).capitalize() + "." for _ in range(40)
    ]
    return prose[:25] + [text.upper().replace(" ", "!! ") for text in prose[25:]]


@pytest.fixture(scope="module")
def classifier(spark, texts):
    label_rows = [(i, int(i < 25)) for i in range(40)] + [
        (None, 1),
        (3, None),
        (4, 7),
        (99, 0),
    ]
    return QualityClassifier.fit(
        documents(spark, texts), labels(spark, label_rows), 0.2, 0.9
    )


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(classifier, texts):
    features = document_statistics(TextBatch.of(texts))
    mixed_batch = TextBatch.of(
        [texts[0] + texts[30][:length] for length in range(0, 900, 30)]
    )
    class_features = [features[25:], features[:25]]
    pooled_cov = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in class_features
    ) / len(features)
    densities = []
    for samples in class_features:
        covariance = 0.1 * (0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_cov)
        covariance += 0.9 * np.diag(np.maximum(features.var(axis=0), 0.01))
        centered = document_statistics(mixed_batch) - samples.mean(axis=0)
        distance = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-distance / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    assert classifier.probabilities(mixed_batch) == pytest.approx(
        densities[1] / sum(densities)
    )


def test_predicts_held_out_labels(spark, sample):
    scored_df = queries.quality_scores(spark, sample).filter("held_out")
    rows = scored_df.join(queries.read(spark, sample, "labels"), "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_scores_edge_case_rows(spark, classifier):
    scored_df = classifier.score(make_edge_case_documents(spark, "score", "point"))
    rows = scored_df.collect()
    assert len(rows) == 12 and {row.point for row in rows} == {"kept"}
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert index_by_doc_id(scored_df)[0].score == index_by_doc_id(scored_df)[1].score
    assert classifier.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, texts, known, score):
    model = QualityClassifier.fit(documents(spark, texts), labels(spark, known))
    assert model.probabilities(TextBatch.of([None, *texts])) == pytest.approx(score)
