"""Classify text quality with regularised quadratic discriminant analysis on document statistics.

Each class is modelled as a Gaussian with its own covariance, because high-quality text clusters
tightly while low-quality text varies in many directions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import ColumnOrName, to_column
from lotwatch.llm.arrays import RaggedArray, sigmoid
from lotwatch.llm.frames import select_texts_with_id, make_text_udf
from lotwatch.llm.texts import ALPHANUMERIC, TextBatch, byte_class, shingle_hashes
from lotwatch.skew import broadcast_if_small, narrowed

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "symbols",
    "stops",
    "short_words",
    "words_ending_in_a_mark",
    "repeated_words",
    "repeated_phrases",
)

_CAPITALS = byte_class(string.ascii_uppercase)
_DIGITS = byte_class(string.digits)
_STOPS = byte_class(".,;:")
_SYMBOLS = byte_class(set(string.punctuation) - set(".,;:'\"()-"))
_LINE_ENDS = byte_class("\n")
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3
#: Variance floor for each feature, including those that are constant in the labelled rows.
_MIN_VARIANCE = 0.01


def document_statistics(texts: TextBatch) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, transformed to be approximately normal.

    Sizes are log-transformed and proportions use the arcsine square root transform.
    """
    words = texts.words()
    hashes = texts.hashes(words)
    phrases = shingle_hashes(hashes, _PHRASE_WORDS)
    lengths = words.ends - words.starts
    word_count = hashes.sizes
    word_bytes = hashes.sums(lengths)

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    features = {
        "words": np.log1p(word_count),
        "word_length": np.log1p(word_bytes / np.maximum(word_count, 1)),
        "words_per_line": np.log1p(word_count / (texts.count(_LINE_ENDS) + 1)),
        "capitals": arcsine_ratio(texts.count(_CAPITALS), word_bytes),
        "digits": arcsine_ratio(texts.count(_DIGITS), word_bytes),
        "symbols": arcsine_ratio(texts.count(_SYMBOLS), word_bytes),
        "stops": arcsine_ratio(texts.count(_STOPS), word_bytes),
        "short_words": arcsine_ratio(
            hashes.sums(lengths <= _SHORT_WORD_BYTES), word_count
        ),
        "words_ending_in_a_mark": arcsine_ratio(
            hashes.sums(~texts.flags(ALPHANUMERIC)[words.ends - 1]), word_count
        ),
        "repeated_words": arcsine_ratio(
            word_count - hashes.distinct().sizes, word_count
        ),
        "repeated_phrases": arcsine_ratio(
            phrases.sizes - phrases.distinct().sizes, phrases.sizes
        ),
    }
    return np.column_stack([features[name] for name in STATISTICS])


@dataclass(frozen=True)
class Gaussian:
    """A class distribution. ``whitener`` is the covariance's precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Create a Gaussian from a mean and a positive definite covariance matrix."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density at each point, omitting the constant shared by all Gaussians."""
        squared_mahalanobis = np.square((points - self.mean) @ self.whitener.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitener)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality from 0 to 1, using only the text."""

    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        pooling: float = 0.3,
        shrinkage: float = 0.3,
    ) -> QualityClassifier:
        """Fit the classifier on documents with a ``quality`` of 0 or 1 in ``labels``.

        Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk
        towards the diagonal of overall variances by ``shrinkage``. Only per-class sums are collected
        to the driver. Rows with a null id or any other label are ignored, and rows are not
        deduplicated. If either class is empty, every text gets the same score: the smoothed
        proportion of good rows, which is 0.5 when there are no labels.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
        counts, sums, products = _compute_class_sums(documents, labels)
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            standard_normal = Gaussian.of(
                np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
            )
            return cls(standard_normal, standard_normal, prior_log_odds)

        total = counts.sum()
        means = sums / counts[:, None]
        scatters = products - sums[:, :, None] * means[:, None, :]
        pooled = scatters.sum(axis=0) / total
        variances = np.diag(products.sum(axis=0)) / total - np.square(
            sums.sum(axis=0) / total
        )
        diagonal = np.diag(np.maximum(variances, _MIN_VARIANCE))
        blended = (1 - pooling) * scatters / counts[:, None, None] + pooling * pooled
        bad, good = map(
            Gaussian.of, means, (1 - shrinkage) * blended + shrinkage * diagonal
        )
        return cls(bad, good, prior_log_odds)

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the probability that each text is high quality."""
        features = document_statistics(texts)
        log_likelihood_ratio = self.good.log_density(features) - self.bad.log_density(
            features
        )
        return sigmoid(log_likelihood_ratio + self.prior_log_odds)

    def chance_of_good(self, text: ColumnOrName) -> Column:
        """Return the score as a column. Null is scored as empty text, whose features are all 0."""
        return make_text_udf(self.probabilities, "double")(
            to_column(text).cast("string")
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if ``score >= 0.5``, else 0). Requires no shuffle."""
        scored = documents.withColumn("score", self.chance_of_good("text"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _compute_class_sums(
    documents: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, ...]:
    """Return the row count, feature sums and sums of pairwise feature products for each class."""
    num_features = len(STATISTICS)

    def extract_features(texts: TextBatch) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * num_features
        return RaggedArray(document_statistics(texts).ravel(), offsets).to_lists()

    labels = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    labels = labels.filter(F.col("quality").isin(0, 1))
    features = narrowed(select_texts_with_id(documents), "doc_id", labels).select(
        "doc_id",
        make_text_udf(extract_features, "array<double>")("text").alias("point"),
    )
    row_idx, col_idx = np.triu_indices(num_features)
    totals = (
        features.join(broadcast_if_small(labels), "doc_id")
        .groupBy("quality")
        .agg(
            F.count("*"),
            F.array(*(F.expr(f"sum(point[{i}])") for i in range(num_features))),
            F.array(
                *(
                    F.expr(f"sum(point[{i}] * point[{j}])")
                    for i, j in zip(row_idx, col_idx)
                )
            ),
        )
    )
    counts = np.zeros(2)
    sums = np.zeros((2, num_features))
    products = np.zeros((2, num_features, num_features))
    for label, count, class_sums, class_products in totals.collect():
        counts[label], sums[label] = count, class_sums
        products[label, row_idx, col_idx] = products[label, col_idx, row_idx] = (
            class_products
        )
    return counts, sums, products
