"""Grade toxicity by cumulative-link ordinal regression on sparse word and word-stem features.

One weight vector maps a text to a latent score, and ordered thresholds define the grades:
``P(grade > k) = sigmoid(weights . features - thresholds[k])``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.arrays import RaggedArray, mix64, sizes_to_offsets, sigmoid
from lotwatch.llm.frames import select_texts_with_id, map_texts, stage, make_text_udf
from lotwatch.llm.linear import SparseRows, minimize
from lotwatch.llm.texts import ALPHANUMERIC, TextBatch
from lotwatch.skew import broadcast_if_small, narrowed

#: Prefix length used to approximate a word's stem, so that inflected forms share a feature.
_STEM_BYTES = 5
#: Minimum log-likelihood ratio in favor of toxic texts for a term to be selected as a feature.
_MIN_TERM_SCORE = 5.0
_COUNT_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model of toxicity severity.

    ``weights`` has one entry for each of the sorted ``terms``, plus a final one for text length.
    """

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        top_grades: int = 1,
        max_terms: int = 2048,
        max_examples: int = 100_000,
        penalty: float = 0.1,
    ) -> SeverityModel:
        """Fit on the documents that have a ``grade`` in ``labels``: 0 for non-toxic, then 1, 2...

        Terms are selected from counts over all labelled documents. The regression is then fitted on
        at most ``max_examples`` of them, sampled by text hash. For binary labels, ``top_grades``
        splits the highest grade into that many grades by how often a text uses the selected terms.
        Null ids and null or negative grades are ignored, and examples are deduplicated by text and
        grade. If there are no toxic examples, every text has severity 0.
        """
        labels = labels.select(
            F.col("doc_id").cast("long"), F.col("grade").cast("long")
        )
        labels = labels.filter(F.col("grade") >= 0)
        texts = narrowed(select_texts_with_id(documents), "doc_id", labels)
        examples = texts.join(broadcast_if_small(labels), "doc_id").select(
            "text", "grade"
        )
        examples = stage(examples.distinct(), "graded-texts")
        terms = _select_toxic_terms(examples, max_terms)

        def vectorize(batch: TextBatch, rows: pa.RecordBatch) -> dict:
            columns, counts = _count_terms(batch, terms)
            arrays = {"columns": columns, "counts": replace(columns, values=counts)}
            list_columns = {name: values.to_lists() for name, values in arrays.items()}
            return {"draw": rows["draw"], "grade": rows["grade"], **list_columns}

        schema = "draw long, grade long, columns array<long>, counts array<long>"
        vectorized = map_texts(
            examples.withColumn("draw", F.xxhash64("text")), vectorize, schema
        )
        sample = vectorized.orderBy("draw", "grade").limit(max_examples).toArrow()
        columns, counts = (
            RaggedArray.from_lists(sample[name]) for name in ("columns", "counts")
        )
        grades = _split_top_grade(sample["grade"].to_numpy(), counts, top_grades)
        features = _features(columns, counts.values)
        return cls(
            terms, *fit_cumulative_link(features, grades, len(terms) + 1, penalty)
        )

    def exceedance(self, texts: TextBatch) -> np.ndarray:
        """Return ``P(grade > k)`` with one row per text and one column per threshold ``k``."""
        scores = _features(*_count_terms(texts, self.terms)).times(self.weights)
        return sigmoid(scores[:, None] - self.thresholds)

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``severity`` (the expected grade) and ``toxicity`` (``P(grade > 0)``) columns.

        Each text is scored in full and independently, without a shuffle. Nulls are scored as
        empty strings.
        """

        def score_batch(texts: TextBatch) -> list[list[float]]:
            probs = self.exceedance(texts)
            return np.column_stack([probs.sum(axis=1), probs[:, 0]]).tolist()

        scores = make_text_udf(score_batch, "array<double>")(
            F.col("text").cast("string")
        )
        return documents.withColumns({"severity": scores[0], "toxicity": scores[1]})


def fit_cumulative_link(
    features: SparseRows, grades: np.ndarray, width: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ordered thresholds by maximum likelihood, with an L2 penalty on weights."""
    num_thresholds = int(grades.max(initial=0))
    if not num_thresholds:
        return np.zeros(width), np.array([np.inf])

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return weights and thresholds. Softplus increments keep the thresholds ordered."""
        return params[:width], np.cumsum(
            [params[width], *np.logaddexp(0, params[width + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = features.times(weights)
        lower_margin = scores - edges[grades]
        upper_margin = edges[grades + 1] - scores
        gap_factor = -np.expm1(edges[grades] - edges[grades + 1]) + 1e-300
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        lower_slope, upper_slope = (
            sigmoid(-margin) + 1 / gap_factor - 1
            for margin in (lower_margin, upper_margin)
        )
        threshold_grad = (
            np.bincount(grades, lower_slope)[1:] - np.bincount(grades, upper_slope)[:-1]
        )
        step_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *sigmoid(params[width + 1 :]),
        ]
        weight_grad = (
            features.transposed_times(upper_slope - lower_slope, width)
            + penalty * weights
        )
        return losses.sum() + penalty * weights @ weights / 2, np.append(
            weight_grad, step_grad
        )

    return unpack(minimize(objective, np.zeros(width + num_thresholds)))


def _features(columns: RaggedArray, counts: np.ndarray) -> SparseRows:
    return SparseRows(len(columns), columns.rows, columns.values, np.log1p(counts))


def _terms(texts: TextBatch) -> RaggedArray:
    words = texts.words(ALPHANUMERIC)
    stems = replace(words, ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    term_hashes = np.column_stack(
        [texts.hashes(words).values, mix64(texts.hashes(stems).values)]
    )
    return RaggedArray(term_hashes.ravel().view(np.int64), 2 * words.offsets)


def _count_terms(texts: TextBatch, vocab: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the column indices and counts of the ``vocab`` terms in each text.

    An extra final column holds the text's word count.
    """
    terms = _terms(texts)
    indices = np.searchsorted(vocab, terms.values)
    in_vocab = np.append(vocab, 0)[indices] == terms.values
    columns, counts = RaggedArray(
        indices[in_vocab], sizes_to_offsets(terms.sums(in_vocab))
    ).counted()
    ends = columns.offsets[1:]
    with_length = RaggedArray(
        np.insert(columns.values, ends, len(vocab)), sizes_to_offsets(columns.sizes + 1)
    )
    return with_length, np.insert(counts, ends, terms.sizes // 2)


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most overrepresented in toxic texts, by log-likelihood ratio."""

    def count_doc_freqs(batch: TextBatch, rows: pa.RecordBatch) -> dict:
        terms = _terms(batch).distinct()
        unique_terms, inverse = np.unique(terms.values, return_inverse=True)
        is_toxic = rows["grade"].to_numpy()[terms.rows] > 0
        toxic_counts = np.bincount(inverse[is_toxic], minlength=len(unique_terms))
        return {
            "term": unique_terms,
            "toxic": toxic_counts,
            "texts": np.bincount(inverse),
        }

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "texts")]
    counts = map_texts(
        examples,
        count_doc_freqs,
        "term long, toxic long, texts long",
        _COUNT_CHUNK_BYTES,
    )
    counts = stage(counts.groupBy("term").agg(*sum_exprs), "term-counts")
    toxic_count, total_count = counts.agg(*sum_exprs).first()
    if not toxic_count or toxic_count == total_count:
        return np.empty(0, np.int64)
    base_rate = toxic_count / total_count
    rate = F.col("toxic") / F.col("texts")
    non_toxic_part = F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
    )
    term_score = F.col("texts") * (rate * F.log(rate / base_rate) + non_toxic_part)
    significant_terms = counts.filter(
        (rate > base_rate) & (term_score >= _MIN_TERM_SCORE)
    )
    top_terms = significant_terms.orderBy(F.desc(term_score), "term").limit(max_terms)
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _split_top_grade(
    grades: np.ndarray, counts: RaggedArray, num_parts: int
) -> np.ndarray:
    top_rows = np.flatnonzero((grades == grades.max(initial=0)) & (grades > 0))
    term_totals = counts.sums(counts.values) - counts.values[counts.offsets[1:] - 1]
    new_grades = grades.copy()
    sorted_rows = top_rows[np.argsort(term_totals[top_rows], kind="stable")]
    for increment, rows in enumerate(np.array_split(sorted_rows, num_parts)):
        new_grades[rows] += increment
    return new_grades
