"""One shard of a BM25 inverted index, weighted by corpus-wide statistics."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lotwatch.llm.arrays import RaggedArray, concat_ranges
from lotwatch.llm.texts import ALPHANUMERIC, TextBatch

#: Term hash width in bits. Bounds the size of the corpus statistics regardless of vocabulary size.
TERM_BITS = 22

# The standard BM25 parameters, k1 and b.
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
#: Terms in more than this fraction of a shard's documents are faster to score as dense vectors.
_COMMON_TERM_FRACTION = 1 / 16


def hash_terms(texts: TextBatch) -> RaggedArray:
    """Hash the terms of each text to ``TERM_BITS``-bit integers, preserving order."""
    hashes = texts.hashes(texts.words(ALPHANUMERIC))
    return RaggedArray(
        (hashes.values >> 64 - TERM_BITS).astype(np.int32), hashes.offsets
    )


def compute_idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute the BM25 inverse document frequency of each term."""
    return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float16)


@dataclass(frozen=True)
class ShardIndex:
    """Posting lists by term, and a forward index from each document to its terms' posting lists."""

    postings: RaggedArray
    posting_weights: np.ndarray
    terms: RaggedArray
    term_weights: np.ndarray

    @classmethod
    def build(
        cls,
        terms: RaggedArray,
        term_freqs: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
    ) -> ShardIndex:
        """Build a shard's index from each document's distinct terms and their frequencies."""
        length_norm = (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * terms.sums(term_freqs) / mean_length
        )
        term_freqs = term_freqs.astype(np.float32)
        weights = term_freqs + (_SATURATION * length_norm).astype(np.float32).repeat(
            terms.sizes
        )
        weights = idf[terms.values] * term_freqs * (_SATURATION + 1) / weights

        # Sorting terms with their index packed in the low bits is much faster than stable argsort.
        sort_keys = terms.values.astype(np.int64) << 32
        sort_keys |= np.arange(len(term_freqs), dtype=np.int32)
        sort_keys.sort()
        order = sort_keys.astype(np.int32)
        offsets = np.flatnonzero(np.diff(terms.values[order], prepend=-1, append=-2))
        doc_indices = np.arange(len(terms), dtype=np.int32).repeat(terms.sizes)[order]
        term_indices = np.empty_like(order)
        term_indices[order] = np.arange(len(offsets) - 1, dtype=np.int32).repeat(
            np.diff(offsets)
        )
        return cls(
            RaggedArray(doc_indices, offsets),
            weights[order],
            RaggedArray(term_indices, terms.offsets),
            weights,
        )

    def scores(self, query_doc: int) -> np.ndarray:
        """Return each document's BM25 score, using all the terms of ``query_doc`` as the query."""
        term_indices, (dense_rows, common_weights) = self.terms[query_doc], self._common
        dense_rows = dense_rows[term_indices]
        _, doc_indices, weights = self._hits(term_indices[dense_rows < 0])
        common_scores = common_weights[dense_rows[dense_rows >= 0]].sum(axis=0)
        return np.bincount(doc_indices, weights, len(self.terms)) + common_scores

    @cached_property
    def _common(self) -> tuple[np.ndarray, np.ndarray]:
        """Each term's matrix row (or -1), and the dense term-document matrix of common terms."""
        is_common = self.postings.sizes > _COMMON_TERM_FRACTION * len(self.terms)
        sizes, doc_indices, weights = self._hits(np.flatnonzero(is_common))
        weight_matrix = np.zeros((len(sizes), len(self.terms)), np.float32)
        weight_matrix[np.arange(len(sizes)).repeat(sizes), doc_indices] = weights
        return np.where(is_common, np.cumsum(is_common) - 1, -1), weight_matrix

    def _hits(
        self, term_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the given posting lists' sizes and concatenated document indices and weights."""
        starts = self.postings.offsets[term_indices]
        sizes = self.postings.offsets[term_indices + 1] - starts
        posting_indices = concat_ranges(starts, sizes)
        return (
            sizes,
            self.postings.values[posting_indices],
            self.posting_weights[posting_indices],
        )
