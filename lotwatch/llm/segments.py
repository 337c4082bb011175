"""Pigeonhole partitioning scheme for the Jaccard similarity join.

Two sets of sizes ``a`` and ``b`` that meet a similarity threshold differ in at most ``H(a, b)``
tokens. Tokens are hash-partitioned into segments. If the sets' subsets in a segment are unequal,
they differ in at least one token; if no single deletion makes them equal, in at least two. Each
segment can be allocated up to two probe steps: the first matches equal subsets and the second
allows one deletion. Any ``H + 1`` steps therefore find every similar set. See Deng, Li, Wen and
Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (VLDB 2015).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.llm.arrays import RaggedArray, mix64, sizes_to_offsets, concat_ranges
from lotwatch.llm.texts import TextBatch, shingle_hashes

#: Maximum set size of each band. A pair is matched in the band of its larger set.
BAND_UPPER_BOUNDS = np.ceil(4 * 1.5 ** np.arange(70)).astype(np.int64)


@dataclass(frozen=True)
class Signatures:
    """Hashes of segment subsets, each with its source row, band and segment."""

    signature: np.ndarray
    row: np.ndarray
    band: np.ndarray
    segment: np.ndarray


@dataclass(frozen=True)
class PartitionScheme:
    """Builds and partitions shingle sets for a given Jaccard threshold."""

    shingle_words: int
    threshold: Fraction

    def sets(self, texts: TextBatch) -> RaggedArray:
        """Return the distinct shingle hashes of each text."""
        return shingle_hashes(texts.hashes(), self.shingle_words).distinct()

    def steps_needed(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets of these sizes, plus one."""
        numer, denom = self.threshold.as_integer_ratio()
        return (denom - numer) * (size + other_size) // (denom + numer) + 1

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can be similar to a set of this size."""
        return size * self.threshold.denominator // self.threshold.numerator

    def segments(self, band: np.ndarray) -> np.ndarray:
        """Return each band's segment count: enough for its largest sets, plus headroom."""
        min_segments = self.steps_needed(
            BAND_UPPER_BOUNDS[band], BAND_UPPER_BOUNDS[band]
        )
        return min_segments + min_segments // 8 + 2

    def bands(self, sizes: np.ndarray) -> RaggedArray:
        """Return the bands to index each set in: its own and those of larger possible matches."""
        first, last = np.searchsorted(
            BAND_UPPER_BOUNDS, [sizes, self.largest_partner(sizes)]
        )
        count = (last - first + 1) * (sizes > 0)
        return RaggedArray(concat_ranges(first, count), sizes_to_offsets(count))

    def spare_steps(self, size: Column) -> Column:
        """Return how many probe steps (out of two per segment) a set can skip in its own band."""
        numer, denom = self.threshold.as_integer_ratio()
        counts = self.segments(np.arange(len(BAND_UPPER_BOUNDS)))
        band_cases = (
            F.when(size <= int(bound), int(count))
            for bound, count in zip(BAND_UPPER_BOUNDS, counts)
        )
        return (
            2 * F.coalesce(*band_cases)
            - F.floor(2 * (denom - numer) * size / (denom + numer))
            - 1
        )

    def signatures(
        self, sets: RaggedArray, bands: RaggedArray, delete_one: bool = False
    ) -> Signatures:
        """Hash each set's segment subsets in its ``bands``.

        With ``delete_one``, hash every single-token deletion from those subsets instead.
        A signature is the sum of its tokens' hashes and a salt, so a deletion is a subtraction.
        """
        counts = self.segments(bands.values)
        tokens = sets.take(bands.rows)
        row = bands.rows.repeat(counts)
        band = bands.values.repeat(counts)
        segment = concat_ranges(0, counts)
        slot = (tokens.values >> 32).view(np.int64) * counts.repeat(tokens.sizes) >> 32
        slot += sizes_to_offsets(counts)[:-1].repeat(tokens.sizes)
        sums = mix64(band << 32 | segment)
        np.add.at(sums, slot, tokens.values)
        if not delete_one:
            return Signatures(sums.view(np.int64), row, band, segment)
        deletion_hashes = (sums[slot] - tokens.values).view(np.int64)
        return Signatures(deletion_hashes, row[slot], band[slot], segment[slot])
