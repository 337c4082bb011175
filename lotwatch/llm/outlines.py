"""Prefilter text alignment candidates using outlines, which store a one-byte hash per word.

Equal words hash to equal bytes, so outline similarity is an upper bound on text similarity. The
filters have no false negatives, and candidates that pass still go through word-level alignment.
"""

from __future__ import annotations

import numpy as np

from lotwatch.llm.arrays import RaggedArray, concat_ranges

#: Prevents floating-point error from rejecting candidates that are exactly at the threshold.
TOLERANCE = 1e-6

_BITS = 64


def outline(word_hashes: RaggedArray) -> RaggedArray:
    """Truncate each word hash to its low byte."""
    return RaggedArray(word_hashes.values.astype(np.uint8), word_hashes.offsets)


def may_contain_passages(
    words: RaggedArray, sources: RaggedArray, min_words: int, min_identity: float
) -> np.ndarray:
    """Return whether each row has a span that qualifies as a passage, ignoring source order."""
    in_source = np.zeros((len(words), 256), bool)
    rows = words.rows
    in_source[sources.rows, sources.values] = True
    scores = in_source[rows, words.values] - min_identity
    # Offset each row's sums below the previous row's so one running minimum works for all rows.
    prefix_sums = np.cumsum(scores) - words.offsets[rows] * 2.0 - rows
    running_min = np.minimum.accumulate(prefix_sums - scores)
    span_counts = np.maximum(words.sizes - min_words + 1, 0)
    starts = concat_ranges(words.offsets[:-1], span_counts)
    is_passage = prefix_sums[starts + min_words - 1] > running_min[starts] - TOLERANCE
    return np.bincount(rows[starts[is_passage]], minlength=len(words)) > 0


class BitParallelPatterns:
    """Precomputed match masks for bit-parallel comparison of each outline with many others."""

    def __init__(self, outlines: RaggedArray):
        self._sizes, rows = outlines.sizes, outlines.rows
        positions = concat_ranges(0, self._sizes)
        in_range = positions < _BITS
        self._places = np.zeros(len(outlines) * 256, np.uint64)
        bits = np.uint64(1) << positions[in_range].astype(np.uint64)
        np.add.at(self._places, rows[in_range] * 256 + outlines.values[in_range], bits)

    def best_scores(
        self,
        pattern_rows: np.ndarray,
        targets: RaggedArray,
        target_rows: np.ndarray,
        min_identity: float,
    ) -> np.ndarray:
        """Return an upper bound on ``matches - min_identity * alignment_length`` per row pair.

        Matches are bounded by the longest common subsequence (LCS), computed with Hyyrö's
        bit-vector algorithm. Pattern words beyond the bit-vector width all count as matches.
        """
        sizes = targets.offsets[target_rows + 1] - targets.offsets[target_rows]
        order = np.argsort(-sizes)
        mask_offsets = pattern_rows[order] * 256
        starts = targets.offsets[target_rows[order]]
        unmatched = np.full(len(pattern_rows), ~np.uint64(0))
        active_counts = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        for step, count in enumerate(active_counts.tolist()):
            bits = unmatched[:count]
            matches = (
                bits
                & self._places[
                    mask_offsets[:count] + targets.values[step:][starts[:count]]
                ]
            )
            unmatched[:count] = (bits + matches) | (bits - matches)
        lcs_bounds = np.maximum(self._sizes[pattern_rows] - _BITS, 0)
        lcs_bounds[order] += np.bitwise_count(~unmatched)
        return lcs_bounds - min_identity * np.maximum(self._sizes[pattern_rows], sizes)
