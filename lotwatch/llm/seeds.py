"""Select word k-mer seeds (minimizers) from texts and merge nearby seeds into spans."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cache
from typing import NamedTuple

import numpy as np

from lotwatch.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from lotwatch.llm.outlines import TOLERANCE
from lotwatch.llm.texts import shingle_hashes

#: Shorter seeds mostly match by chance, and longer ones add little selectivity.
_TELLING_WORDS, _AMPLE_WORDS = 4, 6


class SeedConfig(NamedTuple):
    """Minimizer parameters for seed selection.

    A seed is the k-mer with the smallest hash among ``window`` consecutive k-mers of ``width``
    words. A matching passage shares at least ``least_shared`` seeds with its source.
    """

    width: int
    window: int
    least_shared: int

    @property
    def widths(self) -> list[int]:
        """All seed widths. Very short seeds are supplemented with longer, more selective ones."""
        return sorted({self.width, max(self.width, _TELLING_WORDS)})

    @property
    def sure_run(self) -> int:
        """The number of consecutive matching words that guarantees a shared seed."""
        return self.width + self.window - 1


@cache
def seeding_for(min_words: int, min_identity: float) -> SeedConfig:
    """Derive seed parameters that guarantee no matching passage is missed.

    Relies on ``n`` edits splitting a passage's matching words into at most ``n + 1`` runs.
    """
    identity = Fraction(str(min_identity))
    worst_cases = [
        (max(min_words - edits, edits * identity // (1 - identity) + 1), edits + 1)
        for edits in range(min_words + 1)
    ]
    guaranteed_run = min(math.ceil(matches / runs) for matches, runs in worst_cases)
    guaranteed_windows = min(
        matches - (guaranteed_run - 1) * runs for matches, runs in worst_cases
    )
    width = min(guaranteed_run, _AMPLE_WORDS)
    window = guaranteed_run - width + 1
    return SeedConfig(width, window, math.ceil(guaranteed_windows / window))


def minimizers(kmers: RaggedArray, window: int) -> np.ndarray:
    """Return the indices of values that are the minimum of a sliding window within their row."""
    count = len(kmers.values)
    padded = np.pad(kmers.values, (0, window - 1))
    window_mins = np.minimum.reduce(
        [padded[step : step + count] for step in range(window)]
    )
    overhang = np.minimum(kmers.sizes, window - 1)
    window_mins[concat_ranges(kmers.offsets[1:] - overhang, overhang)] = 0
    padded = np.pad(window_mins, (window - 1, 0))
    max_window_min = np.maximum.reduce(
        [padded[step : step + count] for step in range(window)]
    )
    return np.flatnonzero(max_window_min == kmers.values)


def find_seeds(
    words: RaggedArray,
    width: int,
    window: int,
    repeat_gap: int,
    part: int = 0,
    num_parts: int = 1,
) -> dict[str, np.ndarray]:
    """Return each ``seed`` with its ``row`` and ``position``, in text order.

    Repeats of a seed at most ``repeat_gap`` words apart are collapsed into one entry, with
    ``reach`` set to the length of the run, so highly repetitive texts produce few seeds.
    Seeds are hashed into ``num_parts`` partitions, and only partition ``part`` is returned.
    """
    kmers = shingle_hashes(words, width)
    indices = minimizers(kmers, window)
    rows = kmers.rows
    indices = indices[kmers.values[indices] % num_parts == part]
    run_lengths = np.zeros(len(rows), np.int64)
    run_lengths[indices] = 1
    # Few seeds repeat within a row, and only those need the slower stable sort.
    keys = kmers.values + rows.view(np.uint64)
    indices = indices[np.argsort(keys[indices])]
    duplicates = np.flatnonzero(np.diff(keys[indices]) == 0)
    indices = np.union1d(indices[duplicates], indices[duplicates + 1])
    indices = indices[np.argsort(keys[indices], kind="stable")]
    is_start = np.ones(len(indices), bool)
    is_start[1:] = (np.diff(keys[indices]) != 0) | (np.diff(indices) > repeat_gap)
    run_lengths[indices] = 0
    run_lengths[indices[is_start]] = (
        indices[np.roll(is_start, -1)] - indices[is_start] + 1
    )
    run_starts = np.flatnonzero(run_lengths)
    return {
        "seed": kmers.values[run_starts].view(np.int64),
        "row": rows[run_starts],
        "position": run_starts - kmers.offsets[rows[run_starts]],
        "reach": run_lengths[run_starts],
    }


def merge_spans(
    keys: list[np.ndarray], starts: np.ndarray, ends: np.ndarray, max_gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge spans with equal keys that overlap or are at most ``max_gap`` apart.

    Returns the index of each merged span's first member, the end of each merged span, and the
    merged span index for each input span.
    """
    order = np.lexsort([starts, *reversed(keys)])
    is_new_key = np.any([np.diff(key[order], prepend=0) != 0 for key in keys], axis=0)
    # Shift each key into its own range so that a single running maximum works for all keys.
    shift = np.cumsum(is_new_key) << 32
    running_end = np.maximum.accumulate(ends[order] + shift)
    is_start = np.ones(len(order), bool)
    is_start[1:] = (starts[order] + shift)[1:] > running_end[:-1] + max_gap
    merged_ids = np.empty_like(order)
    merged_ids[order] = np.cumsum(is_start) - 1
    return order[is_start], (running_end - shift)[np.roll(is_start, -1)], merged_ids


def max_score_gains(
    is_matched: np.ndarray, config: SeedConfig, min_identity: float
) -> np.ndarray:
    """Return an upper bound on each position's contribution to the alignment score.

    A matching passage has a positive score. Any window of ``sure_run`` words without a matched
    seed contains an edit, and one edit affects at most ``sure_run`` such windows.
    """
    return 1 - min_identity - ~is_matched / config.sure_run


def may_lie_in_passage(
    ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    config: SeedConfig,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Return a mask of the matched seeds in regions with enough matches to form a passage."""
    unique_ids, row = np.unique(ids, return_inverse=True)
    sizes = np.zeros(len(unique_ids), np.int64)
    np.maximum.at(sizes, row, ends + min_words)
    offsets = sizes_to_offsets(sizes)
    starts = np.maximum(starts - config.window + 1, 0) + offsets[row]
    ends = ends + offsets[row]
    gains = max_score_gains(
        _coverage_mask(starts, ends, offsets[-1]), config, min_identity
    )
    # Penalize text boundaries heavily enough that no region can span two texts.
    gains[offsets[1:] - 1] = -(sizes + np.roll(sizes, -1))
    prefix_sums = np.append(0, np.cumsum(gains))
    upper_bounds = prefix_sums + (config.sure_run - 1) * (1 - min_identity) - TOLERANCE
    earliest = np.searchsorted(-np.minimum.accumulate(prefix_sums), -upper_bounds)
    span_ends = np.flatnonzero(
        np.arange(len(prefix_sums)) - earliest > min_words - config.sure_run
    )
    covered_counts = sizes_to_offsets(
        _coverage_mask(earliest[span_ends], span_ends, offsets[-1])
    )
    return covered_counts[ends] > covered_counts[starts]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
