"""Seed-chain-extend alignment of passages shared by two texts. All positions are word offsets."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

#: Maximum gap, in words, between consecutive seed matches in a chain.
MAX_GAP = 48
#: Gap penalty per word that a chain skips in either text. Each covered word scores 1.
GAP_COST = 0.05

#: Decimal places used to compare scores, so that floating-point error does not break ties.
_DECIMALS = 6


class Match(NamedTuple):
    """An ungapped alignment between a span of a text and a span of its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end position in the text."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """The exclusive end position in the source."""
        return self.source_start + self.length

    def gap_to(self, other: Match) -> int:
        """Return the minimum number of word edits that span the gap to a later match."""
        return max(other.start - self.end, other.source_start - self.source_end)


class Passage(NamedTuple):
    """A text span and its identity, the fraction of its alignment in which the words match."""

    start: int
    end: int
    identity: float


class MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix maximum queries."""

    _NOTHING = (-math.inf, -1)

    def __init__(self, size: int):
        self._nodes = [self._NOTHING] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Record an entry at a position."""
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], entry)
            position += position & -position

    def up_to(self, position: int) -> tuple[float, int]:
        """Return the maximum entry recorded at or before a position."""
        best = self._NOTHING
        while position:
            best = max(best, self._nodes[position])
            position -= position & -position
        return best


def score_chains(matches: Sequence[Match], bonus: int) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each match, and each match's predecessor (or -1).

    A chain advances in both texts and scores each match's length plus ``bonus``, minus gap
    penalties. The penalty is separable by endpoint, so the best predecessor is a prefix maximum.
    """
    source_ends = sorted({match.source_end for match in matches})
    tree = MaxFenwickTree(len(source_ends))
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for index in sorted(range(len(matches)), key=matches.__getitem__):
        match = matches[index]
        while matches[pending[-1]].end <= match.start:
            candidate = pending.pop()
            end = matches[candidate].end
            source_end = matches[candidate].source_end
            adjusted_score = scores[candidate] + GAP_COST * (end + source_end)
            tree.offer(
                bisect_right(source_ends, source_end), (adjusted_score, candidate)
            )
        adjusted_score, best = tree.up_to(bisect_right(source_ends, match.source_start))
        gain = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores[index] = match.length + bonus + max(gain, 0.0)
        predecessors[index] = best if gain > 0 else -1
    return scores, predecessors


def chains(matches: Sequence[Match], bonus: int) -> Iterator[list[Match]]:
    """Partition matches into chains with gaps of at most ``MAX_GAP``, highest score first."""
    scores, predecessors = score_chains(matches, bonus)
    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda i: -scores[i]):
        chain: list[Match] = []
        while index in unused and not (
            chain and matches[index].gap_to(chain[-1]) > MAX_GAP
        ):
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def max_passage_edits(min_words: int, min_identity: float) -> int:
    """Return an upper bound on the number of edits in a minimum-length passage."""
    return math.ceil(min_words * (1 - min_identity) / min_identity)


def may_contain_passage(
    words: list, source: list, min_words: int, min_identity: float
) -> bool:
    """Return whether any span could qualify as a passage, ignoring word order in the source."""
    in_source = np.frombuffer(
        bytes([0, *map(set(source).__contains__, words)]), np.uint8
    )
    prefix_sums = np.cumsum(in_source - min_identity)
    return bool(
        (
            prefix_sums[min_words:] > np.minimum.accumulate(prefix_sums)[:-min_words]
        ).any()
    )


def find_matching_runs(
    words: list, source: list, min_identity: float, x_drop: float = math.inf
) -> list[Match]:
    """Return the runs of matching words in a minimum-edit global alignment of two texts.

    A finite ``x_drop`` lets the alignment end anywhere: paths are pruned once they fall that many
    edits behind the best, and the one with the most matches is returned. Uses Ukkonen's diagonal
    algorithm.
    """
    match_score = (1 - min_identity) / min_identity
    free_end = x_drop < math.inf
    size, source_size = len(words), len(source)
    wavefront = {0: (0, 0, ())}
    edits = 0
    max_score = 0.0
    best = (0, ())
    while wavefront:
        next_wavefront: dict[int, tuple] = {}
        for diag, (start, matched, path) in wavefront.items():
            pos, stop = start, min(size, source_size - diag)
            while pos < stop and words[pos] == source[pos + diag]:
                pos += 1
            if pos > start:
                matched = matched + pos - start
                path = (Match(start, start + diag, pos - start), path)
                max_score = max(max_score, matched * match_score - edits)
                if matched > best[0]:
                    best = matched, path
            if not free_end and pos == size == source_size - diag:
                best, next_wavefront = (matched, path), {}
                break
            if (
                pos > stop
                or (free_end and pos == stop)
                or max_score - matched * match_score + edits >= x_drop
            ):
                continue
            for next_diag, next_pos in (
                (diag, pos + 1),
                (diag - 1, pos + 1),
                (diag + 1, pos),
            ):
                if (
                    next_diag not in next_wavefront
                    or (next_pos, matched) > next_wavefront[next_diag]
                ):
                    next_wavefront[next_diag] = next_pos, matched, path
        wavefront, edits = next_wavefront, edits + 1
    runs, path = [], best[1]
    while path:
        run, path = path
        runs.append(run)
    return runs[::-1]


def align(
    words: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    min_identity: float,
    x_drop: int,
) -> Iterator[Match]:
    """Yield a chain's matching runs in order, aligning its gaps and extending both ends."""

    def extend(query: np.ndarray, target: np.ndarray) -> list[Match]:
        query = query[: 2 * (len(target) + x_drop)]
        return find_matching_runs(query.tolist(), target.tolist(), min_identity, x_drop)

    pos, source_pos, _ = chain[0]
    for run in reversed(extend(words[:pos][::-1], source[:source_pos][::-1])):
        yield Match(pos - run.end, source_pos - run.source_end, run.length)
    for match in chain:
        gap = (
            words[pos : match.start].tolist(),
            source[source_pos : match.source_start].tolist(),
        )
        for offset, source_offset, size in find_matching_runs(*gap, min_identity):
            yield Match(pos + offset, source_pos + source_offset, size)
        length = min(
            match.length, len(words) - match.start, len(source) - match.source_start
        )
        if length > 0:
            is_match = np.zeros(length + 2, bool)
            is_match[1:-1] = (
                words[match.start :][:length] == source[match.source_start :][:length]
            )
            bounds = np.flatnonzero(is_match[1:] != is_match[:-1]).tolist()
            for start, end in zip(bounds[::2], bounds[1::2]):
                yield Match(
                    match.start + start, match.source_start + start, end - start
                )
        pos, source_pos = match.end, match.source_end
    for offset, source_offset, size in extend(words[pos:], source[source_pos:]):
        yield Match(pos + offset, source_pos + source_offset, size)


def find_best_passages(
    runs: Sequence[Match], min_words: int, min_identity: float
) -> Iterator[Passage]:
    """Yield an alignment's best-scoring passages, searching between them until none remain."""
    runs = _merge_adjacent_runs(runs)
    edits = [0, *(run.gap_to(next_run) for run, next_run in pairwise(runs))]
    segments = [
        (first, last)
        for first, last in _find_maximal_segments(runs, edits, min_identity)
        if runs[last].end - runs[first].start >= min_words
    ]
    # A passage with edits near its ends may need runs that lower its score to reach min_words.
    run_scores = [(1 - min_identity) * run.length for run in runs]
    prefix_scores = list(
        accumulate(
            run_score - min_identity * count
            for run_score, count in zip(run_scores, edits)
        )
    )
    bounds = [-1, *(bound for segment in segments for bound in segment), len(runs)]
    search_ranges = list(zip(bounds[::2], bounds[1::2]))
    while search_ranges:
        left, right = search_ranges.pop()
        first, min_prefix, candidates = left + 1, (math.inf, 0), []
        for last in range(left + 1, right):
            while first <= last and runs[last].end - runs[first].start >= min_words:
                min_prefix = min(
                    min_prefix,
                    (round(prefix_scores[first] - run_scores[first], _DECIMALS), first),
                )
                first += 1
            if (score := round(prefix_scores[last] - min_prefix[0], _DECIMALS)) > 0:
                candidates.append((score, last - min_prefix[1], min_prefix[1], last))
        if candidates:
            *_, first, last = max(candidates)
            segments.append((first, last))
            search_ranges += [(left, first), (last, right)]
    prefix_matches = [0, *accumulate(run.length for run in runs)]
    prefix_edits = list(accumulate(edits))

    def compute_identity(first: int, last: int) -> float:
        matched = prefix_matches[last + 1] - prefix_matches[first]
        return matched / (matched + prefix_edits[last] - prefix_edits[first])

    # Extend each passage with runs longer than the gap to them, as these are not chance matches.
    for first, last in sorted(segments):
        while first and runs[first - 1].length > edits[first]:
            if compute_identity(first - 1, last) <= min_identity:
                break
            first -= 1
        while last + 1 < len(runs) and runs[last + 1].length > edits[last + 1]:
            if compute_identity(first, last + 1) <= min_identity:
                break
            last += 1
        yield Passage(runs[first].start, runs[last].end, compute_identity(first, last))


def _merge_adjacent_runs(runs: Sequence[Match]) -> list[Match]:
    """Merge runs that are contiguous in both texts."""
    merged: list[Match] = []
    for run in runs:
        if merged and merged[-1].gap_to(run) == 0:
            merged[-1] = merged[-1]._replace(length=merged[-1].length + run.length)
        else:
            merged.append(run)
    return merged


def _find_maximal_segments(
    runs: Sequence[Match], edits: Sequence[int], min_identity: float
) -> list[tuple[int, int]]:
    """Return the first and last run index of each maximal positive-scoring segment.

    Edits are weighted so that a positive score implies an identity above ``min_identity``. Uses
    the Ruzzo-Tompa algorithm for finding all maximal scoring subsequences.
    """
    finalized, candidates, end_score = [], [], 0.0
    for last, run in enumerate(runs):
        start_score, first = (
            round(end_score - min_identity * edits[last], _DECIMALS),
            last,
        )
        end_score = round(start_score + (1 - min_identity) * run.length, _DECIMALS)
        if candidates and start_score < candidates[0][0]:
            finalized += candidates
            candidates = []
        for index in reversed(range(len(candidates))):
            prev_start_score, prev_end_score, prev_first, _ = candidates[index]
            if prev_start_score <= start_score:
                if prev_end_score > end_score:
                    break
                start_score, first = prev_start_score, prev_first
                del candidates[index:]
        candidates.append((start_score, end_score, first, last))
    return [(first, last) for _, _, first, last in finalized + candidates]
