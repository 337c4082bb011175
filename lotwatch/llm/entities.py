"""Detect PII that pattern matching cannot find: names, street addresses and secrets."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.arrays import GOLDEN_GAMMA, RaggedArray, sizes_to_offsets
from lotwatch.llm.crf import Graph, SkipChainCrf
from lotwatch.llm.texts import TextBatch, WordSpans, byte_class

KINDS = ("name", "address", "secret")

_TOKEN = byte_class(string.ascii_letters + string.digits + "_-", beyond_ascii=True)
_DIGITS = byte_class(string.digits)
_UTF8_START_BYTES = bytes(not 0x80 <= value < 0xC0 for value in range(256))

_LOWER, _UPPER, _DIGIT = 1, 2, 4
# Token shapes. A code mixes letters and digits, and a key is a long uppercase code.
_NUM_SHAPES = 5
_PLAIN, _CAPITALISED, _NUMBER, _CODE, _KEY = range(_NUM_SHAPES)
_MIN_KEY_LENGTH = 16
# Punctuation between tokens, from least to most informative. No punctuation means spaces.
_PUNCTUATION_CLASSES = (",", "\"'", ".!?", ":=", "\n")
_NUM_GAP_TYPES = len(_PUNCTUATION_CLASSES) + 1
#: Bitmask per byte value: three bits for character classes and five for punctuation classes.
_BYTE_BITS = bytes(
    sum(
        1 << bit
        for bit, chars in enumerate(
            [
                string.ascii_lowercase,
                string.ascii_uppercase,
                string.digits,
                *_PUNCTUATION_CLASSES,
            ]
        )
        if chr(value) in chars
    )
    for value in range(256)
)
_GAP_TYPE_BY_MASK = np.array(
    [mask.bit_length() for mask in range(1 << len(_PUNCTUATION_CLASSES))], np.int32
)
_MIN_MENTION_LENGTH = 3
_LEAST_EXAMPLES_OF_A_CUE = 8
_LEAST_SHARE_AT_SPANS = 0.25


class Span(NamedTuple):
    """A PII span of one kind. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class EntityTagger:
    """A skip-chain CRF token tagger with a vocabulary of sorted cue word hashes."""

    vocabulary: np.ndarray
    crf: SkipChainCrf

    @classmethod
    def fit(cls, annotated_df: DataFrame, max_examples: int = 2000) -> EntityTagger:
        """Train on at most ``max_examples`` rows of ``text`` and ``spans``, sampled by hash."""
        examples_df = (
            annotated_df.select("text", "spans").dropna().orderBy(F.xxhash64("text"))
        )
        return cls.fit_examples(examples_df.limit(max_examples).collect())

    @classmethod
    def fit_examples(
        cls, examples: Sequence[tuple[str, Sequence[Span]]], max_words: int = 1000
    ) -> EntityTagger:
        """Train on (text, spans) pairs. Spans whose kind is not in ``KINDS`` are ignored."""
        texts = TextBatch.of([text for text, _ in examples])
        tokens = texts.words(_TOKEN)
        labels = RaggedArray(np.zeros(len(tokens.starts), int), tokens.offsets)
        starts = RaggedArray(
            _to_code_point_offsets(texts, tokens.starts, labels.rows), tokens.offsets
        )
        for row, (_, spans) in enumerate(examples):
            for span in filter(lambda s: s.kind in KINDS, spans):
                token_slice = slice(
                    *np.searchsorted(starts[row], [span.start, span.end])
                )
                labels[row][token_slice] = KINDS.index(span.kind) + 1
        vocabulary = _select_cue_words(
            texts.hashes(tokens), labels.values > 0, max_words
        )
        graph, num_features = _build_graph(texts, tokens, vocabulary)
        return cls(
            vocabulary,
            SkipChainCrf.fit(graph, labels.values, (len(KINDS) + 1, num_features)),
        )

    def tag(self, texts: TextBatch) -> list[list[Span]]:
        """Return the spans in each full text, merging adjacent same-kind tokens within a line."""
        tokens = texts.words(_TOKEN)
        beliefs = self.crf.beliefs(
            _build_graph(texts, tokens, self.vocabulary)[0]
        ).tokens
        pii_idx = np.flatnonzero(beliefs[0] < beliefs.max(axis=0))
        rows = np.searchsorted(tokens.offsets, pii_idx, side="right") - 1
        bounds = _to_code_point_offsets(
            texts, np.array([tokens.starts[pii_idx], tokens.ends[pii_idx]]), rows
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for token, row, (start, end) in zip(pii_idx, rows, bounds.T.tolist()):
            kind = KINDS[beliefs[1:, token].argmax()]
            row_spans = spans[row]
            is_adjacent = row_spans and (row_spans[-1].kind, row_spans[-1].end + 1) == (
                kind,
                start,
            )
            if is_adjacent and texts.data[tokens.starts[token] - 1] != ord("\n"):
                start = row_spans.pop().start
            row_spans.append(Span(kind, start, end))
        return spans


def _select_cue_words(
    words: RaggedArray, is_pii: np.ndarray, max_words: int
) -> np.ndarray:
    """Select words that occur in enough examples and often appear in or just before a span."""
    padded = np.pad(is_pii, (0, 2))
    unique_words, inverse = np.unique(words.values, return_inverse=True)
    span_rate = np.bincount(
        inverse, padded[:-2] | padded[1:-1] | padded[2:]
    ) / np.bincount(inverse)
    _, doc_freq = np.unique(words.distinct().values, return_counts=True)
    cues = np.flatnonzero(
        (doc_freq >= _LEAST_EXAMPLES_OF_A_CUE) & (span_rate >= _LEAST_SHARE_AT_SPANS)
    )
    return np.sort(
        unique_words[cues[np.argsort(-doc_freq[cues], kind="stable")[:max_words]]]
    )


def _to_code_point_offsets(
    texts: TextBatch, byte_offsets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within a batch to code point offsets within each text."""
    continuations = np.flatnonzero(~texts.flags(_UTF8_START_BYTES))
    text_starts = texts.offsets[rows]
    num_skipped = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
        continuations, text_starts
    )
    return byte_offsets - text_starts - num_skipped


def _build_graph(
    texts: TextBatch, tokens: WordSpans, vocabulary: np.ndarray
) -> tuple[Graph, int]:
    """Return the graph of token features and skip edges, and the size of the feature space."""
    hashes = texts.hashes(tokens)
    vocab_idx = np.searchsorted(vocabulary, hashes.values).astype(np.int32)
    word_ids = (vocab_idx + 1) * (
        np.append(vocabulary, np.uint64(0))[vocab_idx] == hashes.values
    )
    shapes, gap_after = _extract_shapes_and_gaps(texts, tokens)
    vocab_size = len(vocabulary) + 1
    rows = hashes.rows

    def shift(values: np.ndarray, offset: int, fill_value: int = 0) -> np.ndarray:
        dst = slice(-offset, None)
        src = slice(None, offset)
        if offset > 0:
            dst = slice(None, -offset)
            src = slice(offset, None)
        shifted = np.full_like(values, fill_value)
        shifted[dst] = np.where(rows[dst] == rows[src], values[src], fill_value)
        return shifted

    gap_before = shift(gap_after, -1, fill_value=_NUM_GAP_TYPES - 1)
    prev_ids = shift(word_ids, -1)
    next_ids = shift(word_ids, 1) * (gap_after == 0)
    skips = _build_skip_edges(texts, tokens, rows, shapes)
    # Apply the prior against a word being PII at its first mention only. Applied again at every
    # later mention, it would outweigh any cue.
    prior_context = gap_before + 1
    prior_context[skips[1]] = 0
    contexts = [
        (prior_context, _NUM_GAP_TYPES + 1),
        (word_ids, vocab_size),
        (
            (prev_ids * _NUM_GAP_TYPES + gap_before) * (prev_ids > 0),
            vocab_size * _NUM_GAP_TYPES,
        ),
        (shift(prev_ids, -1) * (gap_before == 0), vocab_size),
        (next_ids, vocab_size),
        (shift(next_ids, 1) * (gap_after == 0), vocab_size),
    ]
    feature_offsets = sizes_to_offsets(
        [size * _NUM_SHAPES for _, size in contexts]
    ).tolist()
    # Each feature crosses a token's shape with one context. Context 0 (unknown word) has no feature.
    features = [
        (offset + context * _NUM_SHAPES + shapes) * (context > 0)
        for offset, (context, _) in zip(feature_offsets, contexts)
    ]
    return Graph(np.array(features), tokens.offsets, skips), feature_offsets[-1]


def _extract_shapes_and_gaps(
    texts: TextBatch, tokens: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's shape and the most informative punctuation class that follows it.

    The end of a text counts as a newline.
    """
    data = np.frombuffer(texts.data + b"\0", np.uint8)
    byte_bits = np.frombuffer(texts.data.translate(_BYTE_BITS), np.uint8)
    token_bits = np.bitwise_or.reduceat(byte_bits, tokens.starts).astype(np.int32)
    # Latin-1 uppercase letters are C3 80 to C3 9E in UTF-8.
    is_accented_capital = (data[tokens.starts] == 0xC3) & (
        data[tokens.starts + 1] <= 0x9E
    )
    shapes = np.full_like(token_bits, _PLAIN)
    char_classes = token_bits & (_LOWER | _UPPER | _DIGIT)
    shapes[char_classes >= _DIGIT] = _CODE
    shapes[char_classes == _DIGIT] = _NUMBER
    shapes[
        (char_classes == _UPPER | _DIGIT)
        & (tokens.ends - tokens.starts >= _MIN_KEY_LENGTH)
    ] = _KEY
    is_capitalised = (byte_bits[tokens.starts] == _UPPER) | is_accented_capital
    shapes[is_capitalised & (shapes == _PLAIN)] = _CAPITALISED
    gaps = _GAP_TYPE_BY_MASK[token_bits >> 3]
    gaps[tokens.offsets[tokens.offsets > 0] - 1] = _NUM_GAP_TYPES - 1
    return shapes, gaps


def _build_skip_edges(
    texts: TextBatch, tokens: WordSpans, rows: np.ndarray, shapes: np.ndarray
) -> np.ndarray:
    """Link each mention to the previous and first matching mentions in its text, not to all.

    Mentions are capitalised or contain a digit. Matching ignores case and a numeric suffix.
    """
    mentions = np.flatnonzero(
        (shapes != _PLAIN) & (tokens.ends - tokens.starts >= _MIN_MENTION_LENGTH)
    )
    starts = tokens.starts[mentions]
    ends = tokens.ends[mentions]
    is_digit = texts.flags(_DIGITS)
    has_letters = shapes[mentions] != _NUMBER
    for _ in range(4):
        ends -= has_letters & is_digit[ends - 1] & (ends - starts > _MIN_MENTION_LENGTH)
    stems = texts.hashes(WordSpans(starts, ends, np.array([0, len(starts)]))).values
    keys = stems + rows[mentions].astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys, kind="stable")
    first_idx = np.searchsorted(keys[order], keys[order])
    idx = np.arange(len(order))
    edges_to_previous = np.array([idx - 1, idx])[:, idx > first_idx]
    edges_to_first = np.array([first_idx, idx])[:, idx > first_idx + 1]
    return mentions[order][np.hstack([edges_to_previous, edges_to_first])]
