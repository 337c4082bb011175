"""Tokenize and hash batches of texts as UTF-8 bytes, avoiding a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwatch.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

#: Approximate bytes of text processed at a time, which bounds a task's temporary arrays.
CHUNK_BYTES = 1 << 19

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(ascii_chars: Iterable[str], beyond_ascii: bool = False) -> bytes:
    """Build a lookup table marking the byte values that belong to a character class."""
    codes = set(map(ord, ascii_chars))
    return bytes(
        value in codes if value < 128 else beyond_ascii for value in range(256)
    )


NOT_SPACE = byte_class(
    set(map(chr, range(128))) - set(string.whitespace), beyond_ascii=True
)
ALPHANUMERIC = byte_class(string.ascii_letters + string.digits, beyond_ascii=True)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch. The spans of text ``i`` start at ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """A batch of texts in one contiguous byte buffer. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        rows = RaggedArray.from_binary(column)
        self.data = rows.values.tobytes()
        self.offsets = rows.offsets

    @classmethod
    def of(cls, texts: Iterable[str | None]) -> TextBatch:
        """Create a batch from Python strings."""
        return cls(pa.array(texts, pa.large_string()))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]]

    def flags(self, char_class: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(char_class), bool)

    def count(self, char_class: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a ``byte_class``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.flags(char_class)), self.offsets)
        )

    def words(self, char_class: bytes = NOT_SPACE) -> WordSpans:
        """Split each text into words, defined as maximal runs of bytes in ``char_class``."""
        in_word = self.flags(char_class)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, words: WordSpans | None = None) -> RaggedArray:
        """Return a 64-bit hash of each whole word, ignoring ASCII case."""
        words = words or self.words()
        # An overlapping uint64 view with a one-byte stride allows 8-byte reads at any offset.
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data.lower() + bytes(8), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - starts
            block = uint64_view[starts] & _LOW_BYTES[np.minimum(remaining, 8)]
            return mix64(block + remaining.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_blocks(words.starts, words.ends)
        long_words = np.flatnonzero(words.ends - words.starts > 8)
        if long_words.size:
            starts = words.starts[long_words]
            ends = words.ends[long_words]
            tail_blocks = (ends - starts - 1) // 8
            tail_hashes = hash_blocks(
                starts.repeat(tail_blocks) + 8 * concat_ranges(1, tail_blocks),
                ends.repeat(tail_blocks),
            )
            hashes[long_words] = mix64(
                hashes[long_words]
                + np.add.reduceat(tail_hashes, sizes_to_offsets(tail_blocks)[:-1])
            )
        return RaggedArray(hashes, words.offsets)


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` consecutive words in each row, in order.

    A shorter row produces a single hash of all its words, and an empty row produces none.
    """
    padded, starts = pad_for_shingles(words, width)
    count = max(len(padded) - width + 1, 0)
    hashes = padded[:count].copy()
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step : step + count]
    return RaggedArray(mix64(hashes[starts.values]), starts.offsets)


def pad_for_shingles(words: RaggedArray, width: int) -> tuple[np.ndarray, RaggedArray]:
    """Zero-pad short, non-empty rows to ``width``; return the words and shingle start indices."""
    sizes = words.sizes
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    padded = np.insert(words.values, words.offsets[1:].repeat(padding), 0)
    num_shingles = np.maximum(sizes + padding - width + 1, 0)
    return padded, RaggedArray(
        concat_ranges(sizes_to_offsets(sizes + padding)[:-1], num_shingles),
        sizes_to_offsets(num_shingles),
    )


def iter_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text column into slices of whole rows, about ``size`` bytes each."""
    starts = sizes_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(column)])
    )
