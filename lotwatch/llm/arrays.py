"""NumPy utilities for vectorized operations on ragged arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to uniformly distributed unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """View strings or binary values as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """View numeric Arrow lists as rows. The input must not contain nulls."""
        sizes = pc.list_value_length(column).to_numpy()
        return cls(pc.list_flatten(column).to_numpy(), sizes_to_offsets(sizes))

    @classmethod
    def joined(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of one or more ragged arrays."""
        sizes = np.concatenate([array.sizes for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]), sizes_to_offsets(sizes)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one integer or boolean weight per value."""
        return np.diff(sizes_to_offsets(weights)[self.offsets])

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        sizes = self.sizes[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = values[1:] != values[:-1]
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return RaggedArray(
            values[bounds[:-1]], np.searchsorted(bounds, self.offsets)
        ), np.diff(bounds)

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        return self.counted()[0]

    def to_lists(self) -> pa.Array:
        """Convert each row to an Arrow list."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert each row to an Arrow binary value holding its raw bytes."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
