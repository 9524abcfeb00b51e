"""Variable-length rows stored in a flat NumPy array for vectorised batch processing."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values; shorter input returns an empty array."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)

    def scale_by_base(value: int, exponent: int) -> np.uint64:
        return np.uint64(value * pow(int(_GOLDEN_GAMMA), exponent, 2**64) % 2**64)

    # The hash is polynomial, so a window's hash can be computed from those of its halves.
    combined, length = hashes, 1
    for bit in f"{width:b}"[1:]:
        doubled = combined[:-length] * scale_by_base(1, length)
        doubled += combined[length:]
        combined, length = doubled, 2 * length
        if bit == "1":
            combined = combined[:-1]
            combined *= _GOLDEN_GAMMA
            combined += hashes[length:]
            length += 1
    return mix64(combined + scale_by_base(length, length))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array) -> Self:
        """Create a view of a numeric Arrow list array, which must not contain nulls."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def from_binary(cls, rows: pa.Array, dtype: type) -> Self:
        """Deserialise the output of :meth:`to_binary` as values of the given ``dtype``."""
        blobs = rows.to_numpy(zero_copy_only=False)
        lengths = (
            np.fromiter(map(len, blobs), np.int64, len(blobs))
            // np.dtype(dtype).itemsize
        )
        return cls(np.frombuffer(b"".join(blobs), dtype), lengths_to_offsets(lengths))

    def to_binary(self) -> pa.Array:
        """Serialise each row as a binary value, which Spark transfers much faster than an array."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array of signed integers, as Spark has no unsigned types."""
        signed = self.values.view(f"i{self.values.itemsize}")
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), signed)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def lengths(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return ranges(np.zeros(len(self), np.int64), self.lengths())

    def holding(self, values: np.ndarray) -> Self:
        """Return an array with the given values and the same row offsets."""
        return type(self)(values, self.bounds)

    def where(self, mask: np.ndarray) -> Self:
        """Filter values by a boolean mask, preserving rows that become empty."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.bounds))

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build new rows from slices of the flat values."""
        return type(self)(
            self.values[ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def ngrams(self, width: int) -> Self:
        """Hash every n-gram of ``width`` consecutive hashes within each row."""
        counts = np.maximum(self.lengths() - width + 1, 0)
        return self.holding(window_hashes(self.values, width)).slices(
            self.bounds[:-1], counts
        )

    def sorted_sets(self) -> Self:
        """Sort and deduplicate the values in each row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = mark_run_starts(sorted_rows.values)
        is_first[self.bounds[:-1][self.lengths() > 0]] = True
        return sorted_rows.where(is_first)

    def followed_by(self, *others: Self) -> Self:
        """Concatenate each row with the corresponding rows of ``others``."""
        bounds = sum((other.bounds for other in others), self.bounds)
        values = np.empty(bounds[-1], self.values.dtype)
        starts = bounds[:-1]
        for part in (self, *others):
            values[ranges(starts, part.lengths())] = part.values
            starts = starts + part.lengths()
        return type(self)(values, bounds)
