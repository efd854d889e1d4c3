"""Ragged arrays stored as flat values and offsets, for vectorized processing of row blocks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """Ragged array where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    Offsets start at 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Ragged:
        return cls(values, np.append(0, np.cumsum(sizes, dtype=np.int64)))

    @classmethod
    def from_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Ragged:
        """Build from an Arrow list column, which must not contain null lists."""
        sizes = np.asarray(pc.list_value_length(lists))
        return cls.from_sizes(np.asarray(pc.list_flatten(lists)), sizes)

    @classmethod
    def from_strings(cls, strings: pa.Array) -> Ragged:
        """Return a zero-copy view of the bytes of each string or binary value."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        if not len(strings):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def places(self) -> np.ndarray:
        """Return each value's position within its list."""
        return np.arange(self.offsets[-1]) - np.repeat(self.starts, self.sizes)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Sum ``data`` per list; it must have one element or row per value."""
        dtype = data.dtype if data.dtype.kind == "f" else np.int64
        totals = np.zeros((len(self), *data.shape[1:]), dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(
            data, self.starts[is_nonempty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values in each list by a boolean ``mask``."""
        return Ragged.from_sizes(self.values[mask], self.sums(mask))

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the lists at ``indices``, in that order."""
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Ragged.from_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def joined(self, indices: Ragged) -> Ragged:
        """Concatenate the lists referenced by each row of ``indices``."""
        selected = self.take(indices.values)
        return Ragged(selected.values, selected.offsets[indices.offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    indices = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indices += np.arange(len(indices))
    return indices


def split_runs(values: np.ndarray) -> Ragged:
    """Split ``values`` into runs of consecutive equal elements."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return Ragged(values, np.flatnonzero(is_boundary))
