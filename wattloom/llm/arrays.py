"""NumPy views of Arrow columns, for vectorized processing of text batches within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from the elements of a list column. Nulls become empty rows."""
        sizes = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same row bounds and the given values."""
        return RaggedArray(values, self.bounds)

    def reduce(
        self, operation: np.ufunc = np.add, dtype: type | None = None
    ) -> np.ndarray:
        """Reduce each row with ``operation`` (sum by default). Empty rows reduce to zero."""
        non_empty = self.sizes > 0
        reduced = operation.reduceat(
            self.values, self.bounds[:-1][non_empty], dtype=dtype
        )
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        sizes = self.sizes[indices]
        return RaggedArray(
            self.values[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_bounds(sizes),
        )

    def joined(self, group_bounds: np.ndarray) -> RaggedArray:
        """Concatenate the rows between consecutive ``group_bounds`` into one row per group."""
        return RaggedArray(self.values, self.bounds[group_bounds])

    def prefixed(self, value: int) -> RaggedArray:
        return self._with(value, self.bounds[:-1])

    def suffixed(self, value: int) -> RaggedArray:
        return self._with(value, self.bounds[1:])

    def _with(self, value: int, positions: np.ndarray) -> RaggedArray:
        return RaggedArray(
            np.insert(self.values, positions, value),
            self.bounds + np.arange(len(self) + 1),
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self, null_mask: pa.Array | None = None) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values, mask=null_mask
        )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size pair."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``.

    A row that exceeds the limit gets its own slice.
    """
    bounds, start = sizes_to_bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def uniform(keys: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform sample in [0, 1) for each key and counter pair."""
    state = keys.astype(np.uint64) + counters.astype(np.uint64) * GOLDEN_RATIO_64
    return (mix64(state) >> np.uint64(11)) * 2.0**-53


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-byte window starting at each position, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(width + 8, np.uint8)))
    hashed_width = min(width, 8)
    uint64_windows = np.ndarray(len(data) + width, "<u8", padded, strides=(1,))
    hashes = mix64(uint64_windows & np.uint64(256**hashed_width - 1))
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        hashed_width += step
    return hashes[: len(data)]
