"""NumPy helpers for ragged arrays: texts or other sequences stored in one contiguous array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_CHUNK_SIZE = 2**18


class RaggedArray(NamedTuple):
    """Variable-length sequences, where sequence ``n`` is ``data[bounds[n]:bounds[n + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def to_binary(self) -> pa.Array:
        """Convert byte sequences to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert numeric sequences to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.data)


def ragged_from_strings(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert Arrow strings or binaries to a ragged byte array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def ragged_from_lists(lists: pa.Array) -> RaggedArray:
    """Convert a numeric Arrow list array to a ragged array, treating nulls as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return RaggedArray(lists.flatten().to_numpy(), lengths_to_bounds(lengths))


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to cumulative offsets starting at 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges, given by start and length, into one flat array of indices."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first entry is True."""
    is_changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_changed[1:])
    return is_changed


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of equal integers."""
    starts = np.flatnonzero(changes(values)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield int(values[start]), slice(start, end)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def iter_chunk_slices(n: int, size: int = _CHUNK_SIZE) -> Iterator[slice]:
    """Yield slices covering ``n`` items in chunks, to keep temporary arrays small."""
    return (slice(start, min(start + size, n)) for start in range(0, n, size))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each full sliding window of ``width`` values by window doubling."""
    minima = np.empty(max(0, len(values) - width + 1), values.dtype)
    for chunk in iter_chunk_slices(len(minima)):
        chunk_mins = values[chunk.start : chunk.stop + width - 1]
        span = 1
        while span < width:
            step = min(span, width - span)
            chunk_mins = np.minimum(chunk_mins[:-step], chunk_mins[step:])
            span = span + step
        minima[chunk] = chunk_mins
    return minima


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_byte_strings(byte_strings: Iterable[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64)


def iter_byte_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    """Yield the given ranges of ``data`` lazily, since they may overlap heavily."""
    return (data[start:end] for start, end in zip(memoryview(starts), memoryview(ends)))


def find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with its connected component's first row, or -1 if isolated."""
    row_roots, column_roots = (np.full(n, -1) for n in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            columns = adjacency[rows].any(axis=0) & (column_roots < 0)
            row_roots[rows] = column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots
