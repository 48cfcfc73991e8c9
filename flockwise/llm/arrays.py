"""NumPy helpers for ragged arrays: many short sequences stored as one flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent sequence for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    flat = np.repeat(starts - offsets[:-1], lengths)
    flat += np.arange(offsets[-1])
    return flat


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Reduce each sequence to a scalar with ``ufunc``. Empty sequences reduce to 0."""
    reduced = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return reduced


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totaling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > max_ends[:-1]
    return starts[gaps[:-1]], max_ends[gaps[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with a bijective 64-bit mixer. The constants come from the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def flat_bytes(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def binary_column(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary column from ``data`` and value offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat_fields(column: pa.Array, *names: str) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column, returning each struct's row index followed by the named fields."""
    structs = column.flatten()
    return parent_indices(column.value_lengths().fill_null(0).to_numpy()), *(
        structs.field(n).to_numpy() for n in names
    )


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(value in byte_set for value in range(256))), bool
    )
