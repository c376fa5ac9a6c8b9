"""Helpers for variable-length segments in flat NumPy arrays, as Arrow stores strings and lists."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. The segments must cover all of ``values``."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most their last element."""
    _, starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def sliding_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-copy view with one row per sliding window of ``width`` values."""
    if len(values) < width:
        return np.empty((0, width), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, width)


def factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode the rows of a matrix, with codes from 0 in order of first appearance."""
    rows = np.ascontiguousarray(rows)
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    packed = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.reshape(-1))]
    )
    return pc.dictionary_encode(packed).indices.to_numpy()


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
