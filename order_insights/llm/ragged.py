"""Ragged arrays stored as flat values and offsets: list ``i`` is ``bounds[i]:bounds[i + 1]``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive lists with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def chunk_lists(bounds: np.ndarray, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each list by ``chunk_size``, returning the chunk bounds and per-list chunk counts."""
    n_chunks = -(-np.diff(bounds) // chunk_size)
    starts = np.repeat(bounds[:-1], n_chunks) + concat_ranges(0, n_chunks) * chunk_size
    return np.append(starts, bounds[-1]), n_chunks


def sum_lists(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return totals


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
