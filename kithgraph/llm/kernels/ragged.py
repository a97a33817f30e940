"""Helpers for ragged arrays: variable-length lists stored as a flat array plus the bounds (offsets) of each list."""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert list lengths to bounds, so that list ``i`` is ``flat[bounds[i]:bounds[i + 1]]``."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for every element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def parent_indices_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each of the given positions in the flat array."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for all pairs."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to zero."""
    is_nonempty = bounds[1:] > bounds[:-1]
    nonempty_sums = np.add.reduceat(values, bounds[:-1][is_nonempty], axis=0)
    totals = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    totals[is_nonempty] = nonempty_sums
    return totals


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Wrap the flat values as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
