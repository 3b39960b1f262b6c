"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(sizes))[range_indices],
    )


def iter_run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows that are equal in all ``columns``."""
    if len(columns[0]):
        is_boundary = np.logical_or.reduce(
            [column[1:] != column[:-1] for column in columns]
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(columns[0])]
        ):
            yield slice(start, stop)


def iter_block_slices(texts: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Batch whole, non-null texts into slices that exceed ``block_bytes`` by less than one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    return iter_run_slices((np.cumsum(sizes) - sizes) // block_bytes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run, as defined by ``iter_run_slices``."""
    is_run_start = np.ones(len(columns[0]), np.bool_)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def to_list_array(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into an Arrow list array at the offsets in ``starts``."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def flatten_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into parallel arrays of parent list indices and values."""
    sizes = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes), pc.list_flatten(lists).to_numpy()
