"""NumPy and Arrow array helpers for code that runs on executors."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return zero-based positions within consecutive groups, e.g. sizes [2, 3] give [0, 1, 0, 1, 2]."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_lengths(*columns: np.ndarray) -> np.ndarray:
    """Return the length of each run of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.diff(np.flatnonzero(is_boundary))


def unflatten_like(template: pa.ListArray, elements: pa.Array) -> pa.ListArray:
    """Build a list array from ``elements`` with the same list lengths and null mask as ``template``."""
    end_offsets = np.cumsum(template.value_lengths().fill_null(0).to_numpy())
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, end_offsets), pa.int32()),
        elements,
        mask=template.is_null(),
    )
