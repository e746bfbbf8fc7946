"""Executor-side helpers for processing Arrow list columns as flat NumPy arrays."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flat(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into one NumPy array, preserving order."""
    return pc.list_flatten(lists).to_numpy()


def dictionary_encode(
    lists: pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each flattened element's row and dictionary indices."""
    elements = pc.list_flatten(lists)
    dictionary = pc.unique(elements).sort()
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).to_numpy()
    )
    return dictionary, row_indices, pc.index_in(elements, dictionary).to_numpy()


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``values`` as run values and start offsets, with a trailing end offset."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return values[starts], np.append(starts, len(values)).astype(np.int32)
