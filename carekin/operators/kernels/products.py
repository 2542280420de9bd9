"""Conversions between NumPy matrices and Arrow list arrays, with one list per matrix row."""

import numpy as np
import pyarrow as pa


def to_list_array(matrix):
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(list_array, width):
    return list_array.flatten().to_numpy().reshape(-1, width)
