"""Row-wise top-k selection whose cost does not grow with the number of ties."""

import numpy as np


def nine_digits(values):
    """Round non-negative values to nine significant digits."""
    scale = 10.0 ** (8 - np.floor(np.log10(values.clip(min=1e-292))))
    return np.rint(values * scale) / scale


def largest(values, k, key=np.copy):
    """Return the row and column indices of each row's ``k`` largest positive values.

    Ties go to the lower column. Values are compared by ``key``, which must be monotonically
    non-decreasing and return a new array.
    """
    height, width = values.shape
    block_size = max(int((width / k) ** 0.5), 1)
    # The top k values lie in the k blocks of adjacent columns with the largest maxima.
    maxima = np.maximum.reduceat(values, np.arange(0, width, block_size), axis=1)
    top_blocks = np.sort(_top_k_indices(key(maxima), k))
    columns = (top_blocks[:, :, None] * block_size + np.arange(block_size)).reshape(
        height, -1
    )
    candidates = np.take_along_axis(values, columns.clip(max=width - 1), 1) * (
        columns < width
    )
    top_indices = _top_k_indices(key(candidates), k)
    row, rank = np.nonzero(np.take_along_axis(candidates, top_indices, 1) > 0)
    return row, columns[row, top_indices[row, rank]]


def _top_k_indices(values, k):
    """Return each row's top ``k`` column indices, lower first on ties. Overwrites ``values``."""
    rows = np.arange(len(values))
    top_indices = np.empty((len(values), min(k, values.shape[1])), np.intp)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = values.argmax(axis=1)
        values[rows, top_indices[:, rank]] = -1
    return top_indices
