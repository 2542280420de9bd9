"""Helpers for variable-length groups stored contiguously in flat arrays or Arrow batches."""

from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np


def ranges(ends, lengths):
    """Return the concatenated indices of the ranges with the given exclusive ends and lengths."""
    return np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths)


def run_slices(values):
    """Return a slice for each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return [
        slice(*bounds)
        for bounds in pairwise([0, *boundaries.tolist(), len(values)])
        if len(values)
    ]


def positions_in_runs(values):
    """Return each value's 0-based position in its run of equal values. Input must be sorted."""
    return np.arange(len(values)) - np.searchsorted(values, values)


def split_batches_by_key(batches, key):
    """Yield the key value and an iterator of batches for each run of rows with the same ``key``."""

    def iter_keyed_slices():
        for batch in batches:
            keys = batch[key].to_numpy()
            yield from ((keys[rows.start], batch[rows]) for rows in run_slices(keys))

    for value, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)
