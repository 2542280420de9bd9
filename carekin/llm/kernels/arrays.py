"""Helpers for ragged arrays stored as flat values and offsets (``bounds``), and Arrow interop."""

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes):
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes):
    """Return each element's group index and position within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_bounds(sizes)[group_ids]


def find_run_bounds(*columns):
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values):
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return values[find_run_bounds(values)[:-1]]


def sums(values, bounds):
    """Sum the integer or boolean values in each group defined by ``bounds``."""
    return np.diff(sizes_to_bounds(values)[bounds])


def covered(starts, ends, length):
    """Return a boolean mask of size ``length`` marking positions inside at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def lists(values, bounds):
    """Build one Arrow list per group, viewing uint64 as int64 since Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_binary(values, bounds):
    """Pack each group's raw bytes into one binary value, which Spark transfers without parsing."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary(column, dtype):
    """Return the flat values and offsets of a string or binary column, which must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_struct_array(**columns):
    return pa.record_batch(columns).to_struct_array()


def rebatch_by_key(batches, key):
    """Rebatch input sorted by ``key`` so that no key spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        if rows.num_rows:
            last_key_start = find_run_bounds(rows[key].to_numpy())[-2]
            pending = [rows.slice(last_key_start)]
            if last_key_start:
                yield rows.slice(0, last_key_start)
    yield from pending
