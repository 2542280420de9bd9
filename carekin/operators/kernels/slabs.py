"""A block format for sparse-dense matrix multiplication without sorting or scattering.

A block is a stack of small dense matrices: ``targets[n, rows]``, ``sources[n, columns]`` and
``weights[n, rows, columns]``. Columns used by many rows of a tile form one wide dense panel. The
remainder of each row is its own matrix, stacked with others of similar length. If a block is mostly
zero, only its nonzero weights are stored, with their flat indices in ``places``.
"""

from operator import itemgetter

import numpy as np
import pyarrow as pa

from carekin.operators.kernels.ragged import run_slices

MATRIX_BLOCK_SCHEMA = "cells BIGINT, stacked BIGINT, targets BINARY, sources BINARY, weights BINARY, places BINARY"
TILE_TARGETS = 256
TILE_SOURCES = 16_384
_DENSITY_THRESHOLD = 1 / 32
# Split dense panels into chunks of this many columns so they fit in the CPU cache.
_PANEL_WIDTH = 512
_CELLS_AT_ONCE = 1 << 16
_FIELD_DTYPES = {"targets": np.int32, "sources": np.int32, "weights": np.float64}


def build_matrix_blocks(targets, sources, weights):
    """Yield the matrix blocks for a tile's entries. Duplicate entries for a cell are summed."""
    (rows, row_idx, _), (columns, column_idx, column_counts) = _factorize(
        targets
    ), _factorize(sources)
    is_dense_column = column_counts > len(rows) * _DENSITY_THRESHOLD
    is_dense_entry = is_dense_column[column_idx]
    width = np.count_nonzero(is_dense_column)
    if width:
        cells = (
            row_idx[is_dense_entry] * width
            + np.cumsum(is_dense_column)[column_idx[is_dense_entry]]
            - 1
        )
        panel = np.bincount(cells, weights[is_dense_entry], len(rows) * width).reshape(
            1, -1, width
        )
        for chunk in run_slices(np.arange(width) // _PANEL_WIDTH):
            yield rows[None], columns[None, is_dense_column][:, chunk], panel[
                :, :, chunk
            ]

    sparse_entries = np.flatnonzero(~is_dense_entry)[
        np.lexsort((column_idx[~is_dense_entry], row_idx[~is_dense_entry]))
    ]
    lengths = np.bincount(row_idx[sparse_entries], minlength=len(rows))
    starts = np.cumsum(lengths) - lengths
    buckets = np.ceil(3 * np.log2(lengths + 1))
    for bucket in np.unique(buckets[lengths > 0]):
        bucket_rows = np.flatnonzero(buckets == bucket)[:, None]
        offsets = np.arange(lengths[bucket_rows].max())
        entries = sparse_entries.take(starts[bucket_rows] + offsets, mode="clip")
        yield rows[bucket_rows], sources[entries], (
            weights[entries] * (offsets < lengths[bucket_rows])
        )[:, None]


def product(blocks, matrix, height):
    result = np.zeros((height, matrix.shape[1]))
    for targets, sources, weights in blocks:
        chunk_size = _CELLS_AT_ONCE // (sources.shape[1] * matrix.shape[1]) + 1
        for start in range(0, len(targets), chunk_size):
            chunk = slice(start, start + chunk_size)
            result[targets[chunk]] += weights[chunk] @ matrix.take(
                sources[chunk], axis=0
            )
    return result


def pack(entries):
    """Serialize a tile's ``target``, ``source`` and ``weight`` entries as one row per block."""
    blocks = list(
        build_matrix_blocks(
            *(entries[name].to_numpy() for name in ("target", "source", "weight"))
        )
    )
    columns = {
        "cells": [w.size for *_, w in blocks],
        "stacked": [len(w) for *_, w in blocks],
    }
    for name, buffers in zip(
        [*_FIELD_DTYPES, "places"], zip(*(_serialize_block(*block) for block in blocks))
    ):
        columns[name] = pa.array(buffers, pa.binary())
    return pa.table(columns)


def unpack(batches):
    """Yield the blocks in ``MATRIX_BLOCK_SCHEMA`` rows, skipping rows that hold no block.

    Arrays are zero-copy views, except for sparsely stored weights, which are expanded.
    """
    for batch in batches:
        for row, num_matrices in filter(
            itemgetter(1), enumerate(batch["stacked"].to_pylist())
        ):
            arrays = (
                np.frombuffer(batch[name][row].as_buffer(), _FIELD_DTYPES[name])
                for name in _FIELD_DTYPES
            )
            targets, sources, weights = arrays
            if (nonzero_indices := batch["places"][row]).is_valid:
                nonzero_weights = weights
                weights = np.zeros(batch["cells"][row].as_py())
                weights[np.frombuffer(nonzero_indices.as_buffer(), np.int32)] = (
                    nonzero_weights
                )
            targets = targets.reshape(num_matrices, -1)
            sources = sources.reshape(num_matrices, -1)
            yield targets, sources, weights.reshape(*targets.shape, -1)


def _factorize(values):
    """Return the distinct values, each input value's index among them, and their counts."""
    if not len(values) or np.ptp(values) > 4 * len(values):
        return np.unique(values, return_inverse=True, return_counts=True)
    counts = np.bincount(offsets := values - values.min())
    codes = np.cumsum(counts > 0, dtype=np.int32) - 1
    return np.flatnonzero(counts) + values.min(), codes[offsets], counts[counts > 0]


def _serialize_block(targets, sources, weights):
    nonzero_indices = np.flatnonzero(weights).astype(np.int32)
    is_sparse = 2 * len(nonzero_indices) < weights.size
    arrays = targets, sources, weights.take(nonzero_indices) if is_sparse else weights
    buffers = (
        array.astype(dtype).tobytes()
        for array, dtype in zip(arrays, _FIELD_DTYPES.values())
    )
    return *buffers, nonzero_indices.tobytes() if is_sparse else None
