"""Bit-sliced exact overlap counting for thousands of queries at once, one bit **lane** per query.

Each feature has a bitmap of the queries that contain it. Summing the bitmaps of a candidate's
features, with one bit plane per binary digit, counts its overlap in every lane. Counters are biased
to overflow exactly when a pair scores above the query's threshold, and only those pairs are
extracted.
"""

import numpy as np
import pyarrow.compute as pc

from carekin.operators.kernels.ragged import run_slices

LANES = 2048
_SETS_AT_ONCE = 256
_ENTRIES_AT_ONCE = 1 << 18
# The overlap that sets of sizes a and b need to reach a given score, per similarity measure.
_OVERLAPS = {
    "Minimum": lambda score, a, b: score * np.minimum(a, b),
    "Jaccard": lambda score, a, b: score / (1 + score) * (a + b),
    "Cosine": lambda score, a, b: score * np.sqrt(a * b),
}


class QueryBatch:
    """Selected ``rows`` of ``feature_lists``, bucketed by size and encoded as ``keys`` indices."""

    def __init__(self, feature_lists, rows, keys):
        sizes = pc.list_value_length(feature_lists).to_numpy()
        rows = rows[np.argsort(sizes[rows])]
        self.sizes, size_idx = np.unique(sizes[rows].astype(float), return_inverse=True)
        self.digits = np.frexp(self.sizes)[1]
        self.groups = []
        for chunk in run_slices(
            np.cumsum(sizes[rows]) // max(_ENTRIES_AT_ONCE, len(keys))
        ):
            chunk_rows = rows[chunk]
            chunk_size_idx = size_idx[chunk]
            codes = pc.index_in(
                pc.list_flatten(feature_lists.take(chunk_rows)), keys
            ).to_numpy()
            offsets = np.append(0, np.cumsum(sizes[chunk_rows]))
            for bucket in run_slices(
                np.arange(len(chunk_rows)) // _SETS_AT_ONCE
                + self.digits[chunk_size_idx]
            ):
                mask = (
                    np.arange(sizes[chunk_rows[bucket][-1]])
                    < sizes[chunk_rows[bucket], None]
                )
                padded = np.full(
                    mask.shape, len(keys), np.min_scalar_type(len(keys)), "F"
                )
                padded[mask] = codes[offsets[bucket.start] : offsets[bucket.stop]]
                self.groups.append(
                    (chunk_rows[bucket], chunk_size_idx[bucket], padded.T)
                )


class BitmapIndex:
    """An inverted index of ``feature_lists``, with one bitmap for each of the ``keys`` in use."""

    def __init__(self, feature_lists, keys):
        sizes = pc.list_value_length(feature_lists).to_numpy()
        codes = (
            pc.index_in(pc.list_flatten(feature_lists), keys).fill_null(-1).to_numpy()
        )
        lane = np.arange(len(sizes)).repeat(sizes)[codes >= 0]
        codes = codes[codes >= 0]
        is_used = np.bincount(codes, minlength=len(keys) + 1) > 0
        self.sizes = sizes.astype(float)
        self.row_of = np.cumsum(is_used) * is_used
        self.held = _aligned_zeros(is_used.sum() + 1, -(-len(sizes) // 64))
        np.bitwise_or.at(
            self.held, (self.row_of[codes], lane >> 6), (1 << (lane & 63)).view("u8")
        )

    def above(self, batch, measure, thresholds):
        """Yield (lane, row, overlap) arrays for the pairs scoring above their lane's threshold."""
        overlap_cutoffs = _OVERLAPS[measure](
            thresholds, self.sizes, batch.sizes[:, None]
        ).astype(np.int32)
        is_feasible = (
            overlap_cutoffs < np.minimum(self.sizes, batch.sizes[:, None])
        ).any(axis=1)
        biases = ((1 << batch.digits[:, None]) - 1 - overlap_cutoffs).clip(min=0)
        biases = np.pad(biases, [(0, 0), (0, -len(thresholds) % 64)])
        biases = [
            np.packbits(biases & 1 << digit > 0, axis=1, bitorder="little").view(
                np.uint64
            )
            for digit in range(batch.digits.max(initial=0))
        ]
        scratch = _aligned_zeros(2 * len(biases) + 3, _SETS_AT_ONCE, self.held.shape[1])
        for rows, size_idx, codes in batch.groups:
            if not is_feasible[size_idx].any():
                continue
            buffer_pool, num_planes = [*scratch[:, : len(rows)]], batch.digits[
                size_idx[0]
            ]
            planes = [
                bias.take(size_idx, 0, buffer_pool.pop(), "clip")
                for bias in biases[:num_planes]
            ]
            overflow = _add_to_bit_planes(
                planes, self.held, self.row_of.take(codes), buffer_pool
            )
            if len(nonzero_idx := np.flatnonzero(overflow != 0)):
                word_idx, bit = _find_set_bits(nonzero_idx, overflow.take(nonzero_idx))
                excess = sum(
                    (plane.take(word_idx) >> bit & 1) << n
                    for n, plane in enumerate(planes)
                )
                row_idx, lane = np.divmod(word_idx * 64 + bit, 64 * overflow.shape[1])
                yield lane, rows[row_idx], overlap_cutoffs[
                    size_idx[row_idx], lane
                ] + 1.0 + excess


def _aligned_zeros(*shape):
    """Allocate a zeroed uint64 array, cache-line aligned for fast SIMD loads."""
    words = np.zeros(np.prod(shape) + 8, np.uint64)
    return words[-words.ctypes.data % 64 // 8 :][: np.prod(shape)].reshape(shape)


def _add_to_bit_planes(planes, bitmaps, bitmap_idx, buffer_pool):
    """Add the selected ``bitmaps`` to the counters in ``planes`` and return the overflow bits."""
    pending = [None] * len(planes)
    for rows in bitmap_idx:
        addend = bitmaps.take(rows, 0, buffer_pool.pop(), "clip")
        for digit, other in enumerate(pending):
            if other is None:
                pending[digit] = addend
                break
            _full_adder(planes[digit], addend, other)
            buffer_pool.append(other)
            pending[digit] = None
    carry = buffer_pool.pop()
    scratch = buffer_pool.pop()
    carry.fill(0)
    for plane, other in zip(planes, pending):
        if other is None:
            np.bitwise_and(plane, carry, scratch)
            plane ^= carry
            carry, scratch = scratch, carry
        else:
            _full_adder(plane, carry, other)
    return carry


def _full_adder(plane, a, b):
    """Add in place: ``plane`` receives the sum bit, ``a`` the carry, and ``b`` is overwritten."""
    b ^= a
    a ^= plane
    plane ^= b
    a |= b
    a ^= plane


def _find_set_bits(word_idx, words):
    """Return the word index and bit position of every set bit in ``words``."""
    set_bits = []
    while len(words):
        set_bits.append((word_idx, np.bitwise_count(~words & words - 1)))
        words = words & words - 1
        word_idx = word_idx[words > 0]
        words = words[words > 0]
    return map(np.concatenate, zip(*set_bits))
