"""b-bit MinHash (Li and Koenig, WWW 2010): signatures, LSH bands and tiled similarity search."""

import hashlib
import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from carekin.llm.kernels.arrays import (
    sizes_to_bounds,
    distinct,
    expand_groups,
    lists,
    pack_binary,
    find_run_bounds,
    to_struct_array,
    unpack_binary,
    rebatch_by_key,
)
from carekin.llm.kernels.hashing import mix_hash
from carekin.llm.kernels.shingles import build_shingle_sets
from carekin.llm.kernels.signature_tree import BOTH

NUM_HASHES = 320
PAIR_BATCH_SIZE = 1 << 16
_MULTIPLIERS = (
    mix_hash(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)


class MinHashScheme:
    """MinHash signatures and LSH candidate filtering, keeping ``bits`` bits of each hash.

    For a pair exactly at the threshold, ``miss_rate`` bounds both the probability of sharing no
    band and the probability of an estimate below ``least_estimate``. The band length is the largest
    that satisfies this bound.
    """

    def __init__(self, shingle_words, threshold, bits, miss_rate):
        self.shingle_words = shingle_words
        self.threshold = threshold
        self.bits = bits
        self.chance = 2.0**-bits
        for self.band_length in range(NUM_HASHES, 0, -1):
            band_miss_prob = 1 - float(threshold) ** self.band_length
            valid_band_counts = (
                n
                for n in range(NUM_HASHES // self.band_length + 1)
                if band_miss_prob**n <= miss_rate
            )
            if num_bands := next(valid_band_counts, 0):
                break
        else:
            raise ValueError(
                f"{NUM_HASHES} hashes can't hold this miss rate at so low a threshold"
            )
        self.bands = num_bands

        p_match = self.chance + (1 - self.chance) * float(threshold)
        counts = range(NUM_HASHES + 1)
        pmf = (
            math.comb(NUM_HASHES, n) * p_match**n * (1 - p_match) ** (NUM_HASHES - n)
            for n in counts
        )
        self.least_estimate = self._corrected(
            sum(p <= miss_rate for p in accumulate(pmf))
        )

    def profiles(self, texts):
        """Return the size, digest, packed ``signature`` and band keys of each text's shingles."""
        sets = build_shingle_sets(texts, self.shingle_words)
        minhashes = _compute_minhashes(sets)
        row_bounds = np.arange(len(sets) + 1)
        banded = minhashes[:, : self.bands * self.band_length].reshape(
            -1, self.band_length
        )
        bit_planes = [
            np.packbits((minhashes >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return to_struct_array(
            size=pa.array(map(len, sets), pa.int32()),
            digest=[
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            signature=pack_binary(
                np.hstack(bit_planes).ravel(),
                row_bounds * (self.bits * NUM_HASHES // 8),
            ),
            bands=lists(banded.sum(axis=1), row_bounds * self.bands),
        )

    def whole_sets(self, texts):
        sets = build_shingle_sets(texts, self.shingle_words)
        return pack_binary(np.concatenate(sets), sizes_to_bounds(list(map(len, sets))))

    def estimate(self, signatures, other_signatures):
        """Estimate Jaccard similarity from matching hashes, corrected for chance collisions."""
        mismatches = np.bitwise_or.reduce(signatures ^ other_signatures)
        return self._corrected(
            NUM_HASHES - np.bitwise_count(mismatches).sum(axis=0, dtype=np.int16)
        )

    def unpack(self, signatures):
        """Unpack an Arrow column of signatures into 64-bit words, indexed by bit, word and row."""
        words, _ = unpack_binary(signatures, np.uint64)
        return words.reshape(len(signatures), self.bits, -1).transpose(1, 2, 0).copy()

    def visits(self, batches):
        """Yield the cells with a candidate match for each member. Input is sorted by tile, side."""
        for rows in rebatch_by_key(batches, "tile"):
            tile, side, size, label = _columns_to_numpy(
                rows, "tile", "side", "size", "label"
            )
            signatures = self.unpack(rows["signature"])
            cells, cell_idx = np.unique(rows["cell"].to_numpy(), return_inverse=True)
            pair_starts = np.where(
                side == BOTH, np.arange(len(side)) + 1, _find_run_ends(tile, side)
            )
            match_keys = np.empty(0, np.int64)
            for left, right in _iter_pair_batches(pair_starts, _find_run_ends(tile)):
                sizes = size[left], size[right]
                eligible = (label[left] != label[right]) & self._reach(
                    np.minimum(*sizes), *sizes
                )
                left, right = left[eligible], right[eligible]
                estimates = self.estimate(
                    signatures.take(left, 2), signatures.take(right, 2)
                )
                left, right = (
                    indices[estimates >= self.least_estimate]
                    for indices in (left, right)
                )
                symmetric_keys = (
                    np.append(left, right) * len(cells)
                    + cell_idx[np.append(right, left)]
                )
                match_keys = distinct(np.append(match_keys, symmetric_keys))
            row_idx, target_cell_idx = np.divmod(match_keys, len(cells))
            matched_rows = rows.select(["member", "label", "cell"]).take(row_idx)
            yield matched_rows.append_column(
                "visited", pa.array(cells[target_cell_idx])
            )

    def links(self, batches):
        """Yield verified edges between labels, from full shingle sets sorted by ``meeting``."""
        for rows in rebatch_by_key(batches, "meeting"):
            group_key, cell, label = _columns_to_numpy(rows, "meeting", "cell", "label")
            signatures = self.unpack(rows["signature"])
            edges = []
            shingles, bounds = unpack_binary(rows["shingles"], np.int64)
            for start, end in pairwise(find_run_bounds(group_key).tolist()):
                sets = shingles[bounds[start] : bounds[end]], np.diff(
                    bounds[start : end + 1]
                )
                group_columns = (
                    cell[start:end],
                    label[start:end].copy(),
                    signatures[..., start:end],
                )
                edges += self._spanning_links(*sets, *group_columns)
            src, dst = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": src, "b": dst})

    def _spanning_links(self, shingles, sizes, cells, labels, signatures):
        """Yield a spanning forest of the similar sets, skipping pairs already connected."""
        bitmaps = _build_bitmaps(shingles, sizes)
        is_single_cell = (cells == cells[0]).all()
        for i in range(1, len(sizes)):
            eligible = (labels[:i] != labels[i]) & (
                is_single_cell | (cells[:i] != cells[i])
            )
            if not len(candidates := np.flatnonzero(eligible)):
                continue
            estimates = self.estimate(
                signatures[..., i, None], signatures[..., candidates]
            )
            candidates = candidates[estimates >= self.least_estimate]
            overlap = np.bitwise_count(bitmaps[i] & bitmaps[candidates]).sum(
                axis=1, dtype=np.int64
            )
            matched_labels = np.unique(
                labels[candidates[self._reach(overlap, sizes[i], sizes[candidates])]]
            )
            yield from ((labels[i], label) for label in matched_labels)
            labels[np.isin(labels, matched_labels)] = labels[i]

    def _reach(self, overlap, size, other_size):
        overlap = overlap.astype(np.int64)
        union = size - overlap + other_size
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _corrected(self, num_matches):
        return (num_matches / NUM_HASHES - self.chance) / (1 - self.chance)


def _compute_minhashes(sets):
    """Return MinHash values mixed to 64 bits, with a row per set and a column per hash function."""
    bounds = sizes_to_bounds(list(map(len, sets)))
    # An empty set reads a value from the next set, or the trailing zero. Its hashes are never used.
    shingles = np.append(np.concatenate(sets), 0).astype(np.uint32)
    minhashes = np.empty((NUM_HASHES, len(bounds)), np.uint32)
    hashed = np.empty_like(shingles)
    for row, multiplier in zip(minhashes, _MULTIPLIERS):
        np.minimum.reduceat(np.multiply(shingles, multiplier, hashed), bounds, out=row)
    return mix_hash(minhashes.T[:-1] | np.arange(NUM_HASHES, dtype=np.uint64) << 32)


def _build_bitmaps(shingles, sizes):
    """Encode each set as a bitmap over the shingles that occur in at least two sets."""
    _, shingle_ids, doc_freq = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    columns = sizes_to_bounds(doc_freq > 1)
    is_shared = doc_freq[shingle_ids] > 1
    set_idx = expand_groups(sizes)[0][is_shared]
    bit = columns[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(sizes), columns[-1] // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (set_idx, bit >> 6), (1 << (bit & 63)).view(np.uint64))
    return bitmaps


def _iter_pair_batches(starts, ends):
    """Yield index pairs ``(i, j)`` with ``starts[i] <= j < ends[i]``, in bounded batches."""
    counts = ends - starts
    for start, end in pairwise(
        find_run_bounds(np.cumsum(counts) // PAIR_BATCH_SIZE).tolist()
    ):
        row, offset = expand_groups(counts[start:end])
        yield start + row, starts[start + row] + offset


def _find_run_ends(*columns):
    bounds = find_run_bounds(*columns)
    return np.repeat(bounds[1:], np.diff(bounds))


def _columns_to_numpy(rows, *names):
    return [rows[name].to_numpy() for name in names]
