"""64-bit hashing of byte ranges and hash sequences, and a Bloom filter over those hashes."""

import numpy as np

from carekin.llm.kernels.arrays import sizes_to_bounds, expand_groups

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mix_hash(values):
    values = (values ^ (values >> 30)) * MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ranges(data, starts, ends):
    """Hash each byte range of ``data``, eight bytes at a time. Ranges must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    range_idx, chunk_idx = expand_groups(chunk_counts)
    offsets = starts[range_idx] + 8 * chunk_idx
    excess_bits = 8 * np.maximum(offsets + 8 - ends[range_idx], 0)
    salt = (lengths[range_idx] << 32 | chunk_idx).view(np.uint64)
    chunk_hashes = mix_hash(
        (uint64_view[offsets] << excess_bits.view(np.uint64)) ^ mix_hash(salt)
    )
    return np.add.reduceat(chunk_hashes, sizes_to_bounds(chunk_counts)[:-1])


def rolling_fingerprints(hashes, n):
    """Return the Karp-Rabin fingerprint of each window of ``n`` hashes, in O(1) per window."""
    if len(hashes) < n:
        return hashes[:0]
    powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes) - n + 1, pow(GOLDEN_RATIO_64, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix_hash((prefix_sums[n:] - prefix_sums[:-n]) * inverses)


class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes.

    A hash's low bits select a 64-bit cell, and the six bits at each offset in ``SHIFTS`` select
    one bit within that cell.
    """

    SHIFTS = 40, 46, 52, 58

    def __init__(self, cells):
        self.cells = cells

    def may_hold(self, hashes):
        cell = self.cells[(hashes & (len(self.cells) - 1)).view(np.int64)]
        all_bits_set = np.ones(len(hashes), np.uint64)
        for shift in self.SHIFTS:
            all_bits_set &= cell >> ((hashes >> shift) & 63)
        return all_bits_set.astype(bool)
