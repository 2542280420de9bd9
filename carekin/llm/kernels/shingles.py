"""Shingle sets, and the sketches, prefixes and signatures that the similarity join uses."""

import hashlib
import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carekin.llm.kernels.arrays import (
    sizes_to_bounds,
    distinct,
    lists,
    pack_binary,
    to_struct_array,
)
from carekin.llm.kernels.hashing import rolling_fingerprints
from carekin.llm.kernels.words import TokenizedTexts, iter_text_slices

SKETCH_COUNTERS = 1 << 19
SIGNATURE_BITS = 4096
# Extend the minimum prefix by one extra shingle per this many shingles in the set.
SHINGLES_PER_SPARE = 25


def build_shingle_sets(texts, n):
    """Return each text's sorted, distinct ``n``-word shingle hashes. Shorter texts hash whole."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    shingles = rolling_fingerprints(words.hashes, n).view(np.int64)
    return [
        (
            distinct(shingles[start : end - n + 1])
            if end - start >= n
            else rolling_fingerprints(
                words.hashes[start:end], max(end - start, 1)
            ).view(np.int64)
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def count_shingles(batches, n):
    """Build a sketch whose counters are upper bounds on each shingle's document frequency."""
    sketch = np.zeros(SKETCH_COUNTERS, np.int64)
    for texts in iter_text_slices(batches):
        np.add.at(
            sketch,
            np.concatenate(build_shingle_sets(texts, n)) & (SKETCH_COUNTERS - 1),
            1,
        )
    return sketch


def profiles(texts, n, threshold, sketch, common):
    """Return each set's size, digest and prefix of rarest shingles.

    ``n_rare`` is the number of prefix shingles whose estimated frequency is below ``common``.
    """
    sets = build_shingle_sets(texts, n)
    prefixes = []
    rare_counts = []
    for shingles in sets:
        size = len(shingles)
        counts = sketch[shingles & (SKETCH_COUNTERS - 1)]
        prefix_len = size - math.ceil(threshold * size) + 1 + size // SHINGLES_PER_SPARE
        rarest = np.argsort(counts, kind="stable")[:prefix_len]
        prefixes.append(shingles[rarest])
        rare_counts.append(np.count_nonzero(counts[rarest] < common))
    return to_struct_array(
        size=pa.array(map(len, sets), pa.int32()),
        digest=[
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ],
        prefix=_to_list_array(prefixes),
        n_rare=pa.array(rare_counts, pa.int32()),
    )


def signed_sets(texts, n):
    """Return each full shingle set and its signature, a bitmap with one bit set per shingle."""
    sets = build_shingle_sets(texts, n)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    bits = set_ids * SIGNATURE_BITS + (
        np.concatenate(sets) >> 32 & (SIGNATURE_BITS - 1)
    )
    signatures = np.zeros(len(sets) * SIGNATURE_BITS // 64, np.int64)
    np.bitwise_or.at(signatures, bits >> 6, 1 << (bits & 63))
    bounds = np.arange(len(sets) + 1) * (SIGNATURE_BITS // 64)
    return to_struct_array(
        shingles=_to_list_array(sets), signature=pack_binary(signatures, bounds)
    )


def _to_list_array(arrays):
    return lists(np.concatenate(arrays), sizes_to_bounds(list(map(len, arrays))))
