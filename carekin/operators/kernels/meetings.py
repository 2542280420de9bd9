"""Bitmap filtering of Jaccard candidate pairs within one feature's long posting list."""

import numpy as np
import pyarrow as pa

from carekin.operators.kernels.ragged import run_slices

PAIR_SCHEMA = "person_id BIGINT, other_person_id BIGINT, size INT, other_size INT"
_PROBE_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 1 << 15
# Pairs are prefiltered on bitmaps XOR-folded to this many words, then checked on the full bitmaps.
_FOLDED_WORDS = 2


def generate_candidate_pairs(table, threshold):
    """Return one tile's candidate pairs that have different labels and aren't both in the core.

    A tile joins the postings of ``part`` ``low`` with those of ``high``. The larger set comes first
    in each pair.
    """
    columns = "person_id", "size", "rest", "hidden", "label", "in_core", "part"
    ids, size, suffix_size, collisions, label, in_core, part = (
        table[name].to_numpy() for name in columns
    )
    words = [
        table[name].to_numpy().view("u8")
        for name in table.column_names
        if "word_" in name
    ]
    width = min(_FOLDED_WORDS, len(words))
    folded = [np.bitwise_xor.reduce(words[n::width]) for n in range(width)]
    is_diagonal = table["low"][0] == table["high"][0]
    pair_batches = [np.empty((2, 0), np.intp)]

    # The overlap must reach this fraction of the pair's combined size, from the suffixes alone.
    min_overlap_ratio = threshold / (1 + threshold) * (1 - 1e-7)
    max_partner_size = suffix_size / min_overlap_ratio - size
    slack = suffix_size - 2 * min_overlap_ratio * size
    indexed = np.flatnonzero(slack >= 0)
    bucket_key = (np.ceil(8 * suffix_size / size) * 2 + in_core) * 2 + (part == part[0])
    order = np.lexsort((size, bucket_key))
    for bucket in (order[rows] for rows in run_slices(bucket_key[order])):
        first = bucket[0]
        part_mask = is_diagonal | (part[indexed] != part[first])
        eligible = indexed[part_mask & ~(in_core[indexed] & in_core[first])]
        lower_bounds = size[eligible]
        upper_bounds = max_partner_size[eligible]
        for probes in np.array_split(bucket, -(-len(bucket) // _PROBE_BATCH_SIZE)):
            max_size = np.minimum(size[probes], max_partner_size[probes]).max()
            candidates = eligible[
                (lower_bounds <= max_size) & (upper_bounds >= size[probes[0]])
            ]
            for a, b in _filter_by_hamming_distance(probes, candidates, folded, slack):
                max_overlap = np.minimum(collisions[a], collisions[b])
                for word in words:
                    max_overlap += np.bitwise_count(word[a] & word[b])
                mask = (size[a] > size[b]) | (size[a] == size[b]) & (ids[a] > ids[b])
                mask &= max_overlap / (size[a] + size[b] - max_overlap) >= threshold
                mask &= label[a] != label[b]
                pair_batches.append([a[mask], b[mask]])
    pairs = np.hstack(pair_batches)
    return pa.table([*ids[pairs], *size[pairs]], PAIR_SCHEMA.split()[::2])


def _filter_by_hamming_distance(probes, candidates, words, slack):
    """Return the pairs whose Hamming distance over ``words`` is within their combined ``slack``."""
    batch_size = _PAIR_BATCH_SIZE // len(probes)
    pair_batches = []
    probe_slack = np.floor(slack[probes, None]).astype(np.int32)
    for start in range(0, len(candidates), batch_size):
        batch = candidates[start : start + batch_size]
        distances = sum(
            np.bitwise_count(word[probes, None] ^ word[batch]) for word in words
        )
        match_idx = np.flatnonzero(
            distances <= probe_slack + np.ceil(slack[batch]).astype(np.int32)
        )
        if len(match_idx):
            pair_batches.append(
                [probes[match_idx // len(batch)], batch[match_idx % len(batch)]]
            )
    return [np.hstack(pair_batches)] if pair_batches else []
