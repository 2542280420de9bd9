"""Kneser-Ney probabilities, computed from one bucket of n-gram counts at a time.

A token's probability is ``scale * (higher_order + p)``. Its context's bucket supplies the first two
terms, and ``p`` is the probability of its suffix (``ENDINGS``). The most frequent suffixes are
replicated to every task; tokens with any other suffix are shuffled to that suffix's bucket.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from carekin.llm.kernels import packets
from carekin.llm.kernels.ngrams import (
    NO_HUB,
    ENDINGS,
    GRAMS,
    NUM_HUBS,
    SUMS,
    TOKENS,
    hash_codes,
    levels,
)

MAX_ORDER = 5
# Rows: one for the suffixes following each hub, one for unigrams, and one per order for the other
# n-grams. Columns: the total count, then the number of n-grams with count 1, 2, 3, 4 and 5 or more.
COUNT_STATS_SHAPE = NUM_HUBS + MAX_ORDER, 6
# Fallback discounts for counts of 1, 2 and 3 or more, when there is too little data to estimate.
DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


def tally(batches):
    """Aggregate buckets of n-gram counts into a flattened ``COUNT_STATS_SHAPE`` array."""
    stats = np.zeros(COUNT_STATS_SHAPE, np.int64).ravel()
    for _, kind, records in packets.unpack_batches(batches):
        for part in levels(records)[0] if kind == GRAMS else [records]:
            rows = (
                np.full_like(part[0], NUM_HUBS + len(part) - 2)
                if kind == GRAMS
                else part[2]
            )
            row_offsets = rows.astype(np.int64) * COUNT_STATS_SHAPE[1]
            counts = part[0].astype(np.int64)
            np.add.at(stats, row_offsets, counts)
            np.add.at(stats, row_offsets + counts.clip(max=5), 1)
    return stats


def busiest_endings(batches):
    for bucket, kind, suffixes in packets.unpack_batches(batches):
        yield packets.to_packet_row(
            bucket, kind, suffixes[:, _is_locally_available(*suffixes[1:])]
        )


class SmoothingStats:
    """Global smoothing statistics, built from ``tally`` and ``busiest_endings`` of all buckets."""

    def __init__(self, count_stats, frequent_suffixes):
        count_stats = count_stats.reshape(COUNT_STATS_SHAPE)
        by_order = count_stats[NUM_HUBS:].copy()
        by_hub = count_stats[: NO_HUB + 1]
        by_order[1] += count_stats[:NUM_HUBS].sum(axis=0)
        self.discounts = np.array(
            [[0, *_estimate_discounts(row)] for row in by_order.tolist()]
        )
        self.hub_discounts = self.discounts[[1] * NUM_HUBS + [0]]
        self.totals = by_hub[:, 0]
        discount_mass = (by_hub * self.hub_discounts[:, [0, 1, 2, 3, 3, 3]]).sum(axis=1)
        self.backoffs = np.where(
            self.totals > 0, discount_mass / self.totals.clip(min=1), 1
        )
        self.unknown = self.backoffs[NO_HUB] / (by_hub[NO_HUB, 1:].sum() + 1)
        parts = (
            suffixes for _, _, suffixes in packets.unpack_batches(frequent_suffixes)
        )
        self.at_hand = packets.pack(np.hstack([_empty_suffixes(), *parts]))


def through_contexts(batches, layout, smoothing):
    """Yield packets of partial per-text scores (``SUMS``) and of tokens needing a suffix lookup."""
    local_suffixes = _SuffixStats(packets.unpack(smoothing.at_hand), smoothing)
    for _, contents in packets.group_by_bucket(batches):
        ngram_levels = []
        for kind, records in contents:
            if kind == GRAMS:
                ngram_levels = [
                    _NgramLevel(ngrams, smoothing) for ngrams in levels(records)[0]
                ]
                continue
            rows, token = records[:2]
            scale, higher_order = np.ones(len(rows)), np.zeros(len(rows))
            for discounted_prob, backoff in (
                level.terms(records[1:]) for level in ngram_levels
            ):
                scale, higher_order = (
                    scale * backoff,
                    (higher_order + discounted_prob) / backoff,
                )
            hub = (
                np.minimum(records[2], NO_HUB)
                if layout.order > 1
                else np.full_like(token, NO_HUB)
            )
            is_local = _is_locally_available(token, hub)
            local_idx, remote_idx = np.flatnonzero(is_local), np.flatnonzero(~is_local)
            scale[local_idx] *= higher_order[local_idx] + local_suffixes.probabilities(
                token[local_idx], hub[local_idx]
            )
            unresolved = np.stack(
                [
                    column[remote_idx]
                    for column in (rows, token, hub, higher_order.view(np.uint64))
                ]
            )
            yield from packets.partition_into_packets(
                layout.by_value(unresolved[1]), TOKENS, unresolved
            )
            rows, sums = _sum_by_row(rows, np.log10(scale))
            sums = np.stack([rows, sums.view(np.uint64)])
            yield from packets.partition_into_packets(layout.by_value(rows), SUMS, sums)


def through_endings(batches, smoothing):
    """Resolve the remaining suffix lookups and yield partial ``score`` sums for each ``row``."""
    for _, contents in packets.group_by_bucket(batches):
        suffix_stats = _SuffixStats(_empty_suffixes(), smoothing)
        for kind, records in contents:
            if kind == ENDINGS:
                suffix_stats = _SuffixStats(records, smoothing)
                continue
            values = records[-1].view(np.float64)
            if kind == TOKENS:
                values = np.log10(values + suffix_stats.probabilities(*records[1:3]))
            rows, sums = _sum_by_row(records[0], values)
            yield pa.record_batch({"row": rows.view(np.int64), "score": sums})


class _NgramLevel:
    """Statistics for n-grams of one order. The input must hold all n-grams of each context."""

    def __init__(self, ngrams, smoothing):
        self.length = len(ngrams) - 1
        counts = ngrams[0].astype(np.int64)
        discounts = smoothing.discounts[self.length - 1][counts.clip(max=3)]
        context_ids, contexts = pd.factorize(hash_codes(ngrams[2:]))
        self.grams = pd.Index(hash_codes(ngrams[1:]))
        self.contexts = pd.Index(contexts)
        totals = np.bincount(context_ids, counts)
        self.own = np.append((counts - discounts) / totals[context_ids], 0)
        self.backoffs = np.append(np.bincount(context_ids, discounts) / totals, 1)

    def terms(self, codes):
        """Return each n-gram's discounted probability and backoff weight.

        An unseen n-gram has probability 0, and an unseen context has weight 1.
        """
        ngram_idx = self.grams.get_indexer(hash_codes(codes[: self.length]))
        context_idx = self.contexts.get_indexer(hash_codes(codes[1 : self.length]))
        return self.own[ngram_idx], self.backoffs[context_idx]


class _SuffixStats:
    def __init__(self, suffixes, smoothing):
        counts, hub = suffixes[::2].astype(np.int64)
        discounted_probs = (
            counts - smoothing.hub_discounts[hub, counts.clip(max=3)]
        ) / smoothing.totals[hub]
        self.keys = pd.Index(hash_codes(suffixes[1:]))
        self.own = np.append(discounted_probs, 0)
        self.backoffs = smoothing.backoffs
        self.unknown = smoothing.unknown

    def probabilities(self, token, hub):
        probs = self._own(token, np.full_like(hub, NO_HUB)) + self.unknown
        idx = np.flatnonzero(hub != NO_HUB)
        probs[idx] = (
            self._own(token[idx], hub[idx]) + self.backoffs[hub[idx]] * probs[idx]
        )
        return probs

    def _own(self, *codes):
        return self.own[self.keys.get_indexer(hash_codes(codes))]


def _is_locally_available(token, hub):
    return (token < NUM_HUBS) | (token < packets.OVERFLOW_MARKER) & (hub == NO_HUB)


def _empty_suffixes():
    return np.empty((3, 0), np.uint64)


def _sum_by_row(rows, values):
    group_ids, rows = pd.factorize(rows)
    return rows, np.bincount(group_ids, values)


def _estimate_discounts(count_of_counts):
    """Estimate the discounts for counts of 1, 2 and 3 or more from the count-of-counts."""
    if all(count_of_counts[1:5]):
        base = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        discounts = [
            n - (n + 1) * base * count_of_counts[n + 1] / count_of_counts[n]
            for n in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return discounts
    return DEFAULT_DISCOUNTS
