"""N-gram extraction, bucketing and counting.

A token's **code** is its frequency rank if it is in the vocabulary, and its hash otherwise. The
most frequent tokens are **hubs**. An n-gram record holds a count or the row ID of its text,
followed by its codes in reverse order.

An **ending** is a count record for a unigram, or for a bigram whose first token is a hub.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from carekin.llm.kernels import packets
from carekin.llm.kernels.arrays import (
    sizes_to_bounds,
    pack_binary,
    to_struct_array,
    unpack_binary,
)
from carekin.llm.kernels.hashing import MULTIPLIERS
from carekin.llm.kernels.words import TokenizedTexts, iter_slices, iter_text_slices

START, END, FIRST_WORD = range(3)
NUM_HUBS = 512
# Sentinel stored in place of the hub when an ending is a unigram.
NO_HUB = NUM_HUBS
# Packet kinds, in the order a task must read them.
GRAMS, ENDINGS, TOKENS, SUMS = range(4)


@dataclass(frozen=True)
class ShardLayout:
    """Partitions n-grams into ``shards`` of ``width`` buckets, and endings into ``width``."""

    order: int
    shards: int
    width: int

    def homes(self, records):
        """Return global bucket IDs, keyed on the last context token (the last two if it is a hub).

        An n-gram too short for that key is only looked up as an ending, so any bucket will do.
        """
        first, second = (
            records[i] for i in {1: (1, 0), 2: (2, 1)}.get(self.order, (2, 3))
        )
        return _assign_buckets(
            [first, second * (first < NUM_HUBS)], self.shards * self.width
        )

    def by_value(self, values):
        return _assign_buckets([values], self.width)


class Encoder:
    """Encodes each text as word codes plus ``END``. ``vocabulary`` holds frequent word hashes."""

    def __init__(self, vocabulary):
        self.vocabulary = pd.Index(vocabulary)

    def __call__(self, texts):
        words = TokenizedTexts(pc.ascii_lower(texts))
        rank = self.vocabulary.get_indexer(words.hashes.view(np.int64))
        codes = np.where(
            rank < 0, words.hashes | 1 << 63, (rank + FIRST_WORD).astype(np.uint64)
        )
        narrowed, overflow = packets.narrow_to_uint16(
            np.insert(codes, words.bounds[1:], END)
        )
        bounds = sizes_to_bounds(words.counts + 1)
        overflow_bounds = sizes_to_bounds(narrowed == packets.OVERFLOW_MARKER)[bounds]
        return to_struct_array(
            n_tokens=np.diff(bounds),
            ranks=pack_binary(narrowed, bounds),
            hashes=pack_binary(overflow, overflow_bounds),
        )


def recurring_words(batches):
    """Yield counts of words repeated within a chunk, which is enough to rank the frequent ones."""
    hashes = (
        TokenizedTexts(pc.ascii_lower(texts)).hashes
        for texts in iter_text_slices(batches)
    )
    for chunk in packets.coalesce_parts(hashes):
        words, counts = np.unique(chunk.view(np.int64), return_counts=True)
        yield pa.record_batch({"word": words[counts > 1], "uses": counts[counts > 1]})


def send_ngrams(batches, layout, shard, kind):
    """Yield packets of one shard's n-grams from encoded texts, to count or (``TOKENS``) score."""

    def extract_shard_ngrams(texts):
        (narrowed, bounds), context_len = (
            unpack_binary(texts["ranks"], np.uint16),
            layout.order - 1,
        )
        codes = packets.widened(narrowed, unpack_binary(texts["hashes"], np.uint64)[0])
        codes = np.insert(codes, bounds[:-1].repeat(context_len), START)
        payloads = texts["row"].to_numpy() if kind == TOKENS else np.ones(len(texts))
        records = [
            payloads.astype(np.uint64).repeat(np.diff(bounds) + context_len)[
                context_len:
            ]
        ]
        records += (
            codes[context_len - lag : len(codes) - lag] for lag in range(layout.order)
        )
        buckets = layout.homes(records) - shard * layout.width
        in_shard = np.flatnonzero(
            (buckets >= 0) & (buckets < layout.width) & (records[1] != START)
        )
        return np.stack(
            [values[in_shard] for values in (buckets.view(np.uint64), *records)]
        )

    texts = (batch[rows] for batch in batches for rows in iter_slices(batch["ranks"]))
    for chunk in packets.coalesce_parts(map(extract_shard_ngrams, texts)):
        yield from packets.partition_into_packets(chunk[0], kind, chunk[1:])


def count_buckets(batches):
    """Yield one packet per bucket, summing the counts of identical n-grams or endings."""
    for bucket, chunks in packets.group_by_bucket(batches):
        totals = []
        for kind, records in chunks:
            totals = [_merged(np.hstack([*totals, records]))]
        if kind == ENDINGS:
            hub_bigrams = totals[0][:, totals[0][2] != NO_HUB]
            totals = [
                _merged(
                    np.hstack([*totals, _with_no_hub(_to_lower_order(hub_bigrams))])
                )
            ]
        yield packets.to_packet_row(bucket, kind, *totals)


def send_endings(batches, layout):
    """Yield packets with the partial ending counts from each bucket of counted n-grams."""
    for _, _, ngrams in packets.unpack_batches(batches):
        _, endings = levels(ngrams)
        yield from packets.partition_into_packets(
            layout.by_value(endings[1]), ENDINGS, endings
        )


def levels(ngrams):
    """Return per-order counts for contexts local to a bucket, and its partial ending counts.

    Lower orders use continuation counts: the number of distinct tokens preceding the n-gram.
    """
    if len(ngrams) == 2:
        return [], _with_no_hub(ngrams)
    local_counts = []
    while len(ngrams) > 3:
        local_counts.append(ngrams)
        ngrams = _to_lower_order(ngrams)
    hub_bigrams = ngrams[:, ngrams[2] < NUM_HUBS]
    other_bigrams = ngrams[:, ngrams[2] >= NUM_HUBS]
    return [*local_counts, other_bigrams], np.hstack(
        [hub_bigrams, _with_no_hub(_to_lower_order(other_bigrams))]
    )


def hash_codes(codes):
    """Hash each sequence of codes to a 64-bit key."""
    keys = 0
    for values in codes:
        keys = (keys + values) * MULTIPLIERS[0]
        keys ^= keys >> 32
    return keys


def _assign_buckets(codes, num_buckets):
    return ((hash_codes(codes) >> 32) * num_buckets >> 32).view(np.int64)


def _merged(records):
    group_ids, keys = pd.factorize(hash_codes(records[1:]))
    representatives = np.empty(len(keys), np.intp)
    representatives[group_ids] = np.arange(len(group_ids))
    merged = records.take(representatives, 1)
    merged[0] = np.bincount(group_ids, records[0])
    return merged


def _to_lower_order(ngrams):
    return _merged(np.vstack([np.ones_like(ngrams[0]), ngrams[1:-1]]))


def _with_no_hub(unigrams):
    return np.vstack([unigrams, np.full_like(unigrams[0], NO_HUB)])
