"""Overlap counting with one counter per candidate, for queries that overlap many candidates.

Candidates of equal size are grouped into fixed-capacity **buckets** in id order. Among sets of equal
size the largest overlap scores highest, so only the buckets whose maxima score best are scanned.
"""

import numpy as np
import pyarrow.compute as pc

from carekin.operators.kernels.ragged import positions_in_runs

_STACK = 64
# Features present in more than this fraction of candidates update all counters as a dense vector.
_DENSE_SHARE = 1 / 40
_COUNTERS_AT_ONCE = 1 << 22


class Tally:
    """A table of ``(person_id, features)``, as the counters that each feature raises."""

    def __init__(self, table):
        feature_lists = table["features"].combine_chunks()
        ids = table["person_id"].to_numpy()
        sizes = feature_lists.value_lengths().to_numpy()
        order = np.lexsort((ids, sizes))
        offset = positions_in_runs(sizes[order]) % _STACK
        self.sizes = sizes[order][offset == 0].astype(float)
        self.counter_of = counter_idx = np.empty(len(ids), np.intp)
        counter_idx[order] = offset * len(self.sizes) + np.cumsum(offset == 0) - 1
        self.ids = np.zeros((_STACK, len(self.sizes)), np.int64)
        self.ids.put(counter_idx, ids)

        encoded = feature_lists.flatten().dictionary_encode()
        self.keys = encoded.dictionary
        codes = encoded.indices.to_numpy()
        self.holders = np.bincount(codes)
        postings = np.left_shift(codes, 32, dtype=np.int64)
        postings |= counter_idx.astype(np.int32).repeat(sizes)
        postings.sort()
        self.postings = np.split(
            postings.astype(np.int32), np.cumsum(self.holders)[:-1]
        )
        self.dense = {
            code: np.bincount(self.postings[code], minlength=self.ids.size).astype(
                np.uint8
            )
            for code in np.flatnonzero(
                self.holders > self.ids.size * _DENSE_SHARE
            ).tolist()
        }

    def slots_of(self, feature_lists):
        """Return the row and dictionary code of each feature that occurs in some candidate."""
        codes = pc.index_in(feature_lists.flatten(), self.keys).fill_null(-1).to_numpy()
        return (
            feature_lists.value_parent_indices().to_numpy()[codes >= 0],
            codes[codes >= 0],
        )

    def overlaps(self, asked, rows, slots, excluded=None):
        """Yield chunks of the query rows in ``asked``, with their counters and bucket maxima.

        The candidate rows in ``excluded`` are treated as having zero overlap.
        """
        excluded = slice(0) if excluded is None else self.counter_of[excluded]
        starts = rows.searchsorted(asked)
        ends = rows.searchsorted(asked, "right")
        chunk_size = _COUNTERS_AT_ONCE // self.ids.size + 1
        by_length = np.argsort(ends - starts)
        counts = np.empty((chunk_size, *self.ids.shape), np.uint8)
        for chunk_start in range(0, len(asked), chunk_size):
            chunk = by_length[chunk_start : chunk_start + chunk_size]
            counts = counts.astype(
                np.min_scalar_type((ends[chunk] - starts[chunk])[-1]), copy=False
            )
            maxima = np.empty((len(chunk), len(self.sizes)), counts.dtype)
            for query_counts, query_maxima, start, end in zip(
                counts, maxima, starts[chunk], ends[chunk]
            ):
                self._count(slots[start:end].tolist(), query_counts.ravel())
                query_counts.ravel()[excluded] = 0
                query_counts.max(axis=0, out=query_maxima)
            yield asked[chunk], counts, maxima.astype(float)

    def best(self, score_fn, sizes, counts, maxima, k):
        """Return the query row, id, overlap and size of each query's top ``k`` candidates.

        Ties go to the lower id.
        """
        bucket_scores = score_fn(maxima, sizes[:, None], self.sizes)
        threshold = (
            np.partition(bucket_scores, -k)[:, -k]
            if bucket_scores.shape[1] >= k
            else np.zeros(len(bucket_scores))
        )
        threshold = threshold.clip(min=np.finfo(float).tiny)
        row, bucket = np.divmod(
            np.flatnonzero(bucket_scores >= threshold[:, None]), bucket_scores.shape[1]
        )
        # Among buckets of equal set size that tie at the threshold, the first k have the lowest ids.
        should_scan = bucket_scores[row, bucket] > threshold[row]
        size_group = row * len(self.sizes) + self.sizes.searchsorted(self.sizes[bucket])
        should_scan[~should_scan] = positions_in_runs(size_group[~should_scan]) < k
        row = row[should_scan]
        bucket = bucket[should_scan]

        shared = counts[row, :, bucket].astype(float)
        scores = score_fn(shared, sizes[row, None], self.sizes[bucket, None])
        scan_idx, offset = np.divmod(
            np.flatnonzero(scores >= threshold[row, None]), _STACK
        )
        row = row[scan_idx]
        ids = self.ids[offset, bucket[scan_idx]]
        top_k = np.lexsort((ids, -scores[scan_idx, offset], row))[
            positions_in_runs(row) < k
        ]
        return (
            row[top_k],
            ids[top_k],
            shared[scan_idx, offset][top_k],
            self.sizes[bucket[scan_idx[top_k]]],
        )

    def _count(self, slots, counters):
        counters.fill(0)
        for code in self.dense.keys() & slots:
            counters += self.dense[code]
        if sparse_postings := [
            self.postings[code] for code in slots if code not in self.dense
        ]:
            np.add.at(
                counters,
                np.concatenate(sparse_postings, dtype=np.intp),
                counters.dtype.type(1),
            )
