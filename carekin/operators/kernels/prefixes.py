"""Top-k search by overlap coefficient, using prefix filtering for queries with high thresholds.

Short sets are cheap to compare and score highest, so they are matched first to raise the queries'
thresholds. To meet a high threshold, the smaller set of a pair can have only a few unmatched
features, so the other set must share a **signature** drawn from its rarest features, its
**prefix**. Only pairs that share such a signature are verified.

For a threshold of 1, a signature is a single feature. For lower thresholds, features are split
into a few classes and a signature is a pair of features from the same class. If two sets share no
such pair among some features, they share at most one of those features per class.

Queries with low thresholds, and sets with too common or too many signatures, use ``overlap``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carekin.operators.kernels import overlap
from carekin.operators.kernels.ragged import positions_in_runs, ranges, run_slices

SHORT, LONG = 10, 256
# Minimum sets per side for a prefix join, and minimum query count and threshold for pair signatures.
JOINED_SETS = 512
COUPLED_QUERIES, COUPLED_BAR = 8192, 0.65
# Cost of one posting list hit, measured in pairs whose overlap could be counted instead.
PAIRS_PER_HIT = 32
_CLASSES = 4
_MARK_BITS = 22
_MULTIPLIERS = np.uint32([0x9E3779B1, 0x85EBCA77])
_HELD_COUPLES = 6_000_000
_AT_ONCE = 1 << 16


def best_matches(queries, candidates, k):
    """Return each query's top ``k`` matches that meet the single threshold in ``bars``, if given."""
    thresholds = np.zeros(len(queries))
    if "bars" in queries.column_names:
        thresholds += pc.list_flatten(queries["bars"]).to_numpy()
    is_regular = _is_regular_size(_set_sizes(candidates))
    if min(len(queries), is_regular.sum()) < JOINED_SETS:
        return _match_by_overlap(queries, candidates, k, thresholds)

    results = [
        _top_k_matches(
            [_match_by_overlap(queries, candidates.filter(~is_regular), k, thresholds)],
            k,
        )
    ]
    kth_matches = results[0].filter(
        positions_in_runs(results[0]["person_id"].to_numpy()) == k - 1
    )
    thresholds[
        pc.index_in(kth_matches["person_id"], queries["person_id"]).to_numpy()
    ] = _overlap_coefficients(kth_matches)
    for matches in _find_candidate_matches(queries, candidates, k, thresholds):
        results.append(
            matches.filter(_is_regular_size(matches["neighbour_size"].to_numpy()))
        )
        if sum(map(len, results)) > 3 * k * len(queries):
            results = [_top_k_matches(results, k)]
    return _top_k_matches(results, k)


def _find_candidate_matches(queries, candidates, k, bars):
    """Yield tables of matches that meet the thresholds in ``bars``.

    The results include every regular-size set in a query's top ``k``.
    """
    is_regular = _is_regular_size(_set_sizes(queries))
    use_features = is_regular & (bars >= 1)
    use_pairs = is_regular & (bars >= COUPLED_BAR) & (bars < 1)
    use_pairs &= use_pairs.sum() >= COUPLED_QUERIES
    yield _match_by_overlap(
        queries.filter(~use_features & ~use_pairs),
        candidates,
        k,
        bars[~use_features & ~use_pairs],
    )
    if use_features.any():
        yield from _match_by_prefix_join(
            queries.filter(use_features),
            candidates,
            k,
            bars[use_features],
            _hash_prefix_features,
        )
    queries = queries.filter(use_pairs)
    bars = bars[use_pairs]
    for rows in run_slices(
        np.cumsum(_set_sizes(queries) ** 2) // (2 * _CLASSES * _HELD_COUPLES)
    ):
        yield from _match_by_prefix_join(
            queries[rows], candidates, k, bars[rows], _hash_prefix_pairs
        )


def _match_by_overlap(queries, candidates, k, bars):
    bars = pa.ListArray.from_arrays(np.arange(len(bars) + 1), bars)
    queries = queries.select(["person_id", "features"]).append_column("bars", bars)
    return overlap.matches_above_thresholds(queries, candidates, ["Minimum"], k)


def _match_by_prefix_join(queries, candidates, k, bars, signature_fn):
    keys, frequencies = pc.value_counts(pc.list_flatten(queries["features"])).flatten()
    keys = keys.take(np.argsort(frequencies.to_numpy()))
    query_sets = _EncodedSets(queries, keys)
    fallback_chunks = []
    full_index, prefix_index = (
        _InvertedIndex(partial(signature_fn, query_sets, threshold))
        for threshold in (0, bars)
    )
    regular_rows = np.flatnonzero(_is_regular_size(sizes := _set_sizes(candidates)))
    for rows in run_slices(np.cumsum(sizes[regular_rows]) // max(_AT_ONCE, len(keys))):
        candidate_sets = _EncodedSets(
            chunk := candidates.take(regular_rows[rows]), keys
        )
        prefix_hits = prefix_index.find(signature_fn(candidate_sets, 0))
        full_hits = full_index.find(signature_fn(candidate_sets, bars.min()))
        if (prefix_hits[-1].sum() + full_hits[-1].sum()) * PAIRS_PER_HIT > len(
            bars
        ) * len(candidate_sets.ids):
            fallback_chunks.append(chunk)
            continue
        pairs = [np.empty(0, np.int64)]
        for query, candidate in prefix_index.pairs(*prefix_hits):
            selected = query_sets.may_lie_in(
                query, candidate_sets, candidate, bars[query]
            )
            pairs.append(query[selected] << 32 | candidate[selected])
        for query, candidate in full_index.pairs(*full_hits):
            selected = candidate_sets.may_lie_in(
                candidate, query_sets, query, bars[query]
            )
            pairs.append(query[selected] << 32 | candidate[selected])
        yield from _verify_pairs(
            query_sets, candidate_sets, np.sort(np.concatenate(pairs)), bars
        )
    if fallback_chunks:
        yield _match_by_overlap(queries, pa.concat_tables(fallback_chunks), k, bars)


def _verify_pairs(query_sets, candidate_sets, pairs, bars):
    query_rows, candidate_rows = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32
    )
    for chunk in run_slices(
        np.cumsum(candidate_sets.sizes[candidate_rows]) // _AT_ONCE
    ):
        query = query_rows[chunk]
        candidate = candidate_rows[chunk]
        sizes = query_sets.sizes[query], candidate_sets.sizes[candidate]
        lookup_keys = (
            query.repeat(sizes[1]) << 32
            | candidate_sets.codes[ranges(candidate_sets.ends[candidate], sizes[1])]
        )
        is_shared = (
            query_sets.entries.take(
                query_sets.entries.searchsorted(lookup_keys), mode="clip"
            )
            == lookup_keys
        )
        shared = np.bincount(np.arange(len(query)).repeat(sizes[1]), is_shared)
        key_columns = (
            np.zeros(len(query), np.int32),
            query_sets.ids[query],
            candidate_sets.ids[candidate],
        )
        matches = overlap.to_match_table([(*key_columns, shared, *sizes)])
        yield matches.filter(_overlap_coefficients(matches) >= bars[query])


def _hash_prefix_features(sets, bars):
    """Yield the hash and row of each feature in the prefixes for the thresholds in ``bars``."""
    for rows, codes, positions, thresholds in sets.parts(bars):
        in_prefix = np.flatnonzero(
            (sets.sizes[rows] - positions) / sets.sizes[rows] >= thresholds
        )
        yield codes[in_prefix] * _MULTIPLIERS[0] >> 32 - _MARK_BITS, rows[in_prefix]


def _hash_prefix_pairs(sets, bars):
    """Yield the hash and row of each same-class feature pair in the prefixes for ``bars``."""
    for rows, codes, positions, thresholds in sets.parts(bars):
        indices = np.arange(len(rows))
        grouped = np.sort((rows * _CLASSES + codes % _CLASSES) << 32 | indices)
        order = grouped & (1 << 32) - 1
        is_group_start = np.diff(grouped >> 32, prepend=-1) > 0
        pair_counts = indices - np.maximum.accumulate(indices * is_group_start)
        if thresholds.any():
            # Before the first shared pair, each feature that completes a pair implies one mismatch.
            completes_pair = np.empty(len(rows), bool)
            completes_pair[order] = ~is_group_start
            mismatches = np.cumsum(completes_pair) - completes_pair
            mismatches -= mismatches[indices - positions]
            pair_counts *= (
                (sets.sizes[rows] - mismatches) / sets.sizes[rows] >= thresholds
            )[order]
        left_hashes, right_hashes = codes[order] * _MULTIPLIERS[:, None]
        right = indices.repeat(pair_counts)
        left = np.arange(len(right)) + (indices - np.cumsum(pair_counts))[right]
        yield left_hashes[left] + right_hashes[right] >> 32 - _MARK_BITS, rows[right]


class _EncodedSets:
    """Each row's features as sorted ``codes``: 1-based indices into ``keys``, or 0 if not found."""

    def __init__(self, table, keys):
        self.ids = table["person_id"].to_numpy()
        self.sizes = _set_sizes(table)
        self.ends = np.cumsum(self.sizes)
        self.bitmaps = np.empty((len(table), 4), np.uint64)
        self.entries = (np.arange(len(table)) << 32 | 1).repeat(self.sizes)
        self.entries += pc.index_in(pc.list_flatten(table["features"]), keys).fill_null(
            -1
        )
        self.entries.sort()
        self.codes = self.entries.astype(np.uint32)
        for rows, codes, _, _ in self.parts(0):
            bits = np.zeros(rows[-1] + 1 - rows[0] << 8, bool)
            bits[rows - rows[0] << 8 | codes & 255] = True
            self.bitmaps[rows[0] : rows[-1] + 1] = (
                np.packbits(bits).view(np.uint64).reshape(-1, 4)
            )

    def parts(self, bars):
        """For each chunk of sets, yield every entry's row, code, position in its set and threshold."""
        bars = np.broadcast_to(bars, len(self.ids))
        starts = self.ends - self.sizes
        for chunk in run_slices(starts // _AT_ONCE):
            rows = np.arange(chunk.start, chunk.stop).repeat(self.sizes[chunk])
            indices = np.arange(starts[chunk.start], self.ends[chunk.stop - 1])
            yield rows, self.codes[indices], indices - starts[rows], bars[rows]

    def may_lie_in(self, rows, other_sets, other_rows, bars):
        """Return indices of pairs where this set is no larger and could meet the threshold."""
        selected = np.flatnonzero(self.sizes[rows] <= other_sets.sizes[other_rows])
        unmatched_bits = self.bitmaps.take(
            rows[selected], 0
        ) & ~other_sets.bitmaps.take(other_rows[selected], 0)
        sizes = self.sizes[rows[selected]]
        return selected[
            (sizes - sum(np.bitwise_count(unmatched_bits).T)) / sizes >= bars[selected]
        ]


class _InvertedIndex:
    """A posting list of rows for each signature hash.

    Signatures are generated twice to avoid holding them in memory.
    """

    def __init__(self, signature_fn):
        self.bounds = np.zeros((1 << _MARK_BITS) + 1, np.int32)
        for hashes, _ in signature_fn():
            np.add.at(self.bounds, hashes, np.int32(1))
        self.used = self.bounds > 0
        self.rows = np.empty(
            np.cumsum(self.bounds, dtype=np.int32, out=self.bounds)[-1], np.int32
        )
        # Fill each posting list from the end, so its bound finishes at the list's start offset.
        for hashes, rows in signature_fn():
            postings = np.sort(hashes.astype(np.int64) << 32 | rows)
            offsets = np.arange(len(rows))
            hashes = postings >> 32
            np.subtract.at(self.bounds, hashes, np.int32(1))
            offsets -= np.maximum.accumulate(
                offsets * (np.diff(hashes, prepend=-1) > 0)
            )
            self.rows[self.bounds[hashes] + offsets] = postings.astype(np.int32)

    def find(self, signatures):
        """For each signature found in the index, return its row and posting list end and length."""
        results = []
        for hashes, rows in signatures:
            hits = np.flatnonzero(self.used.take(hashes))
            ends = self.bounds[1:].take(hashes[hits])
            results.append((rows[hits], ends, ends - self.bounds.take(hashes[hits])))
        return [*map(np.concatenate, zip(*results))]

    def pairs(self, rows, ends, lengths):
        """Expand the output of ``find`` into chunks of indexed rows and their matching probe rows."""
        for chunk in run_slices(np.cumsum(lengths) // _AT_ONCE):
            indexed_rows = self.rows[ranges(ends[chunk], lengths[chunk])]
            yield indexed_rows.astype(np.intp), rows[chunk].repeat(lengths[chunk])


def _top_k_matches(tables, k):
    """Return each query's top ``k`` matches in rank order."""
    matches = pa.concat_tables(tables)
    ids = matches["person_id"].to_numpy()
    order = np.lexsort(
        (matches["neighbour_id"].to_numpy(), -_overlap_coefficients(matches), ids)
    )
    return matches.take(order[positions_in_runs(ids[order]) < k])


def _is_regular_size(sizes):
    return (sizes > SHORT) & (sizes < LONG)


def _set_sizes(sets):
    return pc.list_value_length(sets["features"]).to_numpy()


def _overlap_coefficients(matches):
    shared, *sizes = (column.to_numpy() for column in matches.columns[3:])
    return shared / np.minimum(*sizes)
