"""The best matches for a block of query sets among a block of candidate sets.

A pair is formed only through a feature that few candidates hold. The features that many hold make
up a candidate's **profile**, and of the candidates with one profile only a few **leaders** can win
on that alone: the smallest and, where sizes tie, those with the lowest ids.

A query that would still pair with a good part of a large block is answered by a ``Tally`` instead.
Many such queries under one measure are counted together, in ``Lanes``.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carekin.operators.kernels.lanes import LANES, BitmapIndex, QueryBatch
from carekin.operators.kernels.ragged import (
    positions_in_runs,
    ranges,
    run_slices,
    split_batches_by_key,
)
from carekin.operators.kernels.selection import nine_digits
from carekin.operators.kernels.tally import Tally

MATCH_SCHEMA = (
    "measure_no INT, person_id BIGINT, neighbour_id BIGINT, "
    "shared DOUBLE, size DOUBLE, neighbour_size DOUBLE"
)
_MATCH_TYPES = {
    "measure_no": np.int32,
    "person_id": np.int64,
    "neighbour_id": np.int64,
    "shared": np.float64,
    "size": np.float64,
    "neighbour_size": np.float64,
}
# Values that sort like the scores, each by one division, which keeps equal fractions equal.
_ORDERS = {
    "Minimum": lambda shared, a, b: shared / np.minimum(a, b),
    "Jaccard": lambda shared, a, b: shared / (a + b - shared),
    "Cosine": lambda shared, a, b: shared * shared / (a * b),
}
_PROFILE_SHARE = 1 / 16
_MAX_PROFILE_FEATURES = 12
_PAIRS_PER_CHUNK = 1 << 16
_MAX_CHUNK_QUERIES = 256
_QUERY_ENTRIES_AT_ONCE = 1 << 18
_MATCHES_AT_ONCE = 1 << 16
# A tally pays in blocks of so many sets, where a pair costs as much as so many of its counters.
TALLY_SETS = 4096
COUNTERS_PER_PAIR = 32
# Pairs need an index of their own, which costs as much as so many counters per entry of the block.
COUNTERS_PER_ENTRY = 128
# Lanes pay from so many queries on. Their floors rise after each of a few growing waves of ids.
LANE_QUERIES = 256
_FIRST_WAVE, _WAVE_GROWTH = 32, 4
# A score times these lies just below it, and between it and the next higher score.
_JUST_BELOW, _JUST_ABOVE = 1 - 1e-7, 1 + 1e-14


class _FlatSets:
    """A table of ``(person_id, features[, weights])`` as flat arrays."""

    def __init__(self, table):
        lists = table["features"].combine_chunks()
        self.ids = table["person_id"].to_numpy()
        self.features = lists.flatten()
        self.rows = np.repeat(
            np.arange(len(self.ids), dtype=np.int32), lists.value_lengths()
        )
        self.weighted = "weights" in table.column_names
        if self.weighted:
            self.weights = table["weights"].combine_chunks().flatten().to_numpy()
        else:
            self.weights = np.ones(len(self.features))
        self.sizes = np.bincount(self.rows, self.weights, len(self.ids))


class _Index(_FlatSets):
    """Candidates in the order of their ids, by profile and in a list per other feature."""

    def __init__(self, table, k):
        super().__init__(table.sort_by("person_id"))
        encoded = self.features.dictionary_encode()
        self.keys = encoded.dictionary
        slots = encoded.indices.to_numpy()
        self.holders = np.bincount(slots)
        self.postings = self.rows[pc.sort_indices(slots).to_numpy()]
        self.posting_ends = np.cumsum(self.holders)

        common = np.argsort(-self.holders)[:_MAX_PROFILE_FEATURES]
        common = common[self.holders[common] > len(self.ids) * _PROFILE_SHARE]
        self.bit_of = np.full(len(self.holders), -1)
        self.bit_of[common], self.holders[common] = np.arange(len(common)), 0
        masks = np.bincount(self.rows, (1 << self.bit_of + 1 >> 1)[slots]).astype(
            np.int64
        )
        masks, self.profile, counts = np.unique(
            masks, return_inverse=True, return_counts=True
        )
        self.profile_bits = (masks >> np.arange(len(common))[:, None] & 1).astype(float)

        leading = ranges(
            np.cumsum(counts) - counts + np.minimum(counts, k), np.minimum(counts, k)
        )
        by_size = np.lexsort((nine_digits(self.sizes), self.profile))
        leaders = np.union1d(
            by_size[leading], np.argsort(self.profile, kind="stable")[leading]
        )
        self.leaders = leaders[np.argsort(self.profile[leaders])]
        self.leader_counts = np.bincount(self.profile[leaders])
        self.smallest = self.sizes[by_size[np.cumsum(counts) - counts]]


def best_matches(query_table, candidate_table, measures, k, floors=None):
    """Per measure and query, the ``k`` best candidates that share a feature with it.

    Matches that don't score above ``floors``, a row of scores per query, may be left out.
    """
    found = [to_match_table([])]
    countable = (
        candidate_table.num_rows >= TALLY_SETS
        and "weights" not in query_table.column_names
    )
    if countable and len(measures) == 1 and _suit_lanes(query_table, candidate_table):
        floors = np.zeros(query_table.num_rows) if floors is None else floors[:, 0]
        return to_match_table(
            _match_by_bitmap(query_table, candidate_table, measures[0], k, floors)
        )
    if query_table.num_rows and countable:
        found, query_table = _match_by_counting(
            query_table, Tally(candidate_table), measures, k
        )
    if query_table.num_rows and candidate_table.num_rows:
        index = _Index(candidate_table, k)
        found += (
            _match_by_pairs(_FlatSets(part), index, measures, k)
            for part in _split_queries(query_table)
        )
    return pa.concat_tables(found)


def best_matches_outside_group(queries, candidates, measure):
    """Each query's best candidate whose ``groups`` lack its ``group``. One tally serves all."""
    found = [to_match_table([]).append_column("group", pa.array([], pa.int64()))]
    if queries.num_rows and candidates.num_rows:
        tally = Tally(candidates)
        held = candidates["groups"].combine_chunks()
        holders = held.value_parent_indices().to_numpy()
        groups = held.flatten().to_numpy()
        queries = queries.sort_by("group")
        for rows in run_slices(wanted := queries["group"].to_numpy()):
            group = wanted[rows.start]
            best = _score_overlap_counts(
                queries[rows], tally, [measure], 1, holders[groups == group]
            )
            found.append(
                best.append_column("group", pa.array(np.full(best.num_rows, group)))
            )
    return pa.concat_tables(found)


def search_tiles(batches, search, entries):
    """Matches from rows sorted by ``turn``: even for a block, and the next for its queries.

    Only the block is held. Queries are searched for, and let go of, about ``entries`` at a time.
    """
    block, its_turn = None, None
    for turn, rows in split_batches_by_key(batches, "turn"):
        if turn % 2 == 0:
            block = pa.Table.from_batches(rows).combine_chunks()
            its_turn = turn
        elif turn - 1 == its_turn:
            for asked in rebatch_sets(rows, entries):
                yield from search(asked, block).to_batches(_MATCHES_AT_ONCE)
                pa.default_memory_pool().release_unused()


def scan(batches, asked, measures, k, entries):
    """The best matches of the queries ``asked`` in each portion of a stream of candidates."""
    for block in rebatch_sets(batches, entries):
        yield from best_matches(asked, block, measures, k).to_batches(_MATCHES_AT_ONCE)


def matches_above_thresholds(queries, candidates, measures, k, ties=True):
    """Those ``best_matches`` that come up to their query's ``bars``, a score for each measure.

    Without ``ties`` they must beat them.
    """
    bars = pc.list_flatten(queries["bars"]).to_numpy().reshape(-1, len(measures))
    bars = bars * (_JUST_BELOW if ties else _JUST_ABOVE)
    found = best_matches(queries, candidates, measures, k, bars)
    number, _, _, *counts = (column.to_numpy() for column in found.columns)
    bars = bars[
        pc.index_in(found["person_id"], queries["person_id"]).to_numpy(), number
    ]
    kept = np.zeros(len(found), bool)
    for n, measure in enumerate(measures):
        bar = bars**2 if measure == "Cosine" else bars
        kept |= (number == n) & (_ORDERS[measure](*counts) > bar)
    return found.filter(kept)


def rebatch_sets(batches, entries):
    """Tables of whole sets, each with about so many ``entries``."""
    held, count = [], 0
    for batch in batches:
        lengths = pc.list_value_length(batch["features"]).to_numpy()
        for rows in run_slices((count + np.cumsum(lengths) - lengths) // entries):
            held.append(batch[rows])
            if (count := count + lengths[rows].sum()) >= entries:
                yield pa.Table.from_batches(held)
                held, count = [], count % entries
    if held:
        yield pa.Table.from_batches(held)


def to_match_table(parts):
    """One table of ``MATCH_SCHEMA`` from any number of parts, each a list of its columns."""
    none = [np.empty(0, dtype) for dtype in _MATCH_TYPES.values()]
    return pa.table(dict(zip(_MATCH_TYPES, map(np.concatenate, zip(none, *parts)))))


def _split_queries(table):
    lengths = pc.list_value_length(table["features"]).to_numpy()
    return (
        table[rows] for rows in run_slices(np.cumsum(lengths) // _QUERY_ENTRIES_AT_ONCE)
    )


def _count_pairs_per_feature(holders, sets):
    """How many pairs each feature brings a query: none if it belongs to the profile."""
    paired = holders.copy()
    common = np.argsort(-holders)[:_MAX_PROFILE_FEATURES]
    paired[common[paired[common] > sets * _PROFILE_SHARE]] = 0
    return paired


def _suit_lanes(queries, candidates):
    if queries.num_rows < LANE_QUERIES:
        return False
    (keys, holders), (wanted, askers) = (
        pc.value_counts(pc.list_flatten(side["features"])).flatten()
        for side in (candidates, queries)
    )
    askers = askers.take(pc.index_in(keys, wanted)).fill_null(0).to_numpy()
    pairs = _count_pairs_per_feature(holders.to_numpy(), candidates.num_rows) @ askers
    return pairs * COUNTERS_PER_PAIR >= queries.num_rows * candidates.num_rows


def _match_by_bitmap(queries, candidates, measure, k, floors):
    """Columns of matches. Candidates come in the order of their ids, so a later one loses a tie."""
    lists = candidates["features"]
    ids = candidates["person_id"].to_numpy()
    keys = pc.unique(pc.list_flatten(lists))
    sizes = pc.list_value_length(lists).to_numpy() * 1.0
    waves = np.split(np.argsort(ids), _FIRST_WAVE * _WAVE_GROWTH ** np.arange(16))
    panels = [QueryBatch(lists, rows, keys) for rows in waves if len(rows)]

    def leading(found):
        lane, row, shared = map(np.concatenate, zip(*found))
        values = _ORDERS[measure](shared, lanes.sizes[lane], sizes[row])
        kept = np.argsort(ids[row])
        place = np.unique(-values, return_inverse=True)[1]
        kept = kept[
            np.argsort((lane * len(row) + place)[kept] * len(row) + np.arange(len(row)))
        ]
        kept = kept[positions_in_runs(lane[kept]) < k]
        return lane[kept], row[kept], shared[kept]

    entries = np.cumsum(pc.list_value_length(queries["features"]).to_numpy())
    for part in run_slices(
        np.arange(len(floors)) // LANES + entries // _QUERY_ENTRIES_AT_ONCE
    ):
        lanes, own = BitmapIndex(queries["features"][part], keys), floors[part].copy()
        lane = row = shared = np.empty(0, np.intp)
        for panel in panels:
            found, held = [(lane, row, shared)], 0
            for pairs in lanes.above(panel, measure, own):
                found.append(pairs)
                if (held := held + len(pairs[0])) > 2 * _MATCHES_AT_ONCE:
                    found, held = [leading(found)], 0
            lane, row, shared = leading(found)
            last = positions_in_runs(lane) == k - 1
            scores = _ORDERS[measure](
                shared[last], lanes.sizes[lane[last]], sizes[row[last]]
            )
            own[lane[last]] = (
                np.sqrt(scores) if measure == "Cosine" else scores
            ) * _JUST_ABOVE
        pair = (
            np.zeros(len(row), np.int32),
            queries["person_id"][part].to_numpy()[lane],
            ids[row],
        )
        yield *pair, shared, lanes.sizes[lane], sizes[row]


def _match_by_counting(query_table, tally, measures, k):
    """Tables of matches for the queries that a tally answers faster, and the other queries."""
    paired, suited = _count_pairs_per_feature(tally.holders, tally.ids.size), []
    for table in _split_queries(query_table):
        rows, slots = tally.slots_of(table["features"].combine_chunks())
        pairs = np.bincount(rows, paired[slots], len(table))
        suited.append(pairs * COUNTERS_PER_PAIR >= tally.ids.size)
    suited = np.concatenate(suited)
    if (
        np.count_nonzero(~suited) * tally.ids.size
        <= tally.holders.sum() * COUNTERS_PER_ENTRY
    ):
        suited[:] = True
    found = [
        _score_overlap_counts(part, tally, measures, k)
        for part in _split_queries(query_table.filter(suited))
    ]
    return [to_match_table([]), *found], query_table.filter(~suited)


def _score_overlap_counts(table, tally, measures, k, barred=None):
    lists = table["features"].combine_chunks()
    ids = table["person_id"].to_numpy()
    parts = []
    sizes = lists.value_lengths().to_numpy().astype(float)
    for asked, *counts in tally.overlaps(
        np.arange(len(ids)), *tally.slots_of(lists), barred
    ):
        for number, measure in enumerate(measures):
            row, other, shared, size = tally.best(
                _ORDERS[measure], sizes[asked], *counts, k
            )
            pair = np.full(len(row), number, np.int32), ids[asked[row]], other
            parts.append([*pair, shared, sizes[asked[row]], size])
    return to_match_table(parts)


def _match_by_pairs(queries, index, measures, k):
    found = []
    for chunk, *overlaps in _overlaps(queries, index):
        ids = queries.ids[chunk]
        sizes = queries.sizes[chunk]
        for number, measure in enumerate(measures):
            row, column, shared = _select_top_pairs(measure, sizes, *overlaps, index, k)
            pair = (np.full(len(row), number, np.int32), ids[row], index.ids[column])
            found.append([*pair, shared, sizes[row], index.sizes[column]])
    return to_match_table(found)


def _overlaps(queries, index):
    """For a few queries at a time: what they share with each profile, and all of their pairs."""
    slots = pc.index_in(queries.features, index.keys).fill_null(-1).to_numpy()
    rows, weights, slots = (
        values[slots >= 0] for values in (queries.rows, queries.weights, slots)
    )
    work = np.bincount(rows, index.holders[slots], len(queries.ids)) + len(
        index.smallest
    )
    chunk_no = (
        np.cumsum(work.clip(_PAIRS_PER_CHUNK / _MAX_CHUNK_QUERIES)) // _PAIRS_PER_CHUNK
    )
    firsts = np.flatnonzero(np.diff(chunk_no, prepend=-1, append=-1))
    shift = len(index.ids).bit_length()
    for (first, last), ends in zip(
        pairwise(firsts.tolist()), pairwise(rows.searchsorted(firsts))
    ):
        row = rows[slice(*ends)] - first
        slot = slots[slice(*ends)]
        weight = weights[slice(*ends)]
        # The features outside the profile have bit -1: a spare column that the product leaves out.
        wanted = np.zeros((last - first, len(index.profile_bits) + 1))
        wanted[row, index.bit_of[slot]] = weight
        on_profile = wanted[:, :-1] @ index.profile_bits

        hits = index.holders[slot]
        holders = index.postings[ranges(index.posting_ends[slot], hits)]
        keys = np.repeat(row << shift, hits) | holders
        if queries.weighted:
            keys, pair_no = np.unique(keys, return_inverse=True)
            shared = np.bincount(pair_no, np.repeat(weight, hits))
        else:
            keys, shared = np.unique(keys, return_counts=True)
        row = keys.astype(np.intp) >> shift
        column = keys.astype(np.intp) & (1 << shift) - 1
        shared = shared + on_profile.take(
            row * on_profile.shape[1] + index.profile[column]
        )
        yield slice(first, last), on_profile, row, column, shared


def _select_top_pairs(measure, sizes, on_profile, row, column, shared, index, k):
    """Each query's best pairs, compared exactly for counts and at nine digits for weights."""
    order_of = _ORDERS[measure]
    values = order_of(shared, sizes[row], index.sizes[column])
    heads = order_of(on_profile, sizes[:, None], index.smallest)
    # The best of several disjoint groups of candidates set a bar that at least k of them reach.
    groups = 4 << k.bit_length()
    maxima = np.zeros(len(sizes) * groups)
    np.maximum.at(maxima, row * groups + (column & groups - 1), values)
    bar = np.maximum(
        _kth_largest(maxima.reshape(-1, groups), k), _kth_largest(heads, k)
    ) * (1 - 1e-7)

    asker, profile = np.nonzero(heads > bar[:, None])
    counts = index.leader_counts[profile]
    leader = index.leaders[ranges(np.cumsum(index.leader_counts)[profile], counts)]
    alone = (
        np.repeat(asker, counts),
        leader,
        np.repeat(on_profile[asker, profile], counts),
    )
    clears = np.flatnonzero(values > bar[row])
    paired = row[clears], column[clears], shared[clears]
    row, column, shared = map(np.concatenate, zip(paired, alone))
    values = order_of(shared, sizes[row], index.sizes[column])

    # A leader that also shares other features is listed twice, and first with its full overlap.
    kept = np.flatnonzero(values > bar[row])
    kept = kept[
        np.unique(row[kept] * len(index.ids) + column[kept], return_index=True)[1]
    ]
    values = values[kept]
    if index.weighted:
        values = nine_digits(np.sqrt(values) if measure == "Cosine" else values)
    kept = kept[np.lexsort((-values, row[kept]))]
    kept = kept[np.arange(len(kept)) - np.searchsorted(row[kept], row[kept]) < k]
    return row[kept], column[kept], shared[kept]


def _kth_largest(values, k):
    """Each row's ``k``-th largest value, or 0 if rows are shorter."""
    return (
        np.partition(values, -k)[:, -k]
        if values.shape[1] >= k
        else np.zeros(len(values))
    )
