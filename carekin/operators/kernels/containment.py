"""Set-containment join on prefix trees (Jampani and Pudi, DASFAA 2005) for early top-k termination.

The overlap coefficient reaches its maximum of 1 if and only if one set contains the other, and ties
are broken by lowest id. A query is therefore **resolved** as soon as ``k`` such candidates are
found in id order, regardless of its overlap with the rest. The larger the population, the smaller
the fraction of it that has to be scanned.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carekin.operators.kernels import overlap, prefixes
from carekin.operators.kernels.ragged import positions_in_runs, ranges, run_slices

FIRST_WAVE = 4096
# Beyond this many lowest-id candidates, containment search costs more than counting overlaps.
SETTLING_SETS = 4096
_CELLS_AT_ONCE = 1 << 22
_ENTRIES_AT_ONCE = 1 << 17
_PROBES_AT_ONCE = 512


def best_matches(queries, candidates, k):
    """Find the top-k matches by containment, falling back to ``prefixes.best_matches``."""
    lowest_id_candidates = candidates.take(
        pc.sort_indices(candidates["person_id"])[:SETTLING_SETS]
    )
    matches, unresolved = resolve_containment_matches(queries, lowest_id_candidates, k)
    return pa.concat_tables([matches, prefixes.best_matches(unresolved, candidates, k)])


def resolve_containment_matches(queries, candidates, k):
    """Return the matches for queries resolved by containment, and the unresolved query rows."""
    if not queries.num_rows or not candidates.num_rows:
        return overlap.to_match_table([]), queries
    tables = [
        table.select(["person_id", "features"]) for table in (queries, candidates)
    ]
    sets = _EncodedSets(
        pa.concat_tables(
            [tables[0], tables[1].sort_by("person_id").cast(tables[0].schema)]
        )
    )
    query_rows = np.arange(queries.num_rows)
    grouped_rows = queries.num_rows + np.argsort(
        sets.original[queries.num_rows :], kind="stable"
    )
    candidate_rows = np.sort(
        grouped_rows[positions_in_runs(sets.original[grouped_rows]) < k]
    )
    matched_queries, matched_candidates = _find_first_containments(
        sets, np.unique(sets.original[query_rows]), candidate_rows, k
    )

    offsets = np.searchsorted(matched_queries, sets.original[query_rows])
    is_resolved = (
        np.searchsorted(matched_queries, sets.original[query_rows], "right") - offsets
        >= k
    )
    pairs = (
        query_rows[is_resolved].repeat(k),
        matched_candidates[(offsets[is_resolved, None] + np.arange(k)).ravel()],
    )
    ids = sets.ids[[*pairs]]
    sizes = sets.sizes[[*pairs]].astype(float)
    columns = np.zeros(len(pairs[0]), np.int32), *ids, sizes.min(axis=0), *sizes
    return overlap.to_match_table([columns]), queries.filter(~is_resolved)


def _find_first_containments(sets, query_rows, candidate_rows, k):
    """Return sorted (query row, candidate row) pairs where one set contains the other.

    Candidates are scanned in growing batches, and a query is dropped once it has ``k`` matches.
    """
    pair_keys = []
    counts = np.zeros(len(sets.ids), np.intp)
    offset = 0
    while len(query_rows) and offset < len(candidate_rows):
        batch = candidate_rows[offset : 4 * offset + FIRST_WAVE]
        supersets = _PrefixTree(sets, query_rows).within(batch)
        subsets = _PrefixTree(sets, batch).within(query_rows)
        pairs = np.hstack([supersets, subsets[::-1]])
        pair_keys.append(np.unique(pairs[0] * len(counts) + pairs[1]))
        counts += np.bincount(pair_keys[-1] // len(counts), minlength=len(counts))
        query_rows = query_rows[counts[query_rows] < k]
        offset = offset + len(batch)
    return np.divmod(np.sort(np.concatenate(pair_keys)), len(counts))


class _EncodedSets:
    """Feature sets, dictionary-encoded as ascending ``codes`` with the rarest feature first.

    ``original`` maps each row to the first row with an identical set.
    """

    def __init__(self, table):
        self.ids = table["person_id"].to_numpy()
        self.sizes = pc.list_value_length(table["features"]).to_numpy().astype(np.intp)
        self.ends = np.cumsum(self.sizes)
        keys, frequencies = pc.value_counts(
            pc.list_flatten(table["features"])
        ).flatten()
        keys_by_frequency = keys.take(np.argsort(frequencies.to_numpy()))
        self.alphabet = len(keys)
        self.codes = np.empty(self.ends[-1], np.int32)
        for rows in run_slices(self.ends // max(_ENTRIES_AT_ONCE, self.alphabet)):
            codes = pc.index_in(
                pc.list_flatten(table["features"][rows]), keys_by_frequency
            ).to_numpy()
            row_offsets = np.repeat(
                np.arange(rows.stop - rows.start) * self.alphabet, self.sizes[rows]
            )
            end = self.ends[rows][-1]
            self.codes[end - len(codes) : end] = (
                np.sort(row_offsets + codes) - row_offsets
            )

        buffers = map(
            pa.py_buffer, [np.append(0, self.ends) * self.codes.itemsize, self.codes]
        )
        serialized = pa.Array.from_buffers(
            pa.large_binary(), len(self.ids), [None, *buffers]
        )
        set_ids = serialized.dictionary_encode().indices.to_numpy()
        self.original = np.unique(set_ids, return_index=True)[1][set_ids]

    def tails(self, rows, prefix_length):
        """Return (index into ``rows``, code) arrays for the codes after each row's prefix."""
        lengths = self.sizes[rows] - prefix_length
        return (
            np.arange(len(rows)).repeat(lengths),
            self.codes[ranges(self.ends[rows], lengths)],
        )


class _PrefixTree:
    """A prefix tree over the given rows. A path ends at its row's last code or once it is unique.

    Each level stores its sorted edges, encoded as ``parent * alphabet + code``, and the rows that
    terminate on them. An edge's index is also the id of its child node.
    """

    def __init__(self, sets, rows):
        self.sets = sets
        self.levels = []
        node = np.zeros(len(rows), np.intp)
        while len(rows):
            remaining = sets.sizes[rows] - len(self.levels)
            edge_keys = node * sets.alphabet + sets.codes[sets.ends[rows] - remaining]
            edges, node, row_counts = np.unique(
                edge_keys, return_inverse=True, return_counts=True
            )
            is_active = (remaining > 1) & (row_counts[node] > 1)
            terminal_idx = np.flatnonzero(~is_active)[np.argsort(node[~is_active])]
            self.levels.append((edges, node[terminal_idx], rows[terminal_idx]))
            rows, node = rows[is_active], node[is_active]

    def within(self, probes):
        """Return a 2 x N array pairing the tree's rows with the probes that contain them."""
        batch_size = np.clip(_CELLS_AT_ONCE // self.sets.alphabet, 1, _PROBES_AT_ONCE)
        has_code = np.zeros((batch_size, self.sets.alphabet), bool)
        matches = [np.empty((2, 0), np.intp)]
        for batch in np.split(probes, range(batch_size, len(probes), batch_size)):
            probe_idx, codes = self.sets.tails(batch, 0)
            has_code[probe_idx, codes] = True
            matches += (
                [rows, batch[idx]]
                for rows, idx in self._descend(has_code, probe_idx, codes, batch)
            )
            has_code[probe_idx, codes] = False
        return np.hstack(matches)

    def _descend(self, has_code, probe_idx, codes, probes):
        """Traverse the edges matching each probe's codes and verify the suffixes of rows reached."""
        sets, low, high = self.sets, codes, codes
        for depth, (edges, terminal_nodes, terminal_rows) in enumerate(self.levels, 1):
            probe_idx, node = _range_search(edges, low, high, probe_idx)
            is_match = has_code[probe_idx, edges[node] % sets.alphabet]
            if not is_match.any():
                return
            probe_idx = probe_idx[is_match]
            node = node[is_match]
            low = node * sets.alphabet
            high = (node + 1) * sets.alphabet - 1

            pair_probes, terminal_idx = _range_search(
                terminal_nodes, node, node, probe_idx
            )
            size_mask = (
                sets.sizes[terminal_rows[terminal_idx]]
                <= sets.sizes[probes[pair_probes]]
            )
            pair_probes = pair_probes[size_mask]
            rows = terminal_rows[terminal_idx[size_mask]]
            for chunk in run_slices(np.cumsum(sets.sizes[rows]) // _CELLS_AT_ONCE):
                pair_idx, codes = sets.tails(rows[chunk], depth)
                mismatches = pair_idx[~has_code[pair_probes[chunk][pair_idx], codes]]
                yield np.delete(rows[chunk], mismatches), np.delete(
                    pair_probes[chunk], mismatches
                )


def _range_search(values, lows, highs, range_ids):
    """Pair each range id with every index of the sorted ``values`` within its inclusive bounds."""
    ends = np.searchsorted(values, highs, "right")
    lengths = ends - np.searchsorted(values, lows)
    return range_ids.repeat(lengths), ranges(ends, lengths)
