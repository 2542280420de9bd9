"""Arrow kernels to eliminate patient nodes, run blocks of random walks and score the final step.

A **sheet** is a serialized matrix of feature ``scores`` before the final step, with one row per
feature slot and one column per start person in the sorted ``starts``. Matrix blocks (slabs) and
sheets are streamed to a ``group`` of persons. The first row of each group carries its ``records``,
a list of ``(person_id, slots, weights)``.
"""

from itertools import chain

import numpy as np
import pyarrow as pa

from carekin.operators.kernels.ragged import ranges, run_slices
from carekin.operators.kernels.selection import largest, nine_digits
from carekin.operators.kernels.slabs import (
    TILE_TARGETS,
    pack,
    product,
    build_matrix_blocks,
    unpack,
)

ENTRY_SCHEMA = "target INT, source INT, weight DOUBLE"
SHEET_SCHEMA = "sheet BIGINT, starts ARRAY<BIGINT>, scores BINARY"
BUNDLE_SCHEMA = "lengths BINARY, slots BINARY, shares BINARY, inflows BINARY"
PERSON_BUNDLE_SCHEMA = f"ids ARRAY<BIGINT>, {BUNDLE_SCHEMA}"
SCORE_SCHEMA = "person_id BIGINT, neighbour_id BIGINT, score DOUBLE"
_BUNDLE_TYPES = {
    "lengths": np.int32,
    "slots": np.int32,
    "shares": float,
    "inflows": float,
}
_SHEET_WALKS = 64
_TERMS_AT_ONCE = 1 << 15
_SLABS_AT_ONCE = 4


def fold_stripe(batches, width, stripes, tile, offset):
    """Sum the transition weights via patients among the first ``width`` slots, for one ``stripe``.

    Targets are assigned to stripes round-robin, ``tile`` at a time. Each tile's entries are yielded
    as one batch, with ``offset`` added to their source indices.
    """
    sums = np.zeros((-(-width // (tile * stripes)), min(tile, width) * width), complex)
    stripe = 0
    bundles = (
        (batch["stripe"][0].as_py(), *row)
        for batch in batches
        for row in _deserialize_bundles(batch)
    )
    for stripe, lengths, *links in bundles:
        links = [np.arange(len(lengths)).repeat(lengths), *links]
        in_range = links[1] < width
        person, slot, share, inflow = (
            links if in_range.all() else (column[in_range] for column in links)
        )
        lengths = np.bincount(person)
        in_stripe = np.flatnonzero(slot // tile % stripes == stripe)
        ends = np.cumsum(lengths)[person[in_stripe]]
        lengths = lengths[person[in_stripe]]
        rows = slot[in_stripe] // (tile * stripes) * tile + slot[in_stripe] % tile
        for chunk in run_slices(np.cumsum(lengths) // _TERMS_AT_ONCE):
            source = ranges(ends[chunk], lengths[chunk])
            cells = (rows[chunk] * width).repeat(lengths[chunk]) + slot[source]
            terms = share[in_stripe[chunk]].repeat(lengths[chunk]) * inflow[source]
            np.add.at(sums.ravel(), cells, _split_high_low(terms))
    for tile_idx, values in enumerate(sums):
        if len(cells := np.flatnonzero(values)):
            row, source = np.divmod(cells.astype(np.int32), width)
            target = (tile_idx * stripes + stripe) * tile + row
            weight = values.real[cells] + values.imag[cells]
            yield pa.record_batch(
                {"target": target, "source": source + offset, "weight": weight}
            )


def packed(batches, fold):
    """Pack the tiles produced by ``fold`` into rows of serialized matrix blocks."""
    for entries in fold(batches):
        yield from pack(entries).to_batches(_SLABS_AT_ONCE)


def walk_block(batches, features, relays, cells, passes, steps, restart):
    """Run the random walks for one group of start persons and yield their score matrices.

    The transition matrix is either received once and cached, or streamed once per step. The state
    holds the current scores of features and relays, followed by the features' previous scores,
    which are still propagating through patient nodes.
    """
    if (first_batch := next(batches, None)) is None:
        return
    starts, walk_idx, slot, share = _flatten_links(first_batch["records"][0])
    damping = 1 - restart
    num_nodes = features + relays
    blocks = unpack(chain([first_batch], batches))
    cached_blocks = list(blocks) if passes < steps - 2 else None
    state = np.zeros((num_nodes + features, len(starts)))
    state[slot, walk_idx] = damping * share
    for step in range(2, steps):
        matrix = cached_blocks or _iter_pass_blocks(blocks, cells)
        if step == 2:
            # The previous scores are still zero, so skip the blocks that only read them.
            matrix = (block for block in matrix if block[1].min() < num_nodes)
        next_scores = product(matrix, state, num_nodes)
        next_scores[slot, walk_idx] += restart * share
        np.multiply(state[:features], damping, out=state[num_nodes:])
        np.multiply(next_scores, damping, out=state[:num_nodes])
    yield from _serialize_score_matrices(starts, damping * state[:features])


def first_sheet(batches, features, factor):
    """Yield one initial score matrix per group of start persons: ``factor`` times their shares."""
    for records in chain.from_iterable(batch["records"] for batch in batches):
        starts, walk_idx, slot, share = _flatten_links(records)
        scores = np.zeros((features, len(starts)))
        scores[slot, walk_idx] = factor * share
        yield _serialize_score_matrix(starts, scores)


def bundle(batches):
    """Serialize chunks of consecutive whole records, each as one row of flat arrays."""
    for batch in batches:
        lengths = batch["slots"].value_lengths()
        for rows in run_slices(np.cumsum(lengths) // _TERMS_AT_ONCE):
            arrays = [
                lengths[rows],
                *(column.flatten() for column in batch[rows].columns),
            ]
            yield pa.record_batch(
                [[array.to_numpy().tobytes()] for array in arrays], [*_BUNDLE_TYPES]
            )


def bundle_links(batches):
    """Build bundles with person ``ids`` from ``(person_id, slot, share, inflow)`` rows.

    The input must be sorted by person.
    """
    buffered = []
    for batch in batches:
        ids = batch["person_id"].to_numpy()
        if sum(map(len, buffered)) + len(ids) >= _TERMS_AT_ONCE and (
            split_idx := ids.searchsorted(ids[-1])
        ):
            yield _serialize_bundle([*buffered, batch[:split_idx]])
            buffered, batch = [], batch[split_idx:]
        buffered.append(batch)
    if buffered:
        yield _serialize_bundle(buffered)


def carry(batches):
    """Propagate a score matrix from features to the bundled patients and back to features."""
    if (first_batch := next(batches, None)) is None:
        return
    ((starts, score_matrix),) = _deserialize_score_matrices([first_batch[:1]])
    scores_by_walk = np.ascontiguousarray(score_matrix.T)
    propagated = np.zeros_like(scores_by_walk)
    for batch in chain([first_batch], batches):
        for lengths, slot, share, inflow in _deserialize_bundles(batch):
            slot = slot.astype(np.intp)
            offsets = np.cumsum(lengths) - lengths
            for scores, sums in zip(scores_by_walk, propagated):
                patient_scores = np.add.reduceat(scores.take(slot) * inflow, offsets)
                sums += np.bincount(
                    slot, patient_scores.repeat(lengths) * share, len(sums)
                )
    yield _serialize_score_matrix(starts, propagated.T)


def add_sheets(batches):
    """Sum score matrices that have the same start persons, weighting each by its ``factor``."""
    starts, total = None, 0
    for batch in batches:
        for (starts, scores), factor in zip(
            _deserialize_score_matrices([batch]), batch["factor"].to_pylist()
        ):
            total += factor * scores
    if starts is not None:
        yield _serialize_score_matrix(starts, total)


def blend_block(batches, features):
    """Compute one start group's score matrices as weighted sums of the walks from single slots."""
    if (first_batch := next(batches, None)) is None:
        return
    starts, walk_idx, slot, share = _flatten_links(first_batch["records"][0])
    scores = np.zeros((len(starts), features))
    for origins, score_matrix in _deserialize_score_matrices(
        chain([first_batch], batches)
    ):
        mask = np.isin(slot, origins)
        scores_by_origin = np.ascontiguousarray(score_matrix.T)
        for row, origin, weight in zip(
            walk_idx[mask], origins.searchsorted(slot[mask]), share[mask]
        ):
            scores[row] += weight * scores_by_origin[origin]
    yield from _serialize_score_matrices(starts, scores.T)


def best_candidates(batches, k):
    """Yield the top ``k`` candidates per walk for each score matrix and its candidate group."""
    shards = {}
    for batch in batches:
        groups = zip(batch["group"].to_pylist(), batch["records"])
        for (group, records), (starts, score_matrix) in zip(
            groups, _deserialize_score_matrices([batch])
        ):
            if group not in shards:
                shards[group] = _build_shard(records)
            yield _top_k_scores(*shards[group], starts, score_matrix, k)


def best_in_bundles(batches, k):
    """Yield each bundle's top ``k`` persons per walk, excluding the start and ``barred`` ids."""
    if (first_batch := next(batches, None)) is None:
        return
    ((starts, score_matrix),) = _deserialize_score_matrices([first_batch[:1]])
    scores_by_walk = np.ascontiguousarray(score_matrix.T)
    for batch in chain([first_batch], batches):
        persons = zip(batch["ids"], batch["barred"].to_pylist())
        for (ids, excluded_ids), (lengths, slot, _, inflow) in zip(
            persons, _deserialize_bundles(batch)
        ):
            slot, offsets = slot.astype(np.intp), np.cumsum(lengths) - lengths
            scores = np.stack(
                [
                    np.add.reduceat(vector.take(slot) * inflow, offsets)
                    for vector in scores_by_walk
                ]
            )
            ids = ids.values.to_numpy()
            scores *= (starts[:, None] != ids) & ~np.isin(ids, excluded_ids or [])
            walk_idx, row = largest(scores, k, nine_digits)
            yield _to_score_batch(starts[walk_idx], ids[row], scores[walk_idx, row])


def best_after_walk(batches, walk, k):
    """Run ``walk`` for one start group and yield the top ``k`` per walk and ``candidates`` row.

    Candidate rows follow the rows that ``walk`` consumes, and one batch may contain both kinds.
    """
    last_batch = []

    def iter_walk_batches():
        for batch in batches:
            last_batch[:] = [batch]
            yield batch
            if batch["candidates"].null_count < len(batch):
                return

    score_matrices = list(_deserialize_score_matrices(walk(iter_walk_batches())))
    for batch in chain(last_batch, batches):
        for shard in map(_build_shard, batch["candidates"].drop_null()):
            yield from (_top_k_scores(*shard, *matrix, k) for matrix in score_matrices)


def link_scores(sheets, links):
    """Score each link of ``neighbour_id`` for the walk from ``person_id``, using one matrix."""
    ((starts, score_matrix),) = _deserialize_score_matrices(sheets.to_batches())
    ids, slot, weight = (
        links[name].to_numpy() for name in ("person_id", "slot", "weight")
    )
    contributions = weight * score_matrix[slot, np.searchsorted(starts, ids)]
    return pa.table(
        _to_score_batch(ids, links["neighbour_id"].to_numpy(), contributions)
    )


def _split_high_low(terms):
    """Split terms into multiples of 2^-50 and 2^-78, which sum exactly for totals up to 1."""
    parts = np.empty(len(terms), complex)
    rounding_bias = 1.5 * 2.0**-26
    parts.real = high = terms + 4 - 4
    parts.imag = terms - high + rounding_bias - rounding_bias
    return parts


def _serialize_bundle(batches):
    ids, *links = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    ids, lengths = np.unique(ids, return_counts=True)
    order = np.argsort(np.arange(len(ids)).repeat(lengths) << 32 | links[0])
    arrays = [lengths.astype(np.int32), *(column[order] for column in links)]
    return pa.record_batch(
        [[ids], *([array.tobytes()] for array in arrays)], ["ids", *_BUNDLE_TYPES]
    )


def _deserialize_bundles(batch):
    for row in zip(*batch.select([*_BUNDLE_TYPES]).columns):
        yield map(
            np.frombuffer, (value.as_buffer() for value in row), _BUNDLE_TYPES.values()
        )


def _iter_pass_blocks(blocks, cells):
    while cells:
        yield (block := next(blocks))
        cells -= block[-1].size


def _flatten_links(records):
    """Return the sorted person ids, and the person index, slot and weight of each link."""
    ids, slots, weights = records.values.sort(by="person_id").flatten()
    columns = ids, slots.value_parent_indices(), slots.flatten(), weights.flatten()
    return [column.to_numpy() for column in columns]


def _build_shard(records):
    ids, *entries = _flatten_links(records)
    stripes = (
        [column[rows] for column in entries]
        for rows in run_slices(entries[0] // TILE_TARGETS)
    )
    return ids, [block for stripe in stripes for block in build_matrix_blocks(*stripe)]


def _top_k_scores(ids, blocks, starts, sheet, k):
    scores = product(blocks, sheet, len(ids)).T
    scores *= starts[:, None] != ids
    walk_idx, row = largest(scores, k, nine_digits)
    return _to_score_batch(starts[walk_idx], ids[row], scores[walk_idx, row])


def _serialize_score_matrices(starts, scores):
    for chunk in run_slices(np.arange(len(starts)) // _SHEET_WALKS):
        yield _serialize_score_matrix(starts[chunk], scores[:, chunk])


def _serialize_score_matrix(starts, scores):
    return pa.record_batch(
        {"sheet": starts[:1], "starts": [starts], "scores": [scores.tobytes()]}
    )


def _deserialize_score_matrices(batches):
    for batch in batches:
        for starts, scores in zip(batch["starts"], batch["scores"]):
            matrix = np.frombuffer(scores.as_buffer()).reshape(-1, len(starts))
            yield starts.values.to_numpy(), matrix


def _to_score_batch(*columns):
    return pa.record_batch(list(columns), ["person_id", "neighbour_id", "score"])
