"""Signature trees over tiles of sets, built and traversed level by level, vectorised over trees."""

import numpy as np
import pyarrow as pa

from carekin.llm.kernels.arrays import (
    expand_groups,
    find_run_bounds,
    unpack_binary,
    rebatch_by_key,
)

# Join sides within a tile: either one tree is self-joined, or a left tree is joined to a right one.
BOTH, LEFT, RIGHT = range(3)
MAX_FRONTIER = 4096

# The fields that summarise a node's subtree, and the reducer that aggregates each from children.
_FIELD_REDUCERS = {
    "signature": np.bitwise_or,
    "smallest": np.minimum,
    "largest": np.maximum,
    "unsigned": np.maximum,
    "passed": np.minimum,
    "first_label": np.minimum,
    "last_label": np.maximum,
}


def candidate_pairs(batches, threshold):
    """Yield pairs of members that may be similar. Input must be sorted by tile, side and size."""
    for rows in rebatch_by_key(batches, "tile"):
        tile, side, member = (
            rows[name].to_numpy() for name in ("tile", "side", "member")
        )
        tree_bounds = find_run_bounds(tile, side)
        tile = tile[tree_bounds[:-1]]
        side = side[tree_bounds[:-1]]
        self_joined = np.flatnonzero(side == BOTH)
        left = np.flatnonzero(tile[:-1] == tile[1:])
        roots = np.concatenate([self_joined, left]), np.concatenate(
            [self_joined, left + 1]
        )
        for a, b in _traverse(
            _build_levels(rows, np.diff(tree_bounds)), *roots, threshold
        ):
            yield pa.record_batch({"a": member[a], "b": member[b]})


def _build_levels(rows, widths):
    """Build the trees bottom-up, returning each level's nodes and the bounds of their children."""
    signature = unpack_binary(rows["signature"], np.uint64)[0].reshape(
        rows.num_rows, -1
    )
    size = rows["size"].to_numpy().astype(np.int64)
    label = rows["label"].to_numpy()
    nodes = {
        "signature": signature,
        "smallest": size,
        "largest": size,
        "unsigned": size - _popcount(signature),
        "passed": rows["position"].to_numpy(),
        "first_label": label,
        "last_label": label,
    }
    levels = [(nodes, None)]
    while widths.max() > 1:
        _, offsets = expand_groups(widths)
        first_children = np.flatnonzero(offsets % 2 == 0)
        nodes = {
            name: reducer.reduceat(nodes[name], first_children)
            for name, reducer in _FIELD_REDUCERS.items()
        }
        levels.append((nodes, np.append(first_children, len(offsets))))
        widths = (widths + 1) // 2
    return levels


def _traverse(levels, a, b, threshold):
    """Traverse from root pairs depth-first in bounded batches, yielding the unpruned leaf pairs."""
    stack = [(len(levels) - 1, a, b)]
    while stack:
        height, a, b = stack.pop()
        if len(a) > MAX_FRONTIER:
            stack.append((height, a[MAX_FRONTIER:], b[MAX_FRONTIER:]))
            a, b = a[:MAX_FRONTIER], b[:MAX_FRONTIER]
        nodes, children = levels[height]
        is_candidate = _may_reach_threshold(nodes, a, b, threshold)
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield a, b
        elif len(a):
            a, b = a[:, None], b[:, None]
            child_a = children[a] + [0, 0, 1, 1]
            child_b = children[b] + [0, 1, 0, 1]
            is_valid = (
                (child_a < children[a + 1])
                & (child_b < children[b + 1])
                & (child_a <= child_b)
            )
            stack.append((height - 1, child_a[is_valid], child_b[is_valid]))


def _may_reach_threshold(nodes, a, b, threshold):
    """Check whether differently labelled sets under ``a`` and ``b`` could meet the threshold.

    The overlap of two sets is at most their common bits plus the shingles lost to bit collisions
    (``unsigned``). It also excludes the shingles before their first common one (``passed``).
    """
    signature = nodes["signature"]
    collisions = nodes["unsigned"]
    min_size = nodes["smallest"]
    overlap = _popcount(signature[a] & signature[b]) + np.minimum(
        collisions[a], collisions[b]
    )
    for node in (a, b):
        overlap = np.minimum(overlap, nodes["largest"][node] - nodes["passed"][node])
    union = min_size[a] + min_size[b] - overlap
    min_label = nodes["first_label"]
    max_label = nodes["last_label"]
    labels_differ = np.minimum(min_label[a], min_label[b]) < np.maximum(
        max_label[a], max_label[b]
    )
    return labels_differ & (
        overlap * threshold.denominator >= union * threshold.numerator
    )


def _popcount(signatures):
    return np.bitwise_count(signatures).sum(axis=1, dtype=np.int64)
