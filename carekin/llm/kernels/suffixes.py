"""Repeated-span detection: sample suffixes by minimiser, sort them, and extend neighbour matches.

A **window** is a word sequence of the minimum repeat length. Its minimiser is the smallest **seed**
hash starting at one of its first ``reach`` words; the seed length is chosen so that every such seed
fits in the window. Identical windows therefore select the same offset, wherever they occur. A
suffix is stored as its seed plus the context words that its windows cover on either side
(``leftwards`` and ``rightwards``), nearest first.
"""

import numpy as np
import pyarrow as pa

from carekin.llm.kernels.arrays import (
    sizes_to_bounds,
    covered,
    expand_groups,
    lists,
    pack_binary,
    find_run_bounds,
    to_struct_array,
    sums,
    unpack_binary,
)
from carekin.llm.kernels.hashing import rolling_fingerprints
from carekin.llm.kernels.words import TokenizedTexts, iter_slices

# Maximum number of sorted suffixes compared at once, regardless of how many share a seed.
RANGE_ROWS = 1 << 13
_PLACE_BITS = 31
_SUFFIX = {
    "seed": "int64",
    "place": "int32",
    "leftwards": "binary",
    "rightwards": "binary",
}
_SPAN = {"start": "int32", "end": "int32", "earlier": "bool"}


def compute_seed_reach(window):
    """Return a power-of-two reach that leaves at least a third of the window for the seed."""
    return 1 << max(2 * window // 3, 1).bit_length() - 1


def minimisers(texts, window):
    """Return each text's minimiser seeds, their positions, and the extent of their windows."""
    words = TokenizedTexts(texts)
    reach = compute_seed_reach(window)
    seeds = rolling_fingerprints(words.hashes, window - reach + 1)
    min_keys = seeds >> _PLACE_BITS << _PLACE_BITS | np.arange(
        len(seeds), dtype=np.uint64
    )
    for level in range(reach.bit_length() - 1):
        min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
    windows = words.windows(window)
    selected = (min_keys[windows] & ((1 << _PLACE_BITS) - 1)).view(np.int64)
    runs = find_run_bounds(selected)
    positions = selected[runs[:-1]]
    starts = windows[runs[:-1]]
    ends = windows[runs[1:] - 1] + window
    text_starts = words.bounds[words.owners[positions]]
    records = to_struct_array(
        seed=seeds[positions].view(np.int64),
        place=(positions - text_starts).astype(np.int32),
        left=(positions - starts).astype(np.int32),
        right=(ends - positions).astype(np.int32),
    )
    return lists(records, np.searchsorted(positions, words.bounds))


def cut_suffixes(batches, window):
    """Yield the ``chosen`` suffixes of each text, with their context words as 32-bit hashes."""
    seed_length = window - compute_seed_reach(window) + 1
    for batch in batches:
        for rows in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            words = TokenizedTexts(rows["text"])
            row_idx = rows["chosen"].value_parent_indices().to_numpy()
            seed, position, left, right = map(
                np.asarray, rows["chosen"].flatten().flatten()
            )
            hashes = words.hashes.astype(np.uint32)
            offset = words.bounds[row_idx] + position
            contexts = _read_word_ranges(
                hashes, offset - 1, left, -1
            ), _read_word_ranges(hashes, offset + seed_length, right - seed_length)
            yield _build_output_rows(
                rows, row_idx, dict(zip(_SUFFIX, (seed, position, *contexts)))
            )


def compare_neighbours(batches, window, side):
    """Yield repeated spans and unresolved suffixes from rows sorted by seed and ``side``.

    Two suffixes match in the window that starts ``d`` words to their left if they share ``d``
    words of left context and the rest of the window on the right. Each condition holds for a run
    of sorted neighbours. If the run on ``side`` touches a boundary of the current range, the window
    may also occur outside it. Its first suffix is then re-emitted as **unresolved**, trimmed to
    those windows.
    """
    reach = compute_seed_reach(window)
    lengths = {
        "leftwards": np.arange(reach),
        "rightwards": reach - 1 - np.arange(reach),
    }
    ranges = (
        b.slice(offset, RANGE_ROWS)
        for b in batches
        for offset in range(0, len(b), RANGE_ROWS)
    )
    for rows in ranges:
        seed, position = rows["seed"].to_numpy(), rows["place"].to_numpy()
        words = {name: unpack_binary(rows[name], np.uint32) for name in lengths}
        runs = {
            name: _number_matching_runs(seed, *words[name], lengths[name])
            for name in lengths
        }
        left, right = (np.diff(bounds) for _, bounds in words.values())

        row_idx, window_idx = expand_groups(left + right - reach + 2)
        shift = left[row_idx] - window_idx
        run_id = {name: ids[row_idx, shift] for name, ids in runs.items()}
        match = (run_id["leftwards"] * len(rows) + run_id["rightwards"]) * reach + shift
        is_first, is_repeated, occurs_earlier = _classify_windows(
            match, _rank_in_corpus_order(rows, position)[row_idx], len(rows)
        )

        first, last = _find_run_ranges(is_repeated, row_idx, occurs_earlier)
        starts = (position[row_idx] - shift).astype(np.int32)
        spans = starts[first], starts[last] + window, occurs_earlier[first]
        yield _build_output_rows(rows, row_idx[first], dict(zip(_SPAN, spans)))

        at_boundary = (run_id[side] == runs[side][0, shift]) | (
            run_id[side] == runs[side][-1, shift]
        )
        first, last = _find_run_ranges(is_first & at_boundary, row_idx)
        unresolved, sizes = row_idx[first], (shift[first], reach - 1 - shift[last])
        contexts = (
            _read_word_ranges(hashes, bounds[unresolved], size)
            for (hashes, bounds), size in zip(words.values(), sizes)
        )
        yield _build_output_rows(
            rows,
            unresolved,
            dict(zip(_SUFFIX, (seed[unresolved], position[unresolved], *contexts))),
        )


def remove_spans(texts, spans):
    """Remove spans that have an earlier occurrence; return each remaining text with statistics."""
    words, spans = TokenizedTexts(texts), spans.fill_null([])
    text_starts = words.bounds[spans.value_parent_indices().to_numpy()]
    start, end, occurs_earlier = (
        field.to_numpy(False) for field in spans.flatten().flatten()
    )
    start = text_starts + start
    end = text_starts + end
    removed = covered(start[occurs_earlier], end[occurs_earlier], len(words))
    runs = find_run_bounds(removed, words.owners)
    run_starts = runs[:-1][removed[runs[:-1]]]
    run_ends = runs[1:][removed[runs[:-1]]]

    # Remove each span with its trailing whitespace, and drop the line feed appended to each text.
    line_feeds = words.offsets[1:] - 1
    text_idx = words.owners[run_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_ends], line_feeds[text_idx]
    )
    cuts = np.sort(
        np.concatenate(
            [words.starts[run_starts], byte_ends, line_feeds, line_feeds + 1]
        )
    )
    keep_mask = np.repeat(np.arange(len(cuts)) % 2 == 0, np.diff(cuts, prepend=0))
    removed_bytes = np.bincount(
        text_idx, byte_ends - words.starts[run_starts], len(texts)
    ).astype(np.int64)
    removed_spans = to_struct_array(
        start=run_starts - words.bounds[text_idx], end=run_ends - words.bounds[text_idx]
    )
    return to_struct_array(
        n_words=words.counts,
        repeated_words=sums(covered(start, end, len(words)), words.bounds),
        removed_words=sums(removed, words.bounds),
        removed_spans=lists(removed_spans, np.searchsorted(run_starts, words.bounds)),
        kept_text=pack_binary(
            words.data[keep_mask],
            sizes_to_bounds(np.diff(words.offsets) - 1 - removed_bytes),
        ),
    )


def _read_word_ranges(words, starts, sizes, step=1):
    """Read ``sizes[i]`` words from each ``starts[i]`` and pack them into a binary array."""
    range_idx, offset = expand_groups(sizes)
    return pack_binary(words[starts[range_idx] + step * offset], sizes_to_bounds(sizes))


def _number_matching_runs(seeds, words, bounds, lengths):
    """Sort by seed and words; for each length, assign ids to runs sharing a prefix that long."""
    keys = np.zeros((len(seeds), 1 + len(lengths)), np.uint32)
    keys[:, 0], _ = expand_groups(np.diff(find_run_bounds(seeds)))
    keys[:, 1:][np.arange(len(lengths)) < np.diff(bounds)[:, None]] = words
    order = np.argsort(keys.view(f"S{keys[0].nbytes}").ravel())
    differs = keys[order[1:]] != keys[order[:-1]]
    prefix_lengths = (
        np.where(differs.any(axis=1), differs.argmax(axis=1), keys.shape[1]) - 1
    )
    run_ids = np.zeros((len(keys), len(lengths)), np.int64)
    run_ids[order[1:]] = np.cumsum(prefix_lengths[:, None] < lengths, axis=0)
    return run_ids


def _classify_windows(match, rank, ranks):
    """Return per-window masks: first in its match group, repeated, and occurs earlier."""
    order = np.argsort(match * ranks + rank)
    bounds, (first, last) = find_run_bounds(match[order]), np.empty(
        (2, len(order)), np.int64
    )
    first[order] = np.repeat(order[bounds[:-1]], np.diff(bounds))
    last[order] = np.repeat(order[bounds[1:] - 1], np.diff(bounds))
    return first == np.arange(len(order)), rank[first] < rank[last], rank[first] < rank


def _find_run_ranges(wanted, *keys):
    """Return the first and last index of each run where ``wanted`` is true and ``keys`` are fixed."""
    bounds = find_run_bounds(wanted, *keys)
    return bounds[:-1][wanted[bounds[:-1]]], bounds[1:][wanted[bounds[:-1]]] - 1


def _rank_in_corpus_order(rows, positions):
    """Dense-rank by document id (nulls last), text hash and position. Duplicate rows tie."""
    ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    keys = positions, rows["text_hash"].to_numpy(), ids
    order = np.lexsort(keys)
    ranks = np.empty(len(ids), np.int64)
    ranks[order], _ = expand_groups(
        np.diff(find_run_bounds(*(key[order] for key in keys)))
    )
    return ranks


def _build_output_rows(rows, indices, columns):
    """Build a batch of suffixes or spans. They share one schema, with unused columns left null."""
    key = {name: rows[name].take(indices) for name in ("doc_id", "text_hash")}
    nulls = {
        name: pa.nulls(len(indices), dtype) for name, dtype in (_SUFFIX | _SPAN).items()
    }
    return pa.record_batch(key | nulls | columns)
