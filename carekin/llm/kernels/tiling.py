"""Seed and excerpt extraction, and Running Karp-Rabin Greedy String Tiling (Wise, 1993)."""

from itertools import accumulate
from string import punctuation, whitespace

import numpy as np
import pyarrow.compute as pc

from carekin.llm.kernels.arrays import (
    covered,
    expand_groups,
    lists,
    find_run_bounds,
    to_struct_array,
)
from carekin.llm.kernels.hashing import GOLDEN_RATIO_64, rolling_fingerprints, mix_hash
from carekin.llm.kernels.words import TokenizedTexts, byte_class

_SEPARATORS = byte_class((whitespace + punctuation).encode())
_PRIME = (1 << 61) - 1


def excerpts(texts, min_match, wanted=None):
    """Return each text's seeds that pass the optional ``wanted`` filter, with starts and tokens."""
    words = TokenizedTexts(pc.utf8_lower(texts), _SEPARATORS)
    starts = words.windows(min_match)
    seeds = rolling_fingerprints(words.hashes, min_match)[starts]
    if wanted is not None:
        mask = wanted.may_hold(seeds)
        starts, seeds = starts[mask], seeds[mask]
    positions = np.flatnonzero(covered(starts, starts + min_match, len(words)))
    bounds = np.searchsorted(starts, words.bounds)
    return to_struct_array(
        seeds=lists(seeds, bounds),
        starts=lists(starts - words.bounds[words.owners[starts]], bounds),
        tokens=lists(words.hashes[positions], np.searchsorted(positions, words.bounds)),
    )


def find_matched_runs(item, item_starts, doc_starts, min_match):
    """Return the document tokens and positions covered by seeds shared with ``item``.

    ``item_starts`` and ``doc_starts`` give the start of each shared seed on either side. Identical
    runs are tiled earliest first, so their number is capped at the number of tiles that fit in the
    item, however often the document repeats a phrase.
    """
    offsets = np.arange(min_match)
    positions, first_idx = np.unique(doc_starts[:, None] + offsets, return_index=True)
    tokens = item[(item_starts[:, None] + offsets).ravel()[first_idx]]
    run_bounds = find_run_bounds(positions - np.arange(len(positions)))
    run_idx, run_offset = expand_groups(np.diff(run_bounds))
    run_hashes = np.add.reduceat(
        mix_hash((tokens ^ run_offset).view(np.uint64)), run_bounds[:-1]
    )
    order = np.argsort(run_hashes, kind="stable")
    duplicate_rank = np.empty(len(run_hashes), np.int64)
    _, duplicate_rank[order] = expand_groups(
        np.diff(find_run_bounds(run_hashes[order]))
    )
    keep_mask = duplicate_rank[run_idx] < len(item) // min_match
    return tokens[keep_mask].tolist(), positions[keep_mask].tolist()


def greedy_string_tiling(item, tokens, positions, min_match):
    """Return tiles as ``(start in item, start in document, length)``, longest first.

    The document is passed as only the ``tokens`` that can be part of a tile, and their
    ``positions``. Ties are broken by the earliest start in the item, then in the document.
    """
    item = _TokenSequence(item, range(len(item)))
    document = _TokenSequence(tokens, positions)
    tiles = []
    length = min(len(item.tokens), len(tokens)) + 1
    while length := _find_longest_match(item, document, min_match, length - 1):
        doc_starts = {}
        for start, fingerprint in document.scan(length):
            doc_starts.setdefault(fingerprint, []).append(start)
        candidates = {
            fingerprint: iter(starts) for fingerprint, starts in doc_starts.items()
        }
        for start, fingerprint in item.scan(length):
            for doc_start in candidates.get(fingerprint, ()):
                if document.is_free(doc_start, length):
                    item.mark(start, length)
                    document.mark(doc_start, length)
                    tiles.append((start, positions[doc_start], length))
                    break
    return tiles


def _find_longest_match(item, document, min_length, max_length):
    """Binary search for the length of the longest unmarked match; return 0 if there is none."""
    best_length = 0
    while min_length <= max_length:
        length = (min_length + max_length) // 2
        item_hashes = {fingerprint for _, fingerprint in item.scan(length)}
        if item_hashes and any(
            fingerprint in item_hashes for _, fingerprint in document.scan(length)
        ):
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
    return best_length


class _TokenSequence:
    def __init__(self, tokens, positions):
        self.tokens = tokens
        self.places = positions
        self.marks = bytearray(len(tokens))
        self.running = list(
            accumulate(
                tokens, lambda acc, x: (acc * GOLDEN_RATIO_64 + x) % _PRIME, initial=0
            )
        )

    def is_free(self, start, length):
        is_contiguous = (
            self.places[start + length - 1] - self.places[start] == length - 1
        )
        return is_contiguous and self.marks.find(1, start, start + length) < 0

    def mark(self, start, length):
        self.marks[start : start + length] = b"\1" * length

    def scan(self, length):
        """Yield the start and fingerprint of each contiguous window still unmarked when reached."""
        base_power = pow(GOLDEN_RATIO_64, length, _PRIME)
        prefix_hashes = self.running
        for start in range(len(self.tokens) - length + 1):
            if self.is_free(start, length):
                yield start, (
                    prefix_hashes[start + length] - prefix_hashes[start] * base_power
                ) % _PRIME
