"""The gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) between words.

Similarity is based on shared three-letter subsequences, which need not be contiguous. Each skipped
letter multiplies the weight of a match by ``DECAY``. Words are NumPy byte strings.

Terms are quantized to fixed point before they are multiplied and added. This makes the sums exact,
so a word's value doesn't depend on summation order, which varies with the other words in its batch.
"""

from functools import cached_property
from itertools import combinations
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carekin.llm.kernels.arrays import (
    sizes_to_bounds,
    distinct,
    expand_groups,
    lists,
    find_run_bounds,
    to_struct_array,
    sums,
)
from carekin.llm.kernels.hashing import hash_ranges
from carekin.llm.kernels.words import WHITE_SPACE, TokenizedTexts, byte_class

DECAY = 0.7
MAX_LETTERS = 20
MAX_CACHE_SIZE = 1 << 21
_IGNORED_BYTES = WHITE_SPACE | byte_class(
    [*range(32), *(digits + punctuation).encode()]
)
_TERMS_AT_ONCE = 1 << 17


class NormalisedWords:
    """The lowercased words of a batch of texts, with ASCII digits and punctuation removed.

    Consecutive single letters are merged into one word. Words over ``MAX_LETTERS`` bytes are split
    into overlapping parts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, texts):
        words = TokenizedTexts(pc.utf8_lower(texts))
        is_letter = ~_IGNORED_BYTES.take(words.data)
        self.letters = words.data[is_letter]
        letter_offsets = sizes_to_bounds(is_letter)
        starts, ends = letter_offsets[words.starts], letter_offsets[words.ends]
        starts, ends, text_ids = (
            a[ends > starts] for a in (starts, ends, words.owners)
        )
        run_bounds = find_run_bounds(np.where(ends - starts == 1, -1, starts), text_ids)
        starts, ends, text_ids = (
            starts[run_bounds[:-1]],
            ends[run_bounds[1:] - 1],
            text_ids[run_bounds[:-1]],
        )

        stride = MAX_LETTERS // 2
        word_idx, part_idx = expand_groups(np.maximum((ends - starts - 1) // stride, 1))
        self.starts = starts[word_idx] + stride * part_idx
        self.ends = np.minimum(self.starts + MAX_LETTERS, ends[word_idx])
        self.bounds = np.searchsorted(text_ids[word_idx], np.arange(len(texts) + 1))

    def __getitem__(self, indices):
        positions = self.starts[indices, None] + np.arange(MAX_LETTERS)
        letters = self.letters.take(positions, mode="clip") * (
            positions < self.ends[indices, None]
        )
        return letters.view(f"S{MAX_LETTERS}").ravel()


def spell(texts):
    words = NormalisedWords(texts)
    return lists(pa.array(words[:], pa.binary()), words.bounds)


class Landmarks:
    """A small set of landmark words against which normalised kernel values are computed.

    ``features`` has one column per landmark and one row per subsequence found in any landmark.
    """

    def __init__(self, words):
        alphabet = distinct(np.append(words.view(np.uint8), 0))
        self.base = len(alphabet) + 1
        self.digits = np.zeros(256, np.int64)
        self.digits[alphabet] = np.arange(1, self.base)
        terms = list(self._terms(words, _TERMS_AT_ONCE))
        unique_codes = distinct(
            np.concatenate([codes.ravel() for _, codes, _, _ in terms])
        )
        self.rows = np.zeros(self.base**3, np.int32)
        self.rows[unique_codes] = np.arange(1, len(unique_codes) + 1)
        self.features = np.zeros((len(unique_codes) + 1, len(words)))
        for indices, codes, weights, norms in terms:
            np.add.at(
                self.features, (self.rows[codes], indices), weights[:, None] / norms
            )
        self.features = _quantize(self.features)

    def kernel(self, words, features=None):
        """Return the kernel matrix, with one row per word and one column per landmark.

        If ``features`` is given, the columns are its weighted sums of landmarks instead.
        """
        features = self.features if features is None else features
        values = np.zeros((len(words), features.shape[1]))
        for indices, codes, weights, norms in self._terms(
            words, _TERMS_AT_ONCE // values.shape[1]
        ):
            matched = features.take(self.rows.take(codes), axis=0)
            values[indices] = np.tensordot(weights, matched, 1) / norms[:, None]
        return values

    def _terms(self, words, terms_per_batch):
        """Yield indices, subsequence codes, weights and norms of zero-padded words, by length."""
        lengths = np.strings.str_len(words)
        padded = np.pad(
            words.view(np.uint8).reshape(-1, words.itemsize), [(0, 0), (1, 1)]
        )
        for length in distinct(lengths):
            first, second, third = _TRIPLES[length]
            weights = _quantize(DECAY ** (third - first - 2))
            same_length = np.flatnonzero(lengths == length)
            batch_size = terms_per_batch // len(weights) + 8
            for indices in np.split(
                same_length, range(batch_size, len(same_length), batch_size)
            ):
                letters = padded[indices, : length + 2].T.copy()
                letter_ids = self.digits[letters]
                codes = (
                    (letter_ids * self.base**2)[first]
                    + (letter_ids * self.base)[second]
                    + letter_ids[third]
                )
                yield indices, codes, weights, np.sqrt(_self_kernel(letters))


_TRIPLES = {
    n: np.array(list(combinations(range(n + 2), 3))).T
    for n in range(1, MAX_LETTERS + 1)
}


def _self_kernel(letters):
    """Compute K(w, w): over equal middle letters, sum the decayed matches before times after."""
    gaps = np.subtract.outer(range(len(letters)), range(len(letters))) - 1
    decay = _quantize(np.where(gaps >= 0, DECAY**gaps, 0))
    matches = (letters[:, None] == letters).astype(float)
    before, after = (
        np.tensordot(weights, weights @ matches, 1) for weights in (decay, decay.T)
    )
    return _quantize(before * matches * after).sum(axis=(0, 1))


def _quantize(values):
    return np.rint(values * 2.0**20) / 2.0**20


class WordClassifier:
    """The decision function of a kernel machine with these ``coefficients`` and a bias of -1."""

    def __init__(self, landmarks, coefficients):
        self.landmark_words = landmarks
        self.coefficients = coefficients

    def __reduce__(self):
        return type(self), (self.landmark_words, self.coefficients)

    def of_words(self, words):
        landmarks, combined_features = self._combined_landmarks
        return landmarks.kernel(words, combined_features)[:, 0] - 1

    def __call__(self, texts):
        """Return each text's top-scoring word, top two margins and fraction of positive margins.

        The top-scoring word is returned as ``witness``, with ties going to the first occurrence.
        If a text has too few words, the missing witness is null and missing margins are ``-inf``.
        """
        words = NormalisedWords(texts)
        margins = self._of_spellings(words)
        word_counts = np.diff(words.bounds)
        density = sums(margins > 0, words.bounds) / np.maximum(word_counts, 1)
        starts = words.bounds[:-1][word_counts > 0]
        top_margins = np.full((2, len(texts)), -np.inf)
        top_margins[0, word_counts > 0] = np.maximum.reduceat(margins, starts)
        top_idx = np.flatnonzero(margins == np.repeat(top_margins[0], word_counts))
        top_idx = top_idx[np.searchsorted(top_idx, starts)]
        margins[top_idx] = -np.inf
        top_margins[1, word_counts > 0] = np.maximum.reduceat(margins, starts)
        top_words = np.zeros(len(texts), f"S{MAX_LETTERS}")
        top_words[word_counts > 0] = words[top_idx]
        top_words = pa.array(top_words, pa.binary(), mask=word_counts == 0)
        return to_struct_array(
            witness=top_words,
            margin=top_margins[0],
            second=top_margins[1],
            density=density,
        )

    def _of_spellings(self, words):
        """Return each word's margin, using a fixed-size cache as most words recur within a task."""
        cached_hashes, cached_margins = self._remembered
        hashes = hash_ranges(words.letters, words.starts, words.ends)
        slots = (hashes & (MAX_CACHE_SIZE - 1)).view(np.int64)
        margins = cached_margins[slots]
        misses = np.flatnonzero(cached_hashes[slots] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        margins[misses] = self.of_words(words[misses[first_idx]])[inverse]
        cached_hashes[slots[misses]], cached_margins[slots[misses]] = (
            hashes[misses],
            margins[misses],
        )
        return margins

    @cached_property
    def _remembered(self):
        return np.zeros(MAX_CACHE_SIZE, np.uint64), np.zeros(MAX_CACHE_SIZE, np.float32)

    @cached_property
    def _combined_landmarks(self):
        landmarks = Landmarks(self.landmark_words)
        return landmarks, _quantize(landmarks.features @ self.coefficients[:, None])
