"""Per-line and per-text features used by the quality rules."""

from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np

from carekin.llm.kernels.arrays import covered, sums
from carekin.llm.kernels.hashing import rolling_fingerprints, hash_ranges
from carekin.llm.kernels.words import TokenizedTexts, byte_class

REPEAT_WORDS = 5

# Default (untrained) weight of each line feature. Positive weights favour the content class.
RULE_WEIGHTS = {
    "always": 3.0,
    "shortness": -1.5,
    "symbols_per_word": -7.0,
    "exclamations_per_word": -4.0,
    "capital_share": -4.0,
    "digit_share": -4.0,
    "markup_share": -6.0,
    "unfinished": -1.0,
    "stutter_share": -6.0,
    "repeat_share": -1.0,
    "duplicate": -1.5,
}

# UTF-8 encodes a non-ASCII character as one leading byte plus continuation ("following") bytes.
_BYTE_CATEGORIES = {
    "markup": range(128),
    "space": whitespace.encode(),
    "plain": (ascii_lowercase + ".,;:?'\"-()").encode(),
    "capital": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "symbol": b"#*$%&|<>",
    "exclamation": b"!",
    "following": range(0x80, 0xC0),
    "leading": range(0xC0, 0x100),
}
_CATEGORY_BY_BYTE = np.zeros(256, np.int64)
for _number, _members in enumerate(_BYTE_CATEGORIES.values()):
    _CATEGORY_BY_BYTE[list(_members)] = _number
_SENTENCE_END_BYTES = byte_class([*b".?!\"')", *range(0x80, 0xC0)])


class Lines:
    """Statistics for non-blank lines. Text ``i`` spans lines ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts):
        words = TokenizedTexts(texts)
        ends = np.flatnonzero(words.data == ord("\n"))
        starts = np.concatenate([[0], ends[:-1] + 1])
        first_words = np.searchsorted(words.starts, starts)
        non_blank = np.flatnonzero(np.diff(first_words, append=len(words)))
        word_bounds = np.append(first_words[non_blank], len(words))
        text_ids = words.owners[word_bounds[:-1]]

        self.bounds = np.searchsorted(starts[non_blank], words.offsets)
        self.numbers = non_blank - np.searchsorted(starts, words.offsets)[text_ids]
        self.words = np.diff(word_bounds)
        self.bytes = dict(
            zip(
                _BYTE_CATEGORIES,
                _count_byte_categories(words.data, ends - starts + 1)[non_blank].T,
            )
        )
        self.chars = (
            (ends - starts + 1)[non_blank]
            - self.bytes["space"]
            - self.bytes["following"]
        )
        self.finished = _SENTENCE_END_BYTES[
            words.data[words.ends[word_bounds[1:] - 1] - 1]
        ]
        self.duplicate, _ = _flag_repeats(
            hash_ranges(words.data, starts[non_blank], ends[non_blank]), text_ids
        )

        repeats_previous = words.hashes == np.roll(words.hashes, 1)
        repeats_previous[word_bounds[:-1]] = False
        self.stutters = sums(repeats_previous, word_bounds)

        windows = words.windows(REPEAT_WORDS)
        ngram_hashes = rolling_fingerprints(words.hashes, REPEAT_WORDS)[windows]
        windows = windows[
            np.logical_or(*_flag_repeats(ngram_hashes, words.owners[windows]))
        ]
        self.repeats = sums(
            covered(windows, windows + REPEAT_WORDS, len(words)), word_bounds
        )

    def features(self):
        """Return the feature matrix: one row per line, one column per rule, values in [0, 1]."""
        chars = np.maximum(self.chars, 1)
        values = {
            "always": np.ones(len(chars)),
            "shortness": 1 / self.words,
            "symbols_per_word": self.bytes["symbol"] / self.words,
            "exclamations_per_word": self.bytes["exclamation"] / self.words,
            "capital_share": self.bytes["capital"] / chars,
            "digit_share": self.bytes["digit"] / chars,
            "markup_share": self.bytes["markup"] / chars,
            "unfinished": ~self.finished,
            "stutter_share": self.stutters / self.words,
            "repeat_share": self.repeats / self.words,
            "duplicate": self.duplicate,
        }
        return np.minimum(np.column_stack([values[rule] for rule in RULE_WEIGHTS]), 1)

    def per_text(self, values):
        return sums(values, self.bounds)


def _count_byte_categories(data, lengths):
    bins = np.repeat(
        np.arange(len(lengths)) * len(_BYTE_CATEGORIES), lengths
    ) + _CATEGORY_BY_BYTE.take(data)
    return np.bincount(bins, minlength=len(lengths) * len(_BYTE_CATEGORIES)).reshape(
        -1, len(_BYTE_CATEGORIES)
    )


def _flag_repeats(hashes, text_ids):
    """Return two masks: whether each hash also occurs earlier, and later, in the same text."""
    keys = hashes + text_ids.view(np.uint64)
    order = np.argsort(keys, kind="stable")
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    occurs_earlier, occurs_later = np.zeros((2, len(keys)), bool)
    occurs_earlier[order[duplicates + 1]] = occurs_later[order[duplicates]] = True
    return occurs_earlier, occurs_later
