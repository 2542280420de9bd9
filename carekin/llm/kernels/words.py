"""Vectorised word tokenization, with words stored as byte ranges and hashes over one buffer."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carekin.llm.kernels.arrays import find_run_bounds, unpack_binary
from carekin.llm.kernels.hashing import hash_ranges

# Process texts in slices of about this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


def byte_class(byte_values):
    """Return a 256-entry boolean lookup table that is true for each of ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = byte_class(b" \t\n\v\f\r")


def iter_slices(texts, target_bytes=SLICE_BYTES):
    """Return consecutive row slices of about ``target_bytes``. A longer text is never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return [
        slice(*bounds)
        for bounds in pairwise(
            find_run_bounds(np.cumsum(lengths) // target_bytes).tolist()
        )
    ]


def iter_text_slices(batches):
    """Yield the ``text`` column of a task's batches, one slice at a time."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            yield batch["text"][row_slice]


class TokenizedTexts:
    """A batch of texts split into words over a shared byte buffer.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``, including an appended line feed. Its words
    are at indices ``bounds[i]:bounds[i + 1]`` of ``starts``, ``ends`` and ``hashes``.
    """

    def __init__(self, texts, separators=WHITE_SPACE):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.offsets = unpack_binary(terminated, np.uint8)
        edges = np.flatnonzero(np.diff(separators.take(self.data), prepend=True))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self):
        return len(self.starts)

    @cached_property
    def hashes(self):
        return hash_ranges(self.data, self.starts, self.ends)

    @cached_property
    def owners(self):
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, n):
        """Return the start index of every ``n``-word window that lies within a single text."""
        return np.flatnonzero(
            np.repeat(self.bounds[1:], self.counts) - np.arange(len(self)) >= n
        )
