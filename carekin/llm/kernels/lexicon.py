"""Token counting, and encoding of tokens as the vocabulary ids (units) that the GRU predicts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from carekin.llm.kernels.arrays import (
    sizes_to_bounds,
    lists,
    pack_binary,
    to_struct_array,
    sums,
)
from carekin.llm.kernels.gru import END, SIDE, UNIT
from carekin.llm.kernels.words import TokenizedTexts, iter_text_slices

END_TOKEN = 0
UNITS_PER_STEM = 16
STEMS = 1 << 16
TOKENS_PER_BATCH = 2_000_000


def _tokenize(texts):
    """Return token hashes, two-byte stems and text offsets. Each text ends with ``END_TOKEN``."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    second_byte = words.data[words.starts + 1] * (words.ends > words.starts + 1)
    stems = words.data[words.starts].astype(np.int32) << 8 | second_byte
    text_ends = words.bounds[1:]
    tokens = np.insert(words.hashes.view(np.int64), text_ends, END_TOKEN)
    return tokens, np.insert(stems, text_ends, 0), sizes_to_bounds(words.counts + 1)


def count_tokens(batches):
    """Yield partial ``(token, stem, count)`` aggregates about every ``TOKENS_PER_BATCH`` tokens."""
    pending, num_tokens = [], 0
    for texts in iter_text_slices(batches):
        pending.append(_tokenize(texts)[:2])
        num_tokens += len(pending[-1][0])
        if num_tokens >= TOKENS_PER_BATCH:
            yield _aggregate_token_counts(pending)
            pending, num_tokens = [], 0
    if pending:
        yield _aggregate_token_counts(pending)


def _aggregate_token_counts(parts):
    tokens, stems = map(np.concatenate, zip(*parts))
    codes, unique_tokens = pd.factorize(tokens, size_hint=len(tokens) // 8)
    token_stems = np.zeros(len(unique_tokens), np.int32)
    token_stems[codes] = stems
    return pa.record_batch(
        {"token": unique_tokens, "stem": token_stems, "count": np.bincount(codes)}
    )


class Lexicon:
    """A vocabulary of the most frequent tokens, end token first, that maps any token to a unit.

    The first ``own_units`` tokens each have a dedicated unit. Any other token maps to the unit for
    its stem (its first two bytes, a good indicator of language). Rare stems share the last unit.
    """

    def __init__(self, tokens, stems, counts, stem_counts, units=SIDE * SIDE):
        self.own_units = units - max(units // UNITS_PER_STEM, 1)
        num_dedicated = min(len(tokens), self.own_units)
        shared_counts = stem_counts - np.bincount(
            stems[:num_dedicated], counts[:num_dedicated], STEMS
        )
        self.unit_of_stem = np.full(STEMS, units - 1, UNIT)
        frequent_stems = np.argsort(-shared_counts, kind="stable")[
            : units - self.own_units
        ]
        self.unit_of_stem[frequent_stems] = np.arange(self.own_units, units)
        # Add one to each shared unit's count to reserve probability mass for unseen tokens.
        self.unit_counts = np.bincount(self.unit_of_stem, shared_counts, units) + 1
        self.unit_counts[:num_dedicated] = counts[:num_dedicated]
        self.tokens = pd.Index(tokens)
        self.counts = np.append(counts, 0)

    def encode(self, texts):
        """Return each text's units, sums over frequent tokens, and rare tokens to look up later."""
        tokens, stems, bounds = _tokenize(texts)
        rank = self.tokens.get_indexer(tokens)
        is_rare, counts = rank < 0, self.counts[rank]
        units = np.where(
            is_rare | (rank >= self.own_units), self.unit_of_stem[stems], rank
        )
        units[bounds[1:] - 1] = END
        within_unit_probs = np.maximum(counts, 1) / self.unit_counts[units]
        return to_struct_array(
            units=pack_binary(units.astype(UNIT), bounds),
            known=sums(~is_rare, bounds),
            smoothed=np.add.reduceat(np.log10(counts + 1), bounds[:-1]),
            within_units=np.add.reduceat(np.log10(within_unit_probs), bounds[:-1]),
            rare=lists(tokens[is_rare], sizes_to_bounds(sums(is_rare, bounds))),
        )
