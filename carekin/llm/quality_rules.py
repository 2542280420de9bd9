"""Quality filtering with document-level thresholds and per-line classification.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate from its
features and the labels of adjacent lines. A document is kept if its content share is high enough.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode_outer

from carekin.llm.corpus import sample_labelled_docs
from carekin.llm.kernels.arrays import sizes_to_bounds, lists, to_struct_array
from carekin.llm.kernels.crf import Crf
from carekin.llm.kernels.lines import RULE_WEIGHTS, Lines
from carekin.llm.steps import per_text

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
RUN_LINES = 4
SEQUENCE_LINES = 16

# Untrained default: the rule weights, plus transition scores that favour the previous line's label.
DEFAULT_LINE_MODEL = Crf(list(RULE_WEIGHTS.values()), [[0.0, -1.0], [-1.0, 0.0]])

_VERDICT_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, content_share DOUBLE, boilerplate_lines ARRAY<BIGINT>
"""


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 40_000,
) -> Crf:
    """Train the CRF on up to ``max_lines`` lines from up to ``max_documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``; each line inherits its document's label. Short runs
    of lines from different documents are concatenated into sequences so that the model also sees
    transitions between content and boilerplate. If there are no labelled lines, the result equals
    ``DEFAULT_LINE_MODEL``.
    """

    def extract_line_features(texts):
        lines = Lines(texts)
        features = lines.features()
        feature_rows = lists(
            features.ravel(), np.arange(len(features) + 1) * len(RULE_WEIGHTS)
        )
        return lists(feature_rows, lines.bounds)

    sample_df = sample_labelled_docs(docs, labels, "quality", max_documents)
    exploded_lines = posexplode_outer(
        per_text(extract_line_features, "ARRAY<ARRAY<DOUBLE>>")
    )
    train_table = (
        sample_df.select("doc_id", "label", exploded_lines.alias("line", "features"))
        .filter("line IS NOT NULL")
        .orderBy(expr(f"xxhash64(doc_id, line DIV {RUN_LINES})"), "line", "features")
        .limit(max_lines)
        .toArrow()
    )
    features = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(RULE_WEIGHTS))
    )
    line_labels = train_table["label"].to_numpy().astype(int)
    return DEFAULT_LINE_MODEL.fitted(features, line_labels, SEQUENCE_LINES, penalty=1.0)


def assess_quality(
    docs: DataFrame,
    model: Crf = DEFAULT_LINE_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Return ``doc_id`` and the quality metrics for every row, without a shuffle.

    - ``n_words``, ``word_chars``: number of words and of code points in those words.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in five-word windows that occur more than once in the text.
    - ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` repeated.
    - ``boilerplate_lines``: zero-based line numbers. Blank lines are not labelled.
    - ``content_share``: fraction of ``word_chars`` in content lines. It is 0 for null, empty or
      blank text, which also fails the base checks.
    - ``kept``: the base checks pass and ``content_share`` is at least ``min_content_share``.
    """
    verdict = _build_verdict_column(model, min_content_share).alias("verdict")
    return docs.select("doc_id", verdict).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    model: Crf = DEFAULT_LINE_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``assess_quality`` marks as ``kept``."""
    return docs.filter(_build_verdict_column(model, min_content_share)["kept"])


def _build_verdict_column(model: Crf, min_content_share: float) -> Column:
    def compute_verdicts(texts):
        lines = Lines(texts)
        is_content = model.viterbi(lines.features(), lines.bounds)
        n_words, n_chars, n_repeats = map(
            lines.per_text, (lines.words, lines.chars, lines.repeats)
        )
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeats > MAX_REPEAT_PERCENT * n_words
        )
        content_share = lines.per_text(lines.chars * is_content) / np.maximum(
            n_chars, 1
        )
        return to_struct_array(
            n_words=n_words,
            word_chars=n_chars,
            n_symbols=lines.per_text(lines.bytes["symbol"]),
            n_dup_lines=lines.per_text(lines.duplicate),
            n_repeat_words=n_repeats,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= min_content_share),
            content_share=content_share,
            boilerplate_lines=lists(
                lines.numbers[~is_content], sizes_to_bounds(lines.per_text(~is_content))
            ),
        )

    return per_text(compute_verdicts, _VERDICT_SCHEMA)
