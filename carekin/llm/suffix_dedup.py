"""Deduplicate long repeated passages using a sparse word-level suffix array.

A word is **repeated** if it is part of ``min_words`` consecutive words that also occur elsewhere,
in the same document or another. It is **removed** if they occur earlier: in a document with a
smaller id (nulls last, ties broken by text hash) or earlier in the same text. Matching is
case-sensitive and treats all whitespace alike. Rows with the same id and text don't count as
repeats of each other.

Only suffixes at minimiser positions are indexed, about one word in 16, and only those whose opening
words occur more than once are sorted. Extending matches between adjacent suffixes in both
directions finds the exact word boundaries of every repeat, as a full suffix array would.

Suffixes are compared in range partitions of bounded size, so a passage can occur in any fraction of
the documents. Those whose matches could cross a partition boundary are sorted again by their left
context. Any that remain unresolved are at a boundary in both sort orders and are matched directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, isnull, struct

from carekin.llm.corpus import (
    KEY,
    select_keyed_texts,
    split_by_findings,
    join_findings,
    replace_text,
)
from carekin.llm.kernels.suffixes import (
    compare_neighbours,
    cut_suffixes,
    minimisers,
    compute_seed_reach,
    remove_spans,
)
from carekin.llm.kernels.words import iter_slices
from carekin.llm.steps import per_text, self_contained
from carekin.operators.frames import union_all
from carekin.operators.joins import salted_summary_join
from carekin.sources.scratch import materialize

MIN_WORDS = 50

_SIDES = ["rightwards", "leftwards"]
_SUFFIX_OR_SPAN = """
    doc_id BIGINT, text_hash BIGINT, seed BIGINT, place INT, leftwards BINARY, rightwards BINARY,
    start INT, end INT, earlier BOOLEAN
"""
_OUTCOME = """
    n_words BIGINT, repeated_words BIGINT, removed_words BIGINT,
    removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept_text BINARY
"""


def report_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row's word counts, ``removed_spans`` (zero-based word offsets) and ``kept_text``.

    A null or empty text has no words and an empty ``kept_text``.
    """
    return _with_dedup_result(docs.select("doc_id", "text"), min_words).selectExpr(
        "doc_id",
        "outcome.repeated_words > 0 AS has_repeat",
        "outcome.n_words",
        "outcome.repeated_words",
        "outcome.removed_words",
        "outcome.removed_spans",
        "string(outcome.kept_text) AS kept_text",
    )


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping all rows and columns. Null text stays null."""
    df = _with_dedup_result(docs, min_words)
    return replace_text(df, "nvl2(doc.text, string(outcome.kept_text), NULL)")


@self_contained
def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``(doc_id, text_hash, spans)`` for each document with a repeated passage.

    Each span is ``(start, end, earlier)``, with offsets in words. Spans may overlap.
    """
    if min_words < 1:
        raise ValueError("a repeat needs at least one word")
    docs = docs.select("doc_id", "text")
    candidates, _ = split_by_findings(docs, _find_shared_minimisers(docs, min_words))
    candidates = candidates.filter("found").select(*KEY, "doc.text", "chosen")
    extract_suffixes = partial(cut_suffixes, window=min_words)
    pass_dfs = [materialize(candidates.mapInArrow(extract_suffixes, _SUFFIX_OR_SPAN))]
    for sides in (_SIDES, _SIDES[::-1]):
        pass_dfs.append(
            materialize(_sort_and_compare_suffixes(pass_dfs[-1], sides, min_words))
        )
    spans = union_all(
        [*pass_dfs[1:], _resolve_boundary_spans(pass_dfs[-1], min_words)]
    ).filter("start >= 0")
    return spans.groupBy(*KEY).agg(
        expr("collect_set(struct(start, end, earlier)) AS spans")
    )


@self_contained
def _find_shared_minimisers(docs: DataFrame, min_words: int) -> DataFrame:
    """Collect each document's minimisers whose seed occurs more than once, as column ``chosen``."""
    minimisers_col = per_text(
        partial(minimisers, window=min_words),
        "ARRAY<STRUCT<seed: BIGINT, place: INT, left: INT, right: INT>>",
    )
    minimisers_col = materialize(
        select_keyed_texts(docs).select(*KEY, minimisers_col.alias("chosen"))
    )
    minimisers_col = minimisers_col.selectExpr(*KEY, "inline(chosen)")
    shared_seeds = materialize(
        minimisers_col.groupBy("seed").count().filter("count > 1")
    )
    minimisers_col = salted_summary_join(minimisers_col, shared_seeds, "seed").groupBy(
        *KEY
    )
    return minimisers_col.agg(
        expr("collect_set(struct(seed, place, left, right)) AS chosen")
    )


def _sort_and_compare_suffixes(
    df: DataFrame, sides: list[str], min_words: int
) -> DataFrame:
    """Sort suffixes globally and compare adjacent ones. Equal suffixes may span many partitions."""
    range_keys = ["seed", *sides, *KEY, "place"]
    partitioned_df = (
        df.filter("seed IS NOT NULL")
        .select(*range_keys)
        .repartitionByRange(*range_keys)
    )
    compare = partial(compare_neighbours, window=min_words, side=sides[0])
    return partitioned_df.sortWithinPartitions("seed", *sides).mapInArrow(
        compare, _SUFFIX_OR_SPAN
    )


def _resolve_boundary_spans(df: DataFrame, min_words: int) -> DataFrame:
    """Find the spans of the few suffixes left unresolved by both sorts.

    Each range partition contributes a given word window only once.
    """
    max_shift = compute_seed_reach(min_words) - 1
    shift_expr = f"explode(sequence({max_shift} - length(rightwards) DIV 4, length(leftwards) DIV 4)) shift"
    word_windows = (
        df.filter("seed IS NOT NULL")
        .selectExpr("*", shift_expr)
        .selectExpr(
            *KEY,
            "seed",
            "int(place - shift) AS start",
            "substring(leftwards, 1, 4 * shift) AS leftwards",
            f"substring(rightwards, 1, 4 * ({max_shift} - shift)) AS rightwards",
        )
    )
    position = struct(isnull("doc_id"), *KEY, "start")
    first, last = (
        agg_fn(position).over(Window.partitionBy("seed", *_SIDES))
        for agg_fn in (F.min, F.max)
    )
    spans = word_windows.withColumns(
        {"repeated": first < last, "earlier": first < position}
    )
    end_expr = f"start + {min_words:d} AS end"
    return spans.filter("repeated").selectExpr(*KEY, "start", end_expr, "earlier")


def _with_dedup_result(docs: DataFrame, min_words: int) -> DataFrame:
    def deduplicate_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in iter_slices(texts):
                yield remove_spans(texts[row_slice], spans[row_slice])

    df = join_findings(docs, find_repeats(docs, min_words))
    return df.withColumn(
        "outcome", arrow_udf(deduplicate_batches, _OUTCOME)("doc.text", "spans")
    )
