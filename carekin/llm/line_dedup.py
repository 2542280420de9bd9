"""Cross-document line deduplication, using only DataFrame operations.

Texts are split on line feeds, so a null or empty text is one empty line. A line's **key** is the
line with ASCII whitespace trimmed and A-Z lowercased. A key of at least ``min_chars`` code points
that occurs in at least ``min_docs`` documents is dropped from all but the document with the largest
``doc_id``, which keeps every occurrence. Documents tied for that id all keep it, a null id sorts
lowest, and duplicate rows count as one document.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    count_if,
    desc,
    expr,
    first,
    lag,
    lit,
    spark_partition_id,
    struct,
    translate,
)

from carekin.llm.corpus import KEY, select_keyed_texts, join_findings, replace_text
from carekin.llm.steps import self_contained
from carekin.operators.frames import get_shuffle_partitions
from carekin.sources.scratch import materialize

MIN_CHARS = 20
MIN_DOCS = 3
_HASH_COLUMNS = ["high", "low"]

_KEPT_LINES_EXPR = """
    flatten(transform(
        transform(
            sequence(0, shiftright(size(lines) - 1, 6)),
            block -> coalesce(try_element_at(keep, block), -1L)
        ),
        (bits, block) -> filter(slice(lines, 64 * block + 1, 64), (line, i) -> getbit(bits, i) = 1)
    ))
"""


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return all rows and columns of ``docs``, with shared lines removed from ``text``."""
    return replace_text(
        apply_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs)), "kept_text"
    )


@self_contained
def keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_dropped, keep)`` for each document with lines to drop.

    ``keep`` is a compressed bitmap of the retained lines. It maps a block number to 64 bits, where
    bit ``i`` represents line ``64 * block + i``. Blocks with no dropped lines are omitted.
    """
    occurrences = materialize(
        _aggregate_within_ranges(_find_line_occurrences(docs, min_chars))
    )
    dropped = occurrences.join(
        broadcast(_aggregate_across_ranges(occurrences)), _HASH_COLUMNS, "left"
    ).filter(
        f"coalesce(all_holders, holders) >= {min_docs:d}"
        " AND NOT doc_id <=> coalesce(first_of_all, first_id)"
    )
    blocks = dropped.groupBy(*KEY, expr("shiftright(position, 6) AS block")).agg(
        expr("bit_or(shiftleft(1L, position & 63)) AS gone")
    )
    return blocks.groupBy(*KEY).agg(
        expr("sum(bit_count(gone)) AS n_dropped"),
        expr(
            "map_from_entries(array_sort(collect_list(struct(block, ~gone)))) AS keep"
        ),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``(doc, doc_id, n_lines, n_dropped, kept_text)``; ``doc`` is the input row struct.

    A text with no dropped lines is unchanged, even if null. Dropping every line leaves it empty.
    """
    lines_expr = r"split(coalesce(doc.text, ''), '\n')"
    # Bind the lines to a lambda argument so that the text is split once, not once per block.
    kept_text_expr = rf"array_join(transform(array({lines_expr}), lines -> {_KEPT_LINES_EXPR})[0], '\n')"
    return join_findings(docs, bitmaps).selectExpr(
        "doc",
        "doc_id",
        f"bigint(size({lines_expr})) AS n_lines",
        "coalesce(n_dropped, 0) AS n_dropped",
        f"if(keep IS NULL, doc.text, {kept_text_expr}) AS kept_text",
    )


def _find_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return each occurrence of a key of at least ``min_chars``, keyed by two 64-bit hashes."""
    lines = select_keyed_texts(docs).selectExpr(
        *KEY, r"posexplode(split(text, '\n')) AS (position, line)"
    )
    line_key = translate(
        btrim("line", lit(whitespace)), ascii_uppercase, ascii_lowercase
    )
    hashed = lines.select(*KEY, "position", line_key.alias("key")).selectExpr(
        *KEY,
        "position",
        "xxhash64(key) AS high",
        "xxhash64(1, key) AS low",
        "length(key) AS chars",
    )
    # Materialize before filtering so that Spark doesn't recompute every key for the predicate.
    return materialize(hashed).filter(f"chars >= {min_chars:d}").drop("chars")


def _aggregate_within_ranges(occurrences: DataFrame) -> DataFrame:
    """Range-partition the occurrences and add each key's largest id and document count per range.

    The document is part of the partition key to avoid skew: a line that occurs in every document
    is spread over many normal-sized ranges, so no single task processes all of it.
    """
    doc_order = [desc("doc_id"), "text_hash"]
    ranges = occurrences.repartitionByRange(*_HASH_COLUMNS, *doc_order)
    ranges = ranges.withColumn("range", spark_partition_id())
    ranges = ranges.repartitionById(
        get_shuffle_partitions(occurrences.sparkSession), "range"
    )

    key_window = Window.partitionBy("range", *_HASH_COLUMNS).orderBy(
        *doc_order, "position"
    )
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_key = struct(*KEY)
    ranges = ranges.withColumn(
        "opens", ~lag(doc_key).over(key_window).eqNullSafe(doc_key)
    )
    key_stats = {
        "first_id": first("doc_id").over(full_window),
        "holders": count_if("opens").over(full_window),
    }
    return ranges.withColumns(key_stats).drop("opens")


def _aggregate_across_ranges(occurrences: DataFrame) -> DataFrame:
    """Return totals for the boundary keys that may span ranges (at most two per range)."""
    key_stats = "struct(high, low, first_id, holders)"
    boundary_keys = occurrences.groupBy("range").agg(
        expr(f"array(min({key_stats}), max({key_stats})) AS ends")
    )
    return (
        boundary_keys.selectExpr("inline(array_distinct(ends))")
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.max("first_id").alias("first_of_all"),
            F.sum("holders").alias("all_holders"),
        )
    )
