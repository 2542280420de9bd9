"""Detect benchmark contamination with greedy string tiling, which tolerates reordered passages.

Tokens are lowercased runs of characters other than ASCII whitespace and punctuation. A **tile** is
a run of at least ``min_match`` tokens shared by a benchmark item and a document. Longer tiles are
matched first, and tiles never overlap. An item has **leaked** into a document if their tiles cover
at least ``min_coverage`` of the item. Items that are null, empty or shorter than ``min_match``
tokens are never reported.

Only pairs that share a **seed**, an n-gram of ``min_match`` tokens, are tiled. Documents pass
through a fixed-size Bloom filter during the scan, so only their few candidate seeds are stored and
shuffled. Each pair is tiled using only its own seeds, so the work for a document that quotes an
entire benchmark is distributed across many tasks.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    count,
    explode,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    size,
    sort_array,
)

from carekin.llm.corpus import KEY, select_keyed_texts, join_findings
from carekin.llm.kernels.hashing import BloomFilter
from carekin.llm.kernels.tiling import excerpts, greedy_string_tiling, find_matched_runs
from carekin.llm.steps import build_bloom_filter, per_text, self_contained
from carekin.operators.frames import repartition_for_fanout
from carekin.operators.joins import lookup_join
from carekin.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5


def flag_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, coverage, item_id)`` for every input row.

    ``n_items`` is the number of leaked items. ``item_id`` is the item with the highest coverage,
    with ties broken by smallest id. Clean documents have a null ``item_id`` and a coverage of 0.
    ``options`` are passed to ``find_leaks``.
    """
    leaks = find_leaks(docs, benchmark, **options).groupBy(*KEY)
    best_match = expr("min(struct(-coverage AS uncovered, item_id)) AS best")
    leaks = materialize(leaks.agg(count("*").alias("n_items"), best_match))
    return join_findings(docs, leaks).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(-best.uncovered, 0) AS coverage",
        "best.item_id",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that contain a leaked benchmark item, leaving the others unchanged."""
    leaks = find_leaks(docs, benchmark, **options)
    contaminated_keys = materialize(leaks.select(*KEY).distinct())
    return (
        join_findings(docs, contaminated_keys).filter("found IS NULL").select("doc.*")
    )


@self_contained
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return one ``(doc_id, text_hash, item_id, coverage, tiles)`` row per leak.

    ``benchmark`` has ``item_id`` and ``text``, and is deduplicated on both. Each tile has an
    ``item_start``, ``doc_start`` and ``length``, measured in tokens.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "a match needs a token, and the coverage must be above 0 and at most 1"
        )
    threshold = Fraction(min_coverage).limit_denominator(1_000_000)
    items = benchmark.select("item_id", "text").distinct()
    items = _with_excerpt(items, min_match).selectExpr(
        "monotonically_increasing_id() AS item",
        "item_id",
        "seeds",
        "tokens AS item_tokens",
        f"(size(tokens) * {threshold.numerator}L - 1) DIV {threshold.denominator} + 1 AS needed",
    )
    items = materialize(items).filter("size(seeds) > 0")

    seed_filter = build_bloom_filter(items.select(explode("seeds")))
    candidate_docs = materialize(
        _with_excerpt(select_keyed_texts(docs), min_match, seed_filter).drop("tokens")
    )
    candidate_docs = candidate_docs.filter("size(seeds) > 0").dropDuplicates(KEY)
    candidate_docs = materialize(
        candidate_docs.withColumn("row", monotonically_increasing_id())
    )

    doc_seeds = candidate_docs.selectExpr(
        "row", "explode(array_distinct(seeds)) AS seed"
    )
    shared_seeds = lookup_join(
        doc_seeds, materialize(_select_informative_seeds(items, min_match)), "seed"
    )
    pairs = shared_seeds.groupBy("row", "item", "missing").count()
    pairs = materialize(
        pairs.filter(f"count * {min_match:d} >= missing").select("row", "item")
    )

    pairs = lookup_join(
        materialize(_collect_seed_matches(pairs, candidate_docs, items)),
        items.drop("seeds"),
        "item",
    )
    pairs = repartition_for_fanout(pairs, "row", "item").withColumn(
        "size", size("item_tokens")
    )
    tiled = materialize(
        pairs.select("row", "item_id", "needed", "size", _compute_tiles(min_match))
    )
    tiled = tiled.withColumn(
        "covered", expr("aggregate(tiles.length, 0L, (a, b) -> a + b)")
    )
    leaks = lookup_join(
        tiled.filter("covered >= needed"), candidate_docs.select("row", *KEY), "row"
    )
    return leaks.selectExpr(*KEY, "item_id", "covered / size AS coverage", "tiles")


def _with_excerpt(
    df: DataFrame, min_match: int, wanted: BloomFilter | None = None
) -> DataFrame:
    excerpt = per_text(
        partial(excerpts, min_match=min_match, wanted=wanted),
        "seeds ARRAY<BIGINT>, starts ARRAY<BIGINT>, tokens ARRAY<BIGINT>",
        make_valid_utf8("text"),
    )
    return df.withColumn("text", excerpt).select("*", "text.*").drop("text")


def _select_informative_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return ``(seed, item, missing)``, excluding high-frequency boilerplate seeds.

    A phrase that opens every question would join each document containing it to every item. An
    item's most frequent seeds are pruned as long as their combined coverage stays below the leak
    threshold. A leak must then cover ``missing`` tokens with the remaining seeds, so pruning causes
    no false negatives.
    """
    seeds = items.selectExpr("item", "needed", "posexplode(seeds) AS (start, seed)")
    seed_counts = lookup_join(seeds, materialize(seeds.groupBy("seed").count()), "seed")
    sorted_seeds = expr("array_sort(collect_list(struct(start, seed, count))) AS seeds")
    seed_counts = (
        seed_counts.groupBy("item", "needed")
        .agg(sorted_seeds)
        .selectExpr("*", "seeds.count counts")
    )
    # A token's level is the highest frequency among the seeds that contain it.
    levels_expr = f"""
        transform(
            sequence(1, size(counts) + {min_match - 1}),
            n -> array_max(slice(counts, greatest(n - {min_match - 1}, 1), least(n, {min_match})))
        )
    """
    cutoffs = seed_counts.withColumn("levels", sort_array(expr(levels_expr), asc=False))
    cutoffs = cutoffs.withColumn("most", expr("levels[needed - 1]"))
    cutoffs = cutoffs.withColumn(
        "missing", expr("needed - array_position(levels, most) + 1")
    )
    return cutoffs.selectExpr(
        "explode(filter(seeds, s -> s.count <= most).seed) AS seed", "item", "missing"
    )


def _collect_seed_matches(
    pairs: DataFrame, candidate_docs: DataFrame, items: DataFrame
) -> DataFrame:
    """For each pair, collect every shared seed's first item offset and all its document offsets."""
    item_offsets = items.selectExpr("item", "posexplode(seeds) AS (start, seed)")
    item_offsets = materialize(
        item_offsets.groupBy("item", "seed").agg(F.min("start").alias("start"))
    )
    doc_offsets = candidate_docs.selectExpr(
        "row", "inline(arrays_zip(seeds, starts)) AS (seed, start)"
    )
    doc_offsets = doc_offsets.groupBy("row", "seed").agg(
        collect_list("start").alias("starts")
    )
    shared_seeds = lookup_join(pairs, item_offsets, "item").join(
        doc_offsets, ["row", "seed"]
    )
    return shared_seeds.groupBy("row", "item").agg(
        expr("collect_list(struct(start, starts)) matches")
    )


def _compute_tiles(min_match: int) -> Column:
    fields = ["item_start", "doc_start", "length"]

    def tile_pair(item: pa.ListScalar, matches: pa.ListScalar) -> list[tuple]:
        tokens, (item_starts, doc_starts) = (
            item.values.to_numpy(),
            matches.values.flatten(),
        )
        offsets = (
            item_starts.to_numpy().repeat(doc_starts.value_lengths()),
            doc_starts.flatten().to_numpy(),
        )
        return greedy_string_tiling(
            tokens.tolist(), *find_matched_runs(tokens, *offsets, min_match), min_match
        )

    def tile_batch(items: pa.Array, matches: pa.Array) -> pa.Array:
        tiles = list(map(tile_pair, items, matches))
        return pa.array(
            tiles, pa.list_(pa.struct([(name, pa.int64()) for name in fields]))
        )

    return_type = f"ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in fields)}>>"
    return arrow_udf(tile_batch, return_type)("item_tokens", "matches").alias("tiles")
