"""Exact near-duplicate clustering with a Jaccard similarity join on word shingles.

Each document is represented by its set of distinct shingles, after ASCII lowercasing. A text
shorter than one shingle yields a single shingle; a text with no words has none and never matches.

1. Documents with identical shingle sets are deduplicated into one **member**.
2. Prefix filtering assigns members to **blocks**: similar sets must share one of their rarest
   shingles.
3. Blocks are split into tiles. Each task builds a signature tree per side of a tile, with nodes
   holding OR-combined bitmaps and size ranges. It traverses both trees, prunes node pairs whose
   overlap upper bound is too low, and the remaining leaf pairs are verified exactly.
4. Members of large blocks are first compared only with the block's leader, its most central
   member. Members connected in that pass are not compared again, so a large cluster of near
   duplicates costs about one comparison per member, with no loss of connectivity.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, expr, row_number

from carekin.llm import linking
from carekin.llm.corpus import JOIN_KEY, KEY, select_keyed_texts, split_by_findings
from carekin.llm.kernels import shingles
from carekin.llm.kernels.signature_tree import candidate_pairs
from carekin.llm.linking import (
    IS_FIRST,
    SHINGLE_WORDS,
    THRESHOLD,
    select_unmerged_blocks,
)
from carekin.llm.steps import per_text, self_contained, sum_over_partitions
from carekin.operators.components import connected_components
from carekin.operators.joins import salted_summary_join, lookup_join
from carekin.sources.scratch import materialize

# Blocks with at most this many members skip the leader pass.
SMALL_BLOCK = 4
TREE_LEAVES = 512
# A shingle is common if its sketch count exceeds the noise floor by this margin.
RARE_HOLDERS = 1_000


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the first document of each group with all its columns, deduplicating repeated rows."""
    return linking.keep_first_per_group(
        docs, near_duplicate_groups(docs, shingle_words, threshold)
    )


@self_contained
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, component_size, is_first)`` per row.

    Two documents are connected if their Jaccard similarity is at least ``threshold``, compared in
    exact arithmetic. ``component_id`` is the smallest id in the connected component, and is null
    only if every id in it is null. ``is_first`` marks one document per group: the one with that
    id, with ties broken by the smallest text hash.
    """
    ratio = linking.to_fraction(threshold)
    profiles, members, blocks, sets = _prepare_join_tables(docs, shingle_words, ratio)
    leader_edges = _find_similarity_edges(
        _build_leader_blocks(blocks), sets, ratio
    ).drop("similarity")
    remaining_edges = _find_similarity_edges(
        select_unmerged_blocks(blocks, connected_components(leader_edges)), sets, ratio
    )
    labels = connected_components(
        leader_edges.union(remaining_edges.drop("similarity"))
    )
    return linking.assign_components(profiles, members, labels)


@self_contained
def similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, other_id, similarity)`` per similar pair, smaller id first and nulls last.

    Documents with identical shingle sets are represented by the first of them, and the others are
    paired only with that representative. Clusters of near duplicates can produce very many pairs;
    ``near_duplicate_groups`` avoids computing them all.
    """
    ratio = linking.to_fraction(threshold)
    profiles, members, blocks, sets = _prepare_join_tables(docs, shingle_words, ratio)
    edges = _find_similarity_edges(
        blocks.selectExpr("*", "member AS label", "true AS probes"), sets, ratio
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            members.selectExpr(f"member {endpoint}", f"first first_{endpoint}"),
            endpoint,
        )
    id_exprs = (f"{func}(first_a, first_b).doc_id" for func in ("least", "greatest"))
    duplicates = salted_summary_join(
        profiles.select(*KEY, "digest"), members.filter("count > 1"), "digest"
    )
    duplicates = duplicates.filter(f"NOT ({IS_FIRST})").selectExpr(
        "first.doc_id", "doc_id", "1D"
    )
    pairs = edges.selectExpr(*id_exprs, "similarity").union(duplicates)
    return pairs.toDF("doc_id", "other_id", "similarity").distinct()


def _prepare_join_tables(
    docs: DataFrame, n: int, ratio: Fraction
) -> tuple[DataFrame, ...]:
    """Return the materialized document profiles, members, blocks and full shingle sets."""
    if n < 1:
        raise ValueError("a shingle needs at least one word")
    profiles = materialize(_build_profiles(select_keyed_texts(docs), n, ratio))
    members = linking.group_identical_sets(profiles)
    blocks = materialize(
        _build_blocks(linking.deduplicate_profiles(profiles, members), ratio)
    )
    return (
        profiles,
        members,
        blocks,
        materialize(_build_sets_with_signatures(docs, profiles, blocks, n)),
    )


def _build_profiles(texts: DataFrame, n: int, ratio: Fraction) -> DataFrame:
    """Compute the size, digest and prefix of each document's shingle set.

    Any fixed shingle order gives exact results; ordering by sketched frequency makes the join fast.
    """
    count_fn = partial(shingles.count_shingles, n=n)
    sketch = sum_over_partitions(
        texts.select("text"), count_fn, shingles.SKETCH_COUNTERS
    )
    sketch_kwargs = {
        "sketch": sketch.astype(np.float32),
        "common": 2 * sketch.mean() + RARE_HOLDERS,
    }
    profile_col = per_text(
        partial(shingles.profiles, n=n, threshold=ratio, **sketch_kwargs),
        "size INT, digest BINARY, prefix ARRAY<BIGINT>, n_rare INT",
    )
    profiles = texts.select(*KEY, profile_col.alias("profile"))
    return profiles.selectExpr(
        *KEY, "profile.*", "monotonically_increasing_id() AS row"
    )


def _build_blocks(distinct_profiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return ``(block, member, size, position)`` such that any similar members share a block."""
    # Common shingles are assumed to be shared, so they can be salted to avoid a skewed partition.
    postings = distinct_profiles.selectExpr(
        "member", "size", "n_rare", "posexplode(prefix) AS (position, shingle)"
    ).withColumn("salt", expr("if(position < n_rare, NULL, member)"))
    member_count = count("*").over(Window.partitionBy("shingle", "salt"))
    shared_postings = postings.withColumn("holders", member_count).filter(
        "holders > 1 OR salt IS NOT NULL"
    )

    # Prefixes are longer than required, so similar sets share several prefix shingles. The first
    # match can't be among a member's last shared shingles, so dropping those prunes chance matches.
    min_overlap = (
        f"(size * {ratio.numerator}L + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    reverse_rank = row_number().over(
        Window.partitionBy("member").orderBy(desc("position"))
    )
    pruned = shared_postings.withColumn("from_end", reverse_rank)
    pruned = pruned.filter(
        f"from_end > {min_overlap} DIV {shingles.SHINGLES_PER_SPARE}"
    )
    pruned = materialize(pruned.select("shingle", "member", "size", "position"))

    # The block id is a hash of its members, so shingles with the same members map to one block.
    block_ids = pruned.groupBy("shingle").agg(
        expr("count(*) AS count"), expr("bit_xor(xxhash64(member)) AS block")
    )
    assignments = salted_summary_join(
        pruned, materialize(block_ids.filter("count > 1")), "shingle"
    )
    return assignments.groupBy("block", "member", "size").agg(
        F.min("position").alias("position")
    )


def _build_sets_with_signatures(
    docs: DataFrame, profiles: DataFrame, blocks: DataFrame, n: int
) -> DataFrame:
    """Return ``(member, shingles, signature)`` for members that belong to at least one block."""
    candidate_keys = profiles.selectExpr(*KEY, "row AS member").join(
        blocks, "member", "left_semi"
    )
    texts, _ = split_by_findings(
        docs.select("doc_id", "text"), materialize(candidate_keys)
    )
    texts = texts.filter("found").dropDuplicates(JOIN_KEY).select("member", "doc.text")
    schema = "shingles ARRAY<BIGINT>, signature BINARY"
    set_col = per_text(partial(shingles.signed_sets, n=n), schema)
    return texts.select("member", set_col.alias("signed")).select("member", "signed.*")


def _build_leader_blocks(blocks: DataFrame) -> DataFrame:
    """Regroup large blocks by leader, with the leader as the only probe in each new block.

    A block's leader is the member with the lowest prefix position, i.e. the fewest rarer shingles.
    Among near duplicates, this is the least edited one.
    """
    leaders = blocks.groupBy("block").agg(
        expr("count(*) AS count"),
        expr("min(struct(position, member)).member AS leader"),
    )
    with_leader = salted_summary_join(
        blocks, materialize(leaders.filter(f"count > {SMALL_BLOCK}")), "block"
    )
    with_leader = with_leader.groupBy("leader", "member", "size").agg(
        F.min("position").alias("position")
    )
    return with_leader.selectExpr(
        "leader AS block",
        "member",
        "size",
        "position",
        "member AS label",
        "member = leader probes",
    )


def _find_similarity_edges(
    rows: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return ``(a, b, similarity)`` for similar members within each block.

    A pair is considered only if its labels differ and at least one of its members is a probe.
    """
    signatures = sets.select("member", "signature")
    tiles = linking.tiles(materialize(rows), signatures, TREE_LEAVES).repartition(
        "tile"
    )
    pairs = tiles.sortWithinPartitions("tile", "side", "size").mapInArrow(
        partial(candidate_pairs, threshold=ratio), "a BIGINT, b BIGINT"
    )
    pairs = materialize(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )

    endpoints = pairs.selectExpr("a", "b", "explode(array(a, b)) AS member")
    endpoints = lookup_join(endpoints, sets.select("member", "shingles"), "member")
    pair_sets = endpoints.groupBy("a", "b").agg(collect_list("shingles").alias("sets"))
    size_exprs = (
        "size(array_intersect(sets[0], sets[1])) shared",
        "size(sets[0]) + size(sets[1]) sizes",
    )
    is_similar = (
        f"{ratio.denominator}L * shared >= {ratio.numerator}L * (sizes - shared)"
    )
    edges = pair_sets.selectExpr("a", "b", *size_exprs).filter(is_similar)
    return materialize(
        edges.selectExpr("a", "b", "shared / (sizes - shared) AS similarity")
    )
