"""Near-duplicate detection with b-bit MinHash, verifying every edge on the full shingle sets.

A document's set is its distinct shingles, with A-Z lowercased. A text shorter than one shingle is
treated as a single shingle. A null or blank text has no shingles and matches nothing, not even a
duplicate of its own row.

1. Documents with identical sets collapse into one member, and members that share an LSH **band**
   are candidates. Each is assigned a **leader**: the most central member of its largest block.
2. Candidates' packed signatures are compared by popcount in tiles of bounded size. Instead of
   pairs, this emits the **cells** (bounded partitions of a leader's group) to check each member in.
3. Members are compared there on their full sets, emitting just enough exact edges to connect them.

Steps 2 and 3 run first against the leaders only, which links a large cluster of near duplicates
with one comparison per member, and then on all candidates that are still unconnected. Block sizes
are not capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, xxhash64

from carekin.llm import linking
from carekin.llm.corpus import JOIN_KEY, KEY, select_keyed_texts, split_by_findings
from carekin.llm.kernels.minima import MinHashScheme
from carekin.llm.steps import per_text, self_contained, split_by_bloom_filter
from carekin.operators.components import connected_components
from carekin.operators.frames import repartition_for_fanout
from carekin.operators.joins import salted_summary_join, lookup_join
from carekin.sources.scratch import materialize

BITS = 2
MISS_RATE = 1e-6
# A task compares two parts at a time by signature, or two cells by their full shingle sets.
PART_MEMBERS = 512
CELL_SHINGLES = 250_000


def drop_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first document in each of ``duplicate_groups``: all columns, no duplicate rows."""
    return linking.keep_first_per_group(docs, duplicate_groups(docs, **options))


@self_contained
def duplicate_groups(
    docs: DataFrame,
    shingle_words: int = linking.SHINGLE_WORDS,
    threshold: float = linking.THRESHOLD,
    bits: int = BITS,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, component_size, is_first)`` per row.

    Documents are linked if their Jaccard similarity is at least ``threshold``. There are no false
    positives. A pair exactly at the threshold is missed with probability at most twice
    ``miss_rate``, and more similar pairs far less often. Keeping more ``bits`` per MinHash value
    reduces the number of full-set comparisons.

    ``component_id`` is the smallest id in the connected component, and null only if all ids are.
    ``is_first`` marks the document with that id, with ties broken by the smallest text hash.
    """
    if shingle_words < 1 or not 1 <= bits <= 32 or not 0 < miss_rate < 1:
        raise ValueError(
            "give at least one word, 1 to 32 bits and a miss rate between 0 and 1"
        )
    scheme = MinHashScheme(
        shingle_words, linking.to_fraction(threshold), bits, miss_rate
    )
    profiles = materialize(_build_profiles(docs, scheme))
    members = linking.group_identical_sets(profiles)
    blocks = materialize(
        _build_lsh_blocks(linking.deduplicate_profiles(profiles, members))
    )
    candidates = materialize(
        _join_shingle_sets(docs, profiles, _assign_leaders(blocks), scheme)
    )

    edges = _find_similarity_edges(_build_leader_blocks(candidates), candidates, scheme)
    unmerged_blocks = _consolidate_unmerged_blocks(blocks, connected_components(edges))
    edges = edges.union(_find_similarity_edges(unmerged_blocks, candidates, scheme))
    return linking.assign_components(profiles, members, connected_components(edges))


def _build_profiles(docs: DataFrame, scheme: MinHashScheme) -> DataFrame:
    schema = "size INT, digest BINARY, signature BINARY, bands ARRAY<BIGINT>"
    profiles = select_keyed_texts(docs).select(
        *KEY, per_text(scheme.profiles, schema).alias("profile")
    )
    return profiles.selectExpr(
        *KEY, "profile.*", "monotonically_increasing_id() AS row"
    )


def _build_lsh_blocks(members: DataFrame) -> DataFrame:
    """Return ``(block, count, member, size, standing)``, merging bands with the same members.

    ``standing`` measures centrality as the total size of a member's blocks, which is highest for
    the least edited copy.
    """
    bands = members.selectExpr("member", "size", "explode(bands) AS band")
    block_aggs = expr("count(*) AS count"), expr("bit_xor(xxhash64(member)) AS block")
    shared_bands = materialize(
        bands.groupBy("band").agg(*block_aggs).filter("count > 1")
    )
    blocks = salted_summary_join(
        split_by_bloom_filter(bands, shared_bands, "band")[0], shared_bands, "band"
    )
    blocks = blocks.drop("band").repartition("member").distinct()
    return blocks.withColumn(
        "standing", F.sum("count").over(Window.partitionBy("member"))
    )


def _assign_leaders(blocks: DataFrame) -> DataFrame:
    """Return ``(member, leader)`` for every member of a block."""
    leaders = blocks.groupBy("block", "count").agg(
        expr("max(struct(standing, member)) AS head")
    )
    candidate_leaders = salted_summary_join(
        blocks.drop("count"), materialize(leaders), "block"
    )
    return candidate_leaders.groupBy("member").agg(
        expr("max(struct(count, head)).head.member AS leader")
    )


def _join_shingle_sets(
    docs: DataFrame,
    profiles: DataFrame,
    member_leaders: DataFrame,
    scheme: MinHashScheme,
) -> DataFrame:
    """Add each member's ``size``, ``signature`` and ``shingles`` to ``member_leaders``."""
    candidates = profiles.selectExpr(*KEY, "row AS member", "size", "signature").join(
        member_leaders, "member"
    )
    texts, _ = split_by_findings(docs.select("doc_id", "text"), materialize(candidates))
    passthrough_columns = candidates.drop(*KEY).columns
    texts = (
        texts.filter("found")
        .dropDuplicates(JOIN_KEY)
        .select(*passthrough_columns, "doc.text")
    )
    return texts.select(
        *passthrough_columns, per_text(scheme.whole_sets, "BINARY").alias("shingles")
    )


def _build_leader_blocks(candidates: DataFrame) -> DataFrame:
    """Build a block for each leader and its assigned members, in which only the leader probes."""
    rows = candidates.selectExpr(
        "leader AS block", "explode(array(leader, member)) AS member"
    )
    return rows.distinct().selectExpr(
        "*", "member AS label", "member = block AS probes"
    )


def _consolidate_unmerged_blocks(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the multi-component blocks, merging those with the same majority component.

    A large cluster fills a block in every band, and would otherwise be compared with the same few
    unlinked members in each one.
    """
    merged_block_expr = "if(2 * core.count > count, core.label, block) AS merged"
    rows = linking.select_unmerged_blocks(
        blocks.select("block", "member"), labels, merged_block_expr
    )
    return rows.selectExpr("merged AS block", "member", "label", "probes").distinct()


def _assign_cells(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(member, size, signature, cell)``. Probing members get a few separate cells."""
    members = blocks.groupBy("member").agg(bool_or("probes").alias("probes"))
    members = members.join(candidates, "member").withColumn(
        "party", xxhash64("leader", "probes")
    )
    cell_count_expr = (
        f"ceil(sum(size) / {CELL_SHINGLES} + count(*) / {PART_MEMBERS}) AS cells"
    )
    cell_counts = members.groupBy("party").agg(
        expr("count(*) AS count"), expr(cell_count_expr)
    )
    return salted_summary_join(members, materialize(cell_counts), "party").selectExpr(
        "member",
        "size",
        "signature",
        "xxhash64(party, pmod(hash(member), cells)) AS cell",
    )


def _find_similarity_edges(
    blocks: DataFrame, candidates: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Materialize edges between the labels of similar block members, at least one of them probing."""
    blocks = materialize(blocks)
    tiles = repartition_for_fanout(
        linking.tiles(blocks, _assign_cells(blocks, candidates), PART_MEMBERS), "tile"
    )
    cell_matches = tiles.sortWithinPartitions("tile", "side").mapInArrow(
        scheme.visits, "member BIGINT, label BIGINT, cell BIGINT, visited BIGINT"
    )
    cell_pair_expr = (
        "xxhash64(least(cell, visited), greatest(cell, visited)) AS meeting"
    )
    cell_matches = materialize(
        cell_matches.selectExpr(cell_pair_expr, "member", "label", "cell").distinct()
    )
    member_sets = repartition_for_fanout(
        lookup_join(cell_matches, candidates.drop("leader", "size"), "member"),
        "meeting",
    )
    edges = member_sets.sortWithinPartitions("meeting").mapInArrow(
        scheme.links, "a BIGINT, b BIGINT"
    )
    return materialize(edges)
