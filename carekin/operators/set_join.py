"""Exact Jaccard similarity joins that prune pairs which cannot reach the threshold.

Features are globally ordered, rarest first. Two sets are joined on their first shared feature, so
their overlap is limited to their suffixes from that feature on. This bounds their score before the
join (the prefix and position filters of Xiao et al., WWW 2008) and prunes most pairs that share a
common feature. The join condition bounds the remaining pairs again using suffix bitmaps
(Sandes et al., 2017). Only the few candidates that pass are emitted and verified exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from carekin.functions.measures import JACCARD, set_score
from carekin.operators.components import connected_components
from carekin.operators.features import count_patients_per_feature, explode_features
from carekin.operators.joins import (
    salted_summary_join,
    lookup_join,
    group_by_pair_tile,
    tiled_join,
)
from carekin.operators.kernels import meetings
from carekin.operators.matches import OVERLAP_COLUMNS
from carekin.sources.scratch import materialize

BITMAP_WORDS = 8
HOLDERS_PER_BAND = 1_000
MAX_BANDS = 16
# Floating-point bounds are relaxed by this factor so that rounding never drops a valid pair.
_SLACK = 0.9999999


def pairs_at_least(sets: DataFrame, threshold: float) -> DataFrame:
    """Return each distinct pair with a Jaccard score of at least ``threshold``, and its overlap."""
    postings = _build_postings(sets, threshold).selectExpr(
        "*", "person_id AS label", "false AS in_core"
    )
    return verify_candidate_pairs(
        _self_join_postings(postings, threshold), sets, threshold
    )


def find_connecting_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(person_id, neighbour_id)`` edges with the same components as ``pairs_at_least``.

    The sets containing a feature are first compared with a single leader, which links most near
    duplicates. The full join then skips pairs within a feature's largest connected component (its
    core), so a clique costs only a few pairs per member.
    """
    postings = _build_postings(sets, threshold)
    edge_cols = ["person_id", "neighbour_id"]
    edges = materialize(
        verify_candidate_pairs(
            _pair_with_leaders(postings, threshold), sets, threshold
        ).select(*edge_cols)
    )
    labels = connected_components(edges).toDF("person_id", "label")
    postings = postings.join(labels, "person_id", "left")
    postings = materialize(postings.withColumn("label", coalesce("label", "person_id")))

    cores = postings.groupBy("feature", "label").count().groupBy("feature")
    cores = cores.agg(
        expr("sum(count) AS count"), expr("max(struct(count, label)) AS core")
    )
    unresolved = salted_summary_join(
        postings, materialize(cores.filter("core.count < count")), "feature"
    )
    unresolved = materialize(
        unresolved.selectExpr(*postings.columns, "label = core.label AS in_core")
    )
    return edges.union(
        verify_candidate_pairs(
            _self_join_postings(unresolved, threshold), sets, threshold
        ).select(*edge_cols)
    )


def verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Add overlap and ``score`` to ``deduplicate_pairs`` output and filter it by ``threshold``.

    Each pair's smaller set is joined first, so a huge set isn't shuffled once per candidate pair.
    """
    sides = {
        "person_id": sets.select("person_id", "features"),
        "neighbour_id": sets.selectExpr(
            "person_id AS neighbour_id", "features AS others"
        ),
    }

    def compute_overlap(
        pairs_df: DataFrame, smaller_key: str, larger_key: str
    ) -> DataFrame:
        with_smaller = lookup_join(pairs_df, sides[smaller_key], smaller_key)
        return lookup_join(
            with_smaller, sides[larger_key], larger_key, costly=True
        ).selectExpr(
            *sides,
            "size(array_intersect(features, others)) AS shared",
            "size(features) AS size",
            "size(others) AS neighbour_size",
        )

    pairs = materialize(pairs)
    left_smaller = compute_overlap(
        pairs.filter("own_is_smaller"), "person_id", "neighbour_id"
    )
    overlaps = left_smaller.union(
        compute_overlap(pairs.filter("NOT own_is_smaller"), "neighbour_id", "person_id")
    )
    return overlaps.withColumn("score", set_score(JACCARD, *OVERLAP_COLUMNS)).filter(
        col("score") >= threshold
    )


def deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    """Return the distinct candidate pairs in the schema that ``verify_candidate_pairs`` expects."""
    id_cols = "person_id", "other_person_id AS neighbour_id"
    return candidates.selectExpr(
        *id_cols, "size <= other_size AS own_is_smaller"
    ).distinct()


def _build_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Materialize one posting per set and feature that passes the prefix filter.

    ``rest`` is the length of the suffix (this feature and all more common ones), ``word_*`` is the
    suffix bitmap, and ``hidden`` counts the suffix features lost to hash collisions.
    """
    feature_counts = materialize(
        count_patients_per_feature(sets).toDF("feature", "count").filter("count > 1")
    )
    rows = explode_features(
        sets.selectExpr("person_id", "features", "size(features) AS size")
    )
    rows = salted_summary_join(rows, feature_counts, "feature").selectExpr(
        "*", f"int(pmod(xxhash64(feature), {64 * BITMAP_WORDS})) AS bit"
    )
    suffix_window = "OVER (PARTITION BY person_id ORDER BY count DESC, feature ROWS UNBOUNDED PRECEDING)"
    word_cols = [f"word_{n}" for n in range(BITMAP_WORDS)]
    postings = rows.selectExpr(
        "feature",
        f"int(least(ceil(count / {HOLDERS_PER_BAND}), {MAX_BANDS})) AS bands",
        "person_id",
        "size",
        f"count(*) {suffix_window} AS rest",
        *(
            f"bit_or(if(bit div 64 = {n}, shiftleft(1L, bit % 64), 0L)) {suffix_window} AS {word}"
            for n, word in enumerate(word_cols)
        ),
    )
    prefix_postings = postings.filter(col("rest") >= col("size") * threshold * _SLACK)
    popcount = " + ".join(f"bit_count({word})" for word in word_cols)
    return materialize(
        prefix_postings.withColumn("hidden", expr(f"int(rest - ({popcount}))"))
    )


def _pair_with_leaders(postings: DataFrame, threshold: float) -> DataFrame:
    """Pair each posting with its feature's leader, the set with the highest ``rest / size``."""
    leader_cols = ", ".join(f"{name} AS other_{name}" for name in postings.columns[2:])
    leader = expr(f"max(struct(rest / size AS share, {leader_cols})) AS leader")
    leaders = materialize(
        postings.groupBy("feature").agg(expr("count(*) AS count"), leader)
    )
    candidates = salted_summary_join(postings, leaders, "feature").select(
        "*", "leader.*"
    )
    return deduplicate_pairs(
        candidates.filter(
            expr("person_id != other_person_id") & _may_reach_threshold(threshold)
        )
    )


def _self_join_postings(postings: DataFrame, threshold: float) -> DataFrame:
    """Self-join postings on feature, skipping pairs that share a label or are both in the core.

    Hot features, whose postings span more than one band, are compared tile by tile in an Arrow
    kernel. Their postings are then shuffled once per tile rather than once per candidate band.
    """
    hot_key_pairs = group_by_pair_tile(
        postings.filter("bands > 1"), "feature", "person_id"
    ).applyInArrow(
        lambda tile: meetings.generate_candidate_pairs(tile, threshold),
        meetings.PAIR_SCHEMA,
    )
    postings = postings.filter("bands = 1").drop("bands")
    probes = postings.withColumn("lane", expr("explode(sequence(0, int(NOT in_core)))"))
    # The larger set is the probe side, so the overlap must cover most of the smaller, indexed set.
    in_index_prefix = expr("rest / size") >= 2 * threshold / (1 + threshold) * _SLACK
    index = postings.filter(in_index_prefix).selectExpr(
        "feature",
        "int(in_core) AS lane",
        *(
            f"{name} AS other_{name}"
            for name in postings.drop("feature", "in_core").columns
        ),
    )
    probe_is_larger = expr(
        "size > other_size OR size = other_size AND person_id > other_person_id"
    )
    join_condition = (
        probe_is_larger & expr("label != other_label") & _may_reach_threshold(threshold)
    )
    candidates = tiled_join(probes, index, ["feature", "lane"], join_condition)
    return deduplicate_pairs(
        candidates.select(hot_key_pairs.columns).union(hot_key_pairs)
    )


def _may_reach_threshold(threshold: float) -> Column:
    """Check whether the bitmap upper bound on two postings' overlap can reach ``threshold``."""
    shared_bits = " + ".join(
        f"bit_count(word_{n} & other_word_{n})" for n in range(BITMAP_WORDS)
    )
    max_overlap = f"{shared_bits} + least(hidden, other_hidden)"
    return set_score(JACCARD, max_overlap, "size", "other_size") >= threshold
