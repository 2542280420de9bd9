"""Shared steps for near-duplicate detection, independent of the comparison method.

The input is a materialized table of **profiles**: a ``row`` id, the document key, and the ``size``
and ``digest`` of its set. Documents with identical sets collapse into one **member**. Candidate
members are grouped into **blocks**, and members linked so far share a component **label**.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from carekin.llm.corpus import JOIN_KEY, KEY, split_by_findings
from carekin.llm.kernels.signature_tree import BOTH, LEFT, RIGHT
from carekin.llm.steps import split_by_bloom_filter
from carekin.operators.joins import salted_summary_join
from carekin.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
IS_FIRST = "doc_id <=> first.doc_id AND text_hash = first.text_hash"


def to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def group_identical_sets(profiles: DataFrame) -> DataFrame:
    """Materialize each distinct non-empty set's ``member``, row ``count`` and ``first`` document."""
    first_expr = "min(struct(doc_id IS NULL AS nameless, doc_id, text_hash)) AS first"
    members = profiles.filter("size > 0").groupBy("digest")
    return materialize(
        members.agg(*map(expr, ["min(row) member", "count(*) count", first_expr]))
    )


def deduplicate_profiles(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Return one profile per member. A Bloom filter lets unique sets bypass the shuffle."""
    rows = profiles.withColumnRenamed("row", "member")
    duplicated_sets = members.filter("count > 1").selectExpr(
        "digest", "count", "member AS chosen"
    )
    candidates, unique_rows = split_by_bloom_filter(
        rows, duplicated_sets, "xxhash64(digest)"
    )
    candidates = salted_summary_join(candidates, duplicated_sets, "digest", "left")
    return unique_rows.union(
        candidates.filter("member = nvl(chosen, member)").select(*rows.columns)
    )


def select_unmerged_blocks(
    blocks: DataFrame, labels: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Return the blocks that span multiple components. Members outside the largest one probe.

    ``extra_exprs`` may refer to the block's ``count`` and its largest component, ``core``.
    """
    rows = blocks.join(labels.toDF("member", "label"), "member", "left")
    rows = materialize(rows.withColumn("label", coalesce("label", "member")))
    block_stats = rows.groupBy("block", "label").count().groupBy("block")
    block_stats = block_stats.agg(
        expr("sum(count) AS count"), expr("max(struct(count, label)) AS core")
    )
    rows = salted_summary_join(
        rows, materialize(block_stats.filter("core.count < count")), "block"
    )
    return rows.selectExpr(
        *blocks.columns, "label", "label != core.label AS probes", *extra_exprs
    )


def tiles(rows: DataFrame, member_attrs: DataFrame, part_size: int) -> DataFrame:
    """Replicate each block's rows per ``tile``, with their ``side`` and ``member_attrs`` columns.

    A block is split into parts of about ``part_size`` members, with the probing parts first. A tile
    pairs a probing part with itself or with any later part.
    """
    part_counts = rows.groupBy("block").agg(
        expr("count(*) AS count"),
        expr(f"int(ceil(count_if(probes) / {part_size})) AS probing"),
        expr(f"int(ceil(count_if(NOT probes) / {part_size})) AS passive"),
    )
    rows = salted_summary_join(rows, materialize(part_counts), "block").join(
        member_attrs, "member"
    )
    part_pairs = rows.selectExpr(
        "*",
        "if(probes, pmod(hash(member), probing), probing + pmod(hash(member), passive)) AS part",
        "explode(sequence(0, probing + if(probes, passive, 0) - 1)) AS other",
    )
    return part_pairs.selectExpr(
        "xxhash64(block, least(part, other), greatest(part, other)) AS tile",
        f"if(part = other, {BOTH}, if(part < other, {LEFT}, {RIGHT})) AS side",
        *rows.drop("probes", *part_counts.columns).columns,
    )


def assign_components(
    profiles: DataFrame, members: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_shingles, component_id, component_size, is_first)``."""
    members = members.join(labels.toDF("member", "label"), "member", "left")
    members = members.selectExpr(
        "digest", "first", "count AS rows", "nvl(label, member) AS label"
    )
    components = members.groupBy("label").agg(
        *map(
            expr,
            ["count(*) AS count", "min(first) AS first", "sum(rows) AS component_size"],
        )
    )
    members = salted_summary_join(
        members.drop("first"), materialize(components), "label"
    )
    members = materialize(
        members.selectExpr("digest", "first", "component_size", "rows AS count")
    )
    rows = profiles.selectExpr(*KEY, "bigint(size) AS n_shingles", "digest")
    assigned_docs = salted_summary_join(
        rows.filter("n_shingles > 0"), members, "digest"
    ).selectExpr(
        *KEY,
        "n_shingles",
        "first.doc_id AS component_id",
        "component_size",
        f"{IS_FIRST} AS is_first",
    )
    empty_docs = rows.filter("n_shingles = 0").selectExpr(
        *KEY, "n_shingles", "doc_id", "1L", "true"
    )
    return assigned_docs.union(empty_docs)


def keep_first_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the full rows that ``assign_components`` marks ``is_first``, deduplicated."""
    groups = groups.groupBy(*KEY, "is_first").count()
    candidates, unmatched = split_by_findings(
        docs, materialize(groups.filter("NOT is_first OR count > 1"))
    )
    first_docs = candidates.filter("is_first IS NOT false").dropDuplicates(JOIN_KEY)
    return unmatched.select("doc.*").union(first_docs.select("doc.*"))
