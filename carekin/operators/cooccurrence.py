"""Co-occurrence counts for pairs of concepts across patients.

The input is a materialized ``baskets`` table: one row per ``person_id`` with two concept sets,
``firsts`` and ``seconds``. The pairs are the output, so generating them is unavoidable. They are
exploded from the arrays and pre-aggregated within each task, so the shuffle carries counts per
concept pair, not per patient. The largest record, which may be a placeholder id with half the
vocabulary, is never fully exploded: it is only looked up for pairs that can affect the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, desc, explode, expr, lit, sort_array

from carekin.functions.measures import JACCARD, set_score
from carekin.operators.frames import repartition_for_fanout, union_all
from carekin.operators.joins import lookup_join
from carekin.operators.ranking import top_per_group

# Records with more pairs than this are split into chunks that are exploded by different tasks.
PAIRS_PER_ROW = 50_000


def count_patients_per_concept(baskets: DataFrame, column: str) -> DataFrame:
    """Count the rows whose array ``column`` contains each concept, as ``(concept_id, holders)``."""
    concepts = baskets.select(explode(column).alias("concept_id"))
    return concepts.groupBy("concept_id").agg(expr("count(*) AS holders"))


def frequent_pairs(baskets: DataFrame, min_support: int, condition: str) -> DataFrame:
    """Find the pairs that satisfy ``condition`` and occur in at least ``min_support`` patients.

    Returns ``(first, second, together, first_holders, second_holders)``.
    """
    # A pair that occurs in two or more patients is still found without the skewed record.
    skewed_id = _find_skewed_record_id(baskets) if min_support > 1 else None
    pairs = _explode_pairs(_exclude_person(baskets, skewed_id)).filter(condition)
    return _aggregate_pair_counts(pairs, baskets, skewed_id).filter(
        col("together") >= min_support
    )


def nearest_partners(baskets: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` ``second`` values per ``first``, by Jaccard ``score`` over patients."""
    skewed_id = _find_skewed_record_id(baskets)
    pairs = _explode_pairs(_exclude_person(baskets, skewed_id))
    if skewed_id is not None:
        # Among pairs that occur only in the skewed record, the rarest partners score highest.
        skewed_record = baskets.filter(col("person_id") == skewed_id)
        skewed_concepts = skewed_record.selectExpr("explode(seconds) AS concept_id")
        rarest = count_patients_per_concept(baskets, "seconds").join(
            skewed_concepts, "concept_id"
        )
        rarest = [
            row.concept_id for row in rarest.orderBy("holders", "concept_id").take(k)
        ]
        candidates = skewed_record.selectExpr("explode(firsts) AS first", "0L AS count")
        pairs = union_all(
            [pairs, candidates.withColumn("second", explode(lit(rarest)))]
        )
    score = set_score(JACCARD, "together", "first_holders", "second_holders")
    scored = _aggregate_pair_counts(pairs, baskets, skewed_id).withColumn(
        "score", score
    )
    return top_per_group(scored, ["first"], [desc("score"), "second"], k)


def _find_skewed_record_id(baskets: DataFrame) -> int | None:
    """Return the id of the record with the most pairs, if it exceeds ``PAIRS_PER_ROW``."""
    sizes = baskets.selectExpr(
        "person_id", "bigint(size(firsts)) * size(seconds) AS pairs"
    )
    largest = sizes.filter(f"pairs > {PAIRS_PER_ROW}").orderBy(desc("pairs")).first()
    return largest.person_id if largest else None


def _exclude_person(baskets: DataFrame, person_id: int | None) -> DataFrame:
    return (
        baskets if person_id is None else baskets.filter(col("person_id") != person_id)
    )


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    """Explode to ``(first, second, count)``, expanding identical records once with their count."""
    non_empty = baskets.filter("size(firsts) > 0 AND size(seconds) > 0")
    weighted = non_empty.groupBy(
        *(sort_array(c).alias(c) for c in ("firsts", "seconds"))
    ).count()
    chunk_size = f"int(greatest({PAIRS_PER_ROW} div size(seconds), 1))"
    split_expr = f"transform(sequence(1, size(firsts), {chunk_size}), n -> slice(firsts, n, {chunk_size}))"
    chunks = weighted.selectExpr(f"explode({split_expr}) AS firsts", "seconds", "count")
    return (
        repartition_for_fanout(chunks, "firsts", "seconds")
        .selectExpr("explode(firsts) AS first", "seconds", "count")
        .selectExpr("first", "explode(seconds) AS second", "count")
    )


def _aggregate_pair_counts(
    pairs: DataFrame, baskets: DataFrame, skewed_id: int | None
) -> DataFrame:
    """Sum the pair counts, join each side's patient count, and add the skewed record back in."""
    counts = pairs.groupBy("first", "second").agg(expr("sum(count) AS together"))
    in_skewed = bool_or(col("person_id").eqNullSafe(skewed_id))
    for side in ("first", "second"):
        grouped = baskets.selectExpr(
            "person_id", f"explode({side}s) AS {side}"
        ).groupBy(side)
        side_counts = grouped.agg(
            expr(f"count(*) AS {side}_holders"), in_skewed.alias(f"{side}_in_longest")
        )
        counts = lookup_join(counts, side_counts, side, costly=True)
    return counts.selectExpr(
        "first",
        "second",
        "together + int(first_in_longest AND second_in_longest) AS together",
        "first_holders",
        "second_holders",
    )
