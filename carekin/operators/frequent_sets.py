"""Frequent itemset mining over patients' concepts, extending one concept at a time (Apriori)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, explode, expr

from carekin.operators.cooccurrence import count_patients_per_concept
from carekin.operators.frames import repartition_for_fanout, union_all
from carekin.operators.joins import lookup_join
from carekin.sources.scratch import materialize

_COUNT_COLUMNS = ("patients", "dead_patients")


def mine_frequent_sets(sets: DataFrame, min_support: int, max_size: int) -> DataFrame:
    """Return ``(concepts, patients, dead_patients)`` per frequent set of size 2 to ``max_size``.

    ``sets`` has one row per patient, with ``concepts`` and ``dead``. Only frequent sets are
    extended, and only by concepts that form a frequent set with the same prefix, so the cost of a
    record with thousands of concepts is bounded by the output. MLlib's FP-growth has no limit on
    itemset size, and would enumerate every subset of a record duplicated across many patients.
    """
    frequent_concepts = materialize(
        count_patients_per_concept(sets, "concepts").filter(f"holders >= {min_support}")
    )
    patient_concepts = sets.selectExpr(
        "person_id", "dead", "explode(concepts) AS concept_id"
    )
    baskets = (
        lookup_join(patient_concepts, frequent_concepts, "concept_id", "left_semi")
        .groupBy("person_id", "dead")
        .agg(expr("sort_array(collect_list(concept_id)) AS tail"))
        .filter("size(tail) > 1")
        .groupBy("tail")
        .agg(expr("count(*) AS patients"), expr("sum(dead) AS dead_patients"))
        .selectExpr("*", "cast(array() AS ARRAY<BIGINT>) AS concepts")
    )
    prefixes = _extend_prefixes(materialize(repartition_for_fanout(baskets, "tail")))
    levels = []
    for _ in range(2, max_size + 1):
        candidates = prefixes.withColumn("last", explode("tail")).groupBy(
            "concepts", "last"
        )
        counts = candidates.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        levels.append(materialize(counts.filter(f"patients >= {min_support}")))
        extensions = (
            levels[-1].groupBy("concepts").agg(expr("collect_list(last) AS frequent"))
        )
        prefixes = lookup_join(
            prefixes.filter("size(tail) > 1"), extensions, "concepts"
        )
        prefixes = _extend_prefixes(
            prefixes.withColumn("tail", array_intersect("tail", "frequent"))
        )
    return union_all(levels).selectExpr(
        "array_append(concepts, last) AS concepts", *_COUNT_COLUMNS
    )


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix by each concept in its tail, keeping the later ones as the new tail."""
    return prefixes.selectExpr(
        "*", "posexplode(tail) AS (place, concept_id)"
    ).selectExpr(
        "array_append(concepts, concept_id) AS concepts",
        "slice(tail, place + 2, size(tail)) AS tail",
        *_COUNT_COLUMNS,
    )
