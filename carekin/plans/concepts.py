"""Concept-level jobs: distinct patient counts, co-occurrence and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg

from carekin.operators.cooccurrence import frequent_pairs, nearest_partners
from carekin.operators.features import IS_MAPPED_CONDITION
from carekin.operators.frames import union_all
from carekin.operators.frequent_sets import mine_frequent_sets
from carekin.operators.neighbours import NEIGHBOURS
from carekin.operators.patients import DIAGNOSIS, DOMAINS, MEDICATION, with_death_flag
from carekin.plans.inputs import Inputs
from carekin.sources.outputs import Output
from carekin.sources.scratch import materialize
from carekin.sources.tables import Source

# HyperLogLog with 2 ** 13 buckets: at most 4 KB per sketch, with a standard error of 1.2%.
_SKETCH_BITS = 13


def diagnosis_cooccurrence(
    spark: SparkSession, source: Source, min_patients: int = 2
) -> DataFrame:
    """Return diagnosis pairs shared by at least ``min_patients`` patients, with their lift."""
    inputs = Inputs(spark, source)
    concept_sets = materialize(
        inputs.concept_sets([DIAGNOSIS], concepts=IS_MAPPED_CONDITION)
    )
    baskets = concept_sets.selectExpr(
        "person_id", "concepts AS firsts", "concepts AS seconds"
    )
    patient_count = inputs["person"].count()
    return frequent_pairs(baskets, min_patients, "first < second").selectExpr(
        "first AS concept_id_1",
        "second AS concept_id_2",
        "together AS both_patients",
        "first_holders AS patients_1",
        "second_holders AS patients_2",
        f"together * {patient_count}D / (double(first_holders) * second_holders) AS lift",
    )


def diagnosis_nearest_medications(
    spark: SparkSession, source: Source, k: int = NEIGHBOURS
) -> DataFrame:
    """Return the top ``k`` medications per diagnosis by Jaccard similarity of patient sets."""
    concept_sets = Inputs(spark, source).concept_sets(
        [DIAGNOSIS, MEDICATION],
        firsts=f"{IS_MAPPED_CONDITION} AND domain = '{DIAGNOSIS.name}'",
        seconds=f"{IS_MAPPED_CONDITION} AND domain = '{MEDICATION.name}'",
    )
    return nearest_partners(materialize(concept_sets), k).selectExpr(
        "first AS condition_concept_id",
        "rank",
        "second AS drug_concept_id",
        "together AS shared",
        "score",
    )


def frequent_concept_sets(
    spark: SparkSession,
    source: Source,
    min_patients: int = 5,
    min_share: float = 0.01,
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of diagnoses, drugs and labs, with patient and death counts."""
    inputs = Inputs(spark, source)
    min_support = max(
        min_patients, math.ceil(Fraction(str(min_share)) * inputs["person"].count())
    )
    baskets = with_death_flag(
        inputs.concept_sets(DOMAINS, concepts=IS_MAPPED_CONDITION), inputs["death"]
    )
    return mine_frequent_sets(materialize(baskets), min_support, max_size).selectExpr(
        "array_join(cast(concepts AS ARRAY<STRING>), ',') AS concept_ids",
        "size(concepts) AS set_size",
        "patients",
        "dead_patients",
    )


def concept_reach_approx(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct persons per concept, by year and for 'all' years, from stored HLL sketches.

    The yearly sketches can be merged to cover any range of years without rescanning the records.
    """
    group_cols = ["domain", "concept_id"]
    records = Inputs(spark, source).records()
    yearly = records.groupBy(*group_cols, expr("year(start_date) AS year")).agg(
        expr("count(*) AS row_count"),
        hll_sketch_agg("person_id", _SKETCH_BITS).alias("sketch"),
    )
    yearly = Output(spark, output).save("summaries", yearly)
    overall = yearly.groupBy(*group_cols).agg(
        expr("sum(row_count) AS row_count"), expr("hll_union_agg(sketch) AS sketch")
    )
    return union_all([yearly, overall]).selectExpr(
        *group_cols,
        "coalesce(string(year), 'all') AS period",
        "row_count",
        # Union each sketch with itself: the estimate of an unmerged sketch depends on row order.
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS persons",
    )
