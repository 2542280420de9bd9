"""Per-diagnosis studies: cohort selection and subsequent treatment pathways.

A study's candidates are the patients with the diagnosis or any of its descendant concepts. Their
``index_date`` is the earliest date on which one of those concepts was recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from carekin.operators.features import IS_MAPPED_CONDITION
from carekin.operators.joins import lookup_join
from carekin.operators.pathways import build_histories, mine_pathways
from carekin.operators.patients import DIAGNOSIS, MEDICATION, earliest_deaths
from carekin.operators.vocabulary import VOCABULARY_IDS, select_concepts
from carekin.plans.inputs import Inputs
from carekin.sources.outputs import Output
from carekin.sources.scratch import materialize
from carekin.sources.tables import Source


def diagnosis_study_lists(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    history_days: int = 365,
    horizon_days: int = 365,
    export: int | None = None,
) -> DataFrame:
    """Classify each study's candidates as cases, controls or one of three exclusion categories.

    Candidates are excluded if they died before the index date ('dead_before') or have too little
    history to count as newly diagnosed ('short_history'). The rest are a 'case' if they die within
    the horizon, a 'control' if known to survive it, and otherwise 'lost' to follow-up. The study
    with concept id ``export`` (default: the largest) is also written as a study list for other jobs.
    """
    inputs = Inputs(spark, source)
    date_range_aggs = F.min("start_date").alias("first_seen"), F.max(
        "start_date"
    ).alias("last_seen")
    timelines = inputs.records().groupBy("person_id").agg(*date_range_aggs)
    timelines = timelines.join(earliest_deaths(inputs["death"]), "person_id", "left")
    timelines = timelines.join(inputs["person"], "person_id", "left_semi")
    status_expr = f"""
        CASE WHEN death_date < index_date THEN 'dead_before'
             WHEN datediff(index_date, first_seen) < {history_days:d} THEN 'short_history'
             WHEN datediff(death_date, index_date) <= {horizon_days:d} THEN 'case'
             WHEN datediff(greatest(death_date, last_seen), index_date) > {horizon_days:d}
                 THEN 'control'
             ELSE 'lost' END AS status
    """
    classified = _study_candidates(inputs, timelines).selectExpr(
        "concept_id", "person_id", "index_date", status_expr
    )
    with Output(spark, output).publish() as version:
        candidates = version.write("candidates", classified)
        members = version.write(
            "members", candidates.filter("status IN ('case', 'control')")
        )
        version.write("attrition", candidates.groupBy("concept_id", "status").count())
        study_sizes = (
            members.groupBy("concept_id").count().orderBy(desc("count"), "concept_id")
        )
        export_id = (
            study_sizes.select("concept_id").limit(1).scalar()
            if export is None
            else export
        )
        exported = members.filter(col("concept_id") == export_id)
        version.write_lines("study_list", exported.selectExpr("string(person_id)"))
    return candidates


def treatment_pathways(
    spark: SparkSession, source: Source, min_support: int = 2
) -> DataFrame:
    """Mine the sequences in which patients start new medications after each diagnosis.

    The pathway '70+512>9' means drugs 70 and 512 were started on the same day, followed by drug 9.
    ``patients`` counts those who follow a pathway, and ``ended`` those who start no further drug.
    """
    inputs = Inputs(spark, source)
    drug_histories = materialize(
        build_histories(inputs.records([MEDICATION]).filter(IS_MAPPED_CONDITION))
    )
    return mine_pathways(
        _study_candidates(inputs, inputs.outcomes()), drug_histories, min_support
    )


def _study_candidates(inputs: Inputs, patients: DataFrame) -> DataFrame:
    """Return the candidates among ``patients`` for each study ``concept_id``, with ``index_date``.

    Records are aggregated to one row per patient and diagnosis before the ancestor join fans out.
    """
    self_pairs = select_concepts(inputs["concept"], [DIAGNOSIS.name]).select(
        "concept_id", "concept_id"
    )
    ancestors = inputs.ancestors().filter(
        col("vocabulary_id") == VOCABULARY_IDS[DIAGNOSIS.name]
    )
    study_concepts = (
        ancestors.drop("vocabulary_id")
        .union(self_pairs)
        .toDF("concept_id", "recorded")
        .distinct()
    )

    min_index_date = F.min("index_date").alias("index_date")
    records = inputs.records([DIAGNOSIS]).withColumnRenamed("start_date", "index_date")
    first_diagnoses = records.groupBy(
        "person_id", col("concept_id").alias("recorded")
    ).agg(min_index_date)
    first_diagnoses = first_diagnoses.join(patients, "person_id").repartition(
        "person_id"
    )
    cohort_entries = lookup_join(
        first_diagnoses, materialize(study_concepts), "recorded", costly=True
    )
    return cohort_entries.groupBy("concept_id", *patients.columns).agg(min_index_date)
