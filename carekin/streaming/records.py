"""Streaming jobs that ingest clinical records and maintain patient profiles and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from carekin.operators.frames import union_all
from carekin.operators.joins import lookup_join
from carekin.operators.patients import DIAGNOSIS, DOMAINS, split_unknown_persons
from carekin.operators.ranking import top_per_group
from carekin.operators.summaries import TOP_NAMES
from carekin.operators.vocabulary import select_concepts
from carekin.plans.inputs import Inputs
from carekin.sources.keyed_table import KeyedTable
from carekin.sources.outputs import Output, Version
from carekin.sources.tables import Source
from carekin.streaming.arrivals import Arrivals

PROFILES = """person_id BIGINT, diagnoses BIGINT, medications BIGINT, observations BIGINT,
              concepts BIGINT, first_date DATE, last_date DATE"""
MONTHLY_LISTS = "month_start DATE, rank INT, name STRING, patients BIGINT"


def ingest_observations(
    spark: SparkSession, source: Source, arrivals: Arrivals, output: str | None = None
) -> DataFrame:
    """Deduplicate and store lab results, quarantining those of unknown persons.

    The state holds every id seen so far, so duplicates are dropped however late they arrive.
    Returns the union of both outputs, distinguished by the ``destination`` column.
    """
    person = Inputs(spark, source)["person"]
    observations = arrivals.stream(spark, "observation")
    output_dir = Output(spark, output)

    def append_batch(batch: DataFrame, version: Version) -> None:
        accepted, rejected = split_unknown_persons(batch, person)
        output_dir.append(version, "stored", accepted)
        output_dir.append(version, "quarantine", rejected)

    arrivals.publish_batches(
        observations.dropDuplicates(["observation_id"]), output_dir, append_batch
    )
    return union_all(
        output_dir.read_appended(name, observations.schema).withColumn(
            "destination", lit(name)
        )
        for name in ("stored", "quarantine")
    )


def track_profiles(
    spark: SparkSession, source: Source, arrivals: Arrivals, output: str | None = None
) -> DataFrame:
    """Maintain each patient's distinct concept counts and first and last record dates.

    The state holds each person's concept sets. A micro-batch upserts only the affected profiles.
    """
    person = Inputs(spark, source)["person"]
    set_exprs = (
        f"collect_set(if(domain = '{d.name}', concept_id, NULL)) AS {d.name}"
        for d in DOMAINS
    )
    date_exprs = "min(start_date) AS first_date", "max(start_date) AS last_date"
    state = (
        arrivals.records(spark)
        .groupBy("person_id")
        .agg(*map(expr, [*set_exprs, *date_exprs]))
    )
    profiles = state.selectExpr(
        "person_id",
        "bigint(size(diagnosis)) AS diagnoses",
        "bigint(size(medication)) AS medications",
        "bigint(size(observation)) AS observations",
        "bigint(size(array_distinct(concat(diagnosis, medication, observation)))) AS concepts",
        "first_date",
        "last_date",
    )

    def filter_known_patients(batch: DataFrame) -> DataFrame:
        return batch.join(person, "person_id", "left_semi")

    table = KeyedTable(Output(spark, output), PROFILES, ["person_id"])
    arrivals.upsert_batches(profiles, table, filter_known_patients)
    return table.read()


def track_top_diagnoses(
    spark: SparkSession,
    source: Source,
    arrivals: Arrivals,
    output: str | None = None,
    top: int = TOP_NAMES,
) -> DataFrame:
    """Maintain each month's top diagnoses by patient count; late data updates earlier months."""
    inputs = Inputs(spark, source)
    diagnosis_names = select_concepts(inputs["concept"], [DIAGNOSIS.name]).selectExpr(
        "concept_id AS condition_concept_id", "concept_name AS name"
    )
    counts = (
        lookup_join(
            arrivals.stream(spark, DIAGNOSIS.table),
            diagnosis_names,
            "condition_concept_id",
        )
        .selectExpr(
            "trunc(condition_start_date, 'month') AS month_start", "name", "person_id"
        )
        .dropDuplicates()
        .join(inputs["person"].select("person_id"), "person_id")
        .groupBy("month_start", "name")
        .agg(expr("count(*) AS patients"))
    )
    table = KeyedTable(Output(spark, output), MONTHLY_LISTS, ["month_start", "rank"])

    def update_rankings(updated_counts: DataFrame) -> DataFrame:
        # Counts only increase, so reranking needs just the previous top N and the updated counts.
        previous = table.read(only=updated_counts.select("month_start").distinct())
        candidates = union_all([previous, updated_counts]).groupBy(
            "month_start", "name"
        )
        latest = candidates.agg(expr("max(patients) AS patients"))
        return top_per_group(latest, ["month_start"], [desc("patients"), "name"], top)

    arrivals.upsert_batches(counts, table, update_rankings)
    return table.read()
