"""Data quality checks for issues in the clinical tables that would distort the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from carekin.operators.frames import union_all
from carekin.operators.joins import lookup_join
from carekin.operators.patients import DOMAINS, Domain, earliest_deaths
from carekin.operators.vocabulary import VOCABULARY_IDS
from carekin.plans.inputs import Inputs
from carekin.sources.outputs import Output
from carekin.sources.tables import Source

# A predicate that evaluates to null (e.g. a date check for an unknown person) is not a failure.
ROW_CHECKS = {
    "unknown_person": "year_of_birth IS NULL",
    "unmapped_concept": "concept_id = 0",
    "unknown_concept": "concept_id != 0 AND vocabulary_id IS NULL",
    "wrong_vocabulary": "concept_id != 0 AND vocabulary_id != expected_vocabulary_id",
    "retired_concept": "invalid_reason IS NOT NULL",
    "before_birth": "year(start_date) < year_of_birth",
    "after_death": "start_date > death_date",
}
REPEATED_ID = "repeated_id"


def source_quality_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count the rows of each clinical table that fail each check, and save their ids."""
    inputs = Inputs(spark, source)
    records = union_all(_records_to_check(inputs, domain) for domain in DOMAINS)
    failures = union_all(
        [_failed_row_checks(inputs, records), _find_duplicate_ids(records)]
    )
    failures = Output(spark, output).save("failing_rows", failures)

    row_counts = union_all(
        inputs[domain.table].selectExpr(
            f"'{domain.table}' AS table_name", "count(*) AS total_rows"
        )
        for domain in DOMAINS
    )
    all_checks = row_counts.withColumn(
        "check_name", explode(lit([REPEATED_ID, *ROW_CHECKS]))
    )
    by_check = union_all([all_checks, failures]).groupBy("table_name", "check_name")
    return by_check.agg(
        expr("coalesce(sum(failing_rows), 0) AS failing_rows"),
        expr("max(total_rows) AS total_rows"),
    )


def dangling_concept_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List the source codes that need mapping because their concept has no named vertex."""
    inputs = Inputs(spark, source)
    concepts = inputs["concept"].select("concept_id", "vocabulary_id")
    reason_expr = """CASE WHEN concept_id = 0 THEN 'unmapped'
                     WHEN vocabulary_id IS NULL THEN 'unknown'
                     ELSE 'other_vocabulary' END AS reason"""
    return (
        lookup_join(inputs.records(), concepts, "concept_id", "left")
        .filter(
            f"vocabulary_id IS NULL OR vocabulary_id NOT IN {tuple(VOCABULARY_IDS.values())}"
        )
        .fillna({"source_value": ""})
        .groupBy("domain", "concept_id", "source_value", expr(reason_expr))
        .agg(
            expr("count(DISTINCT record_id) AS records"),
            expr("count(DISTINCT person_id) AS persons"),
        )
    )


def _records_to_check(inputs: Inputs, domain: Domain) -> DataFrame:
    return inputs.records([domain]).selectExpr(
        f"'{domain.table}' AS table_name",
        f"{VOCABULARY_IDS[domain.name]} AS expected_vocabulary_id",
        "record_id",
        "person_id",
        "concept_id",
        "start_date",
    )


def _failed_row_checks(inputs: Inputs, records: DataFrame) -> DataFrame:
    concepts = inputs["concept"].select("concept_id", "vocabulary_id", "invalid_reason")
    births = inputs["person"].select("person_id", "year_of_birth")
    lifespans = births.join(earliest_deaths(inputs["death"]), "person_id", "left")
    enriched = lookup_join(records, lifespans, "person_id", "left")
    enriched = lookup_join(enriched, concepts, "concept_id", "left", costly=True)

    check_exprs = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in ROW_CHECKS.items()
    )
    return (
        enriched.filter(" OR ".join(ROW_CHECKS.values()))
        .selectExpr(
            "table_name", f"explode(array({check_exprs})) AS check_name", "record_id"
        )
        .filter("check_name IS NOT NULL")
        .selectExpr("*", "1L AS failing_rows")
    )


def _find_duplicate_ids(records: DataFrame) -> DataFrame:
    duplicate_counts = records.groupBy("table_name", "record_id").agg(
        expr("count(*) - 1 AS failing_rows")
    )
    return duplicate_counts.filter("failing_rows > 0").withColumn(
        "check_name", lit(REPEATED_ID)
    )
