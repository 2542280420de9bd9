"""Shared transformations for patient, death and clinical record tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carekin.functions.features import age_decade
from carekin.operators.joins import lookup_join
from carekin.sources.schemas import schema_of
from carekin.sources.scratch import materialize


@dataclass(frozen=True)
class Domain:
    """A clinical table whose first four columns are the record id, person, concept and date."""

    name: str
    table: str
    source_value: str
    end_date: str = "NULL"
    value_as_number: str = "NULL"


DIAGNOSIS = Domain(
    "diagnosis",
    "condition_occurrence",
    "condition_source_value",
    end_date="condition_end_date",
)
MEDICATION = Domain(
    "medication",
    "drug_exposure",
    "drug_source_value",
    end_date="drug_exposure_end_date",
)
OBSERVATION = Domain(
    "observation",
    "observation",
    "observation_source_value",
    value_as_number="value_as_number",
)
DOMAINS = (DIAGNOSIS, MEDICATION, OBSERVATION)


def normalize_records(df: DataFrame, domain: Domain) -> DataFrame:
    """Map a batch or streaming clinical table to the schema shared by all three domains."""
    record_id, person_id, concept_id, start_date = schema_of(domain.table).names[:4]
    return df.selectExpr(
        f"'{domain.name}' AS domain",
        f"{record_id} AS record_id",
        person_id,
        f"{concept_id} AS concept_id",
        f"{start_date} AS start_date",
        f"cast({domain.end_date} AS DATE) AS end_date",
        f"cast({domain.value_as_number} AS DECIMAL(14,3)) AS value_as_number",
        f"{domain.source_value} AS source_value",
    )


def demographics(person: DataFrame, as_of_year: int) -> DataFrame:
    """Return one row per patient, filling null race or ethnicity with concept 0 ("not mapped")."""
    return person.selectExpr(
        "person_id",
        "gender_concept_id",
        "coalesce(race_concept_id, 0) AS race_concept_id",
        "coalesce(ethnicity_concept_id, 0) AS ethnicity_concept_id",
        "year_of_birth",
    ).withColumn("age_decade", age_decade("year_of_birth", as_of_year).cast("int"))


def earliest_deaths(death: DataFrame) -> DataFrame:
    """Return the earliest ``death_date`` for each person with a death record."""
    return death.groupBy("person_id").agg(expr("min(death_date) AS death_date"))


def with_death_flag(patients: DataFrame, death: DataFrame) -> DataFrame:
    """Add a ``dead`` flag (1 or 0) to a table with one row per ``person_id``."""
    deceased = death.select("person_id").distinct().selectExpr("person_id", "1 AS dead")
    flagged = patients.join(deceased, "person_id", "left")
    return flagged.withColumn("dead", expr("coalesce(dead, 0)"))


def split_unknown_persons(
    df: DataFrame, person: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows of known patients and the rows of ids missing from ``person``.

    Unknown ids are far fewer than known ones, so joining on them rarely requires shuffling ``df``.
    """
    person_ids = df.select("person_id").distinct()
    unknown_ids = materialize(person_ids.join(person, "person_id", "left_anti"))
    accepted = lookup_join(df, unknown_ids, "person_id", "left_anti")
    rejected = lookup_join(df, unknown_ids, "person_id", "left_semi")
    return accepted.select(*df.columns), rejected.select(*df.columns)


def filter_listed_patients(patients: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep the patients listed in ``entries``, ignoring its null, duplicate and unknown ids."""
    return patients.join(
        entries.select("person_id").distinct(), "person_id", "left_semi"
    )
