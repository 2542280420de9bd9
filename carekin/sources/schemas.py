"""Declared schemas of the source tables, following the OMOP Common Data Model."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

TABLE_SCHEMAS = {
    "person": """
        person_id BIGINT NOT NULL, gender_concept_id BIGINT NOT NULL, year_of_birth INT NOT NULL,
        month_of_birth INT, day_of_birth INT, race_concept_id BIGINT, ethnicity_concept_id BIGINT,
        location_id BIGINT, provider_id BIGINT, care_site_id BIGINT, person_source_value STRING,
        gender_source_value STRING, race_source_value STRING, ethnicity_source_value STRING""",
    "death": """
        person_id BIGINT NOT NULL, death_date DATE NOT NULL, death_type_concept_id BIGINT NOT NULL,
        cause_of_death_concept_id BIGINT, cause_of_death_source_value STRING""",
    "condition_occurrence": """
        condition_occurrence_id BIGINT NOT NULL, person_id BIGINT NOT NULL,
        condition_concept_id BIGINT NOT NULL, condition_start_date DATE NOT NULL,
        condition_end_date DATE, condition_type_concept_id BIGINT, stop_reason STRING,
        associated_provider_id BIGINT, visit_occurrence_id BIGINT, condition_source_value STRING""",
    "drug_exposure": """
        drug_exposure_id BIGINT NOT NULL, person_id BIGINT NOT NULL,
        drug_concept_id BIGINT NOT NULL, drug_exposure_start_date DATE NOT NULL,
        drug_exposure_end_date DATE, drug_type_concept_id BIGINT NOT NULL, stop_reason STRING,
        refills INT, quantity INT, days_supply INT, sig STRING, prescribing_provider_id BIGINT,
        visit_occurrence_id BIGINT, relevant_condition_concept_id BIGINT,
        drug_source_value STRING""",
    "observation": """
        observation_id BIGINT NOT NULL, person_id BIGINT NOT NULL,
        observation_concept_id BIGINT NOT NULL, observation_date DATE NOT NULL,
        observation_time DATE, value_as_number DECIMAL(14,3), value_as_string STRING,
        value_as_concept_id BIGINT, unit_concept_id BIGINT, range_low DECIMAL(14,3),
        range_high DECIMAL(14,3), observation_type_concept_id BIGINT NOT NULL,
        associated_provider_id BIGINT NOT NULL, visit_occurrence_id BIGINT,
        relevant_condition_concept_id BIGINT, observation_source_value STRING,
        units_source_value STRING""",
    "concept": """
        concept_id BIGINT NOT NULL, concept_name STRING NOT NULL, concept_level INT NOT NULL,
        concept_class STRING NOT NULL, vocabulary_id INT NOT NULL, concept_code STRING NOT NULL,
        valid_start_date DATE NOT NULL, valid_end_date DATE NOT NULL, invalid_reason STRING""",
    "concept_ancestor": """
        ancestor_concept_id BIGINT NOT NULL, descendant_concept_id BIGINT NOT NULL,
        max_levels_of_separation INT, min_levels_of_separation INT""",
    "concept_relationship": """
        concept_id_1 BIGINT NOT NULL, concept_id_2 BIGINT NOT NULL,
        relationship_id BIGINT NOT NULL, valid_start_date DATE NOT NULL,
        valid_end_date DATE NOT NULL, invalid_reason STRING""",
    "relationship_type": """
        relationship_id BIGINT NOT NULL, relationship_name STRING NOT NULL,
        is_hierarchical INT NOT NULL, defines_ancestry INT NOT NULL, reverse_relationship BIGINT""",
    "cohort_list": "person_id BIGINT",
    "lookup_request": """
        request_id BIGINT NOT NULL, requested_at TIMESTAMP_NTZ NOT NULL, person_id BIGINT,
        metric STRING""",
    "prediction_line": """
        run_name STRING NOT NULL, line_no BIGINT NOT NULL, line_text STRING NOT NULL""",
}
VOCABULARY_TABLES = (
    "concept",
    "concept_ancestor",
    "concept_relationship",
    "relationship_type",
)

# Maps each declared type to the source types that can be cast to it without data loss.
_LOSSLESS_CASTS = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "timestamp_ntz": ("timestamp",),
}


class SourceError(ValueError):
    """A source table is missing or doesn't match its declared schema."""


class MissingTableError(SourceError):
    """The requested table doesn't exist in the source."""


@cache
def schema_of(table: str) -> StructType:
    if table not in TABLE_SCHEMAS:
        raise SourceError(f"no schema is declared for table {table}")
    return StructType.fromDDL(TABLE_SCHEMAS[table])


def get_key_column(table: str) -> str:
    """Return the table's key column, which is the first column in its schema."""
    return schema_of(table).names[0]


def required_columns(table: str) -> list[str]:
    return [field.name for field in schema_of(table) if not field.nullable]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns, or raise ``SourceError`` listing the mismatches."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    expected_schema = schema_of(table)
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"column {field.name} is {actual} instead of {expected}")
    if errors:
        raise SourceError(f"table {table}: {'; '.join(errors)}")
    if df.schema.simpleString() == expected_schema.simpleString():
        return df
    return df.selectExpr(
        *(
            f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in expected_schema
        )
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or actual.simpleString() in _LOSSLESS_CASTS.get(
        expected.simpleString(), ()
    )
