"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from carekin.plans.inputs_sql import PATIENTS, RECORDS, build_statement

PATIENT_DEATH_FLAG = build_statement(PATIENTS, "SELECT * FROM patients")

CLINICAL_EDGE_RECORDS = build_statement(
    PATIENTS,
    RECORDS,
    """SELECT domain, record_id, person_id, concept_id, start_date, end_date, value_as_number,
              dead, concept_name
       FROM records LEFT JOIN patients USING (person_id) LEFT JOIN concept USING (concept_id)""",
)

_KEYS_AND_NULLABLE_CONCEPTS = {
    "person": ("person_id", ["race", "ethnicity"]),
    "death": ("person_id", ["cause_of_death"]),
    "condition_occurrence": ("condition_occurrence_id", ["condition_type"]),
    "drug_exposure": ("drug_exposure_id", ["relevant_condition"]),
    "observation": ("observation_id", ["value_as", "unit", "relevant_condition"]),
}

CLINICAL_INGEST = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_read,
               count(*) FILTER (NOT known) AS rows_quarantined,
               count(*) FILTER (known) AS rows_stored,
               {" + ".join(f"count(*) FILTER (known AND {c}_concept_id IS NULL)" for c in concepts)}
                   AS concepts_zeroed,
               count(DISTINCT {key}) FILTER (known) AS distinct_keys,
               min({key}) FILTER (known) AS min_key, max({key}) FILTER (known) AS max_key
        FROM (SELECT *, person_id IN (SELECT person_id FROM person) AS known FROM {table})"""
    for table, (key, concepts) in _KEYS_AND_NULLABLE_CONCEPTS.items()
)
