"""DuckDB reference queries for the final output of the streaming jobs in ``records``."""

from carekin.plans.inputs_sql import RECORDS, build_statement

STORED_OBSERVATIONS = """
SELECT DISTINCT *,
       if(person_id IN (SELECT person_id FROM person), 'stored', 'quarantine') AS destination
FROM observation"""

PATIENT_PROFILES = build_statement(
    RECORDS,
    """SELECT person_id, count(DISTINCT concept_id) FILTER (domain = 'diagnosis') AS diagnoses,
              count(DISTINCT concept_id) FILTER (domain = 'medication') AS medications,
              count(DISTINCT concept_id) FILTER (domain = 'observation') AS observations,
              count(DISTINCT concept_id) AS concepts,
              min(start_date) AS first_date, max(start_date) AS last_date
       FROM records SEMI JOIN person USING (person_id) GROUP BY person_id""",
)

MONTHLY_TOP_DIAGNOSES = """
SELECT month_start,
       CAST(row_number() OVER (PARTITION BY month_start
                               ORDER BY patients DESC, name) AS INT) AS rank,
       name, patients
FROM (SELECT CAST(date_trunc('month', condition_start_date) AS DATE) AS month_start,
             concept_name AS name, count(DISTINCT person_id) AS patients
      FROM condition_occurrence JOIN person USING (person_id)
      JOIN concept ON concept_id = condition_concept_id AND vocabulary_id = 1
      GROUP BY ALL)
QUALIFY rank <= 5"""
