"""DuckDB reference queries for the ``studies`` jobs."""

from carekin.plans.inputs_sql import ANCESTORS, PATIENTS, RECORDS, build_statement

_CANDIDATES_CTE = """
candidates AS MATERIALIZED (
    SELECT concept_id, person_id, min(condition_start_date) AS index_date, dead
    FROM (SELECT concept_id, concept_id AS recorded FROM concept WHERE vocabulary_id = 1
          UNION
          SELECT ancestor_concept_id, descendant_concept_id FROM ancestors WHERE vocabulary_id = 1)
    JOIN condition_occurrence ON condition_concept_id = recorded
    JOIN patients USING (person_id)
    GROUP BY ALL)"""

DIAGNOSIS_STUDY_LISTS = build_statement(
    PATIENTS,
    RECORDS,
    ANCESTORS,
    _CANDIDATES_CTE,
    """seen AS (
        SELECT person_id, min(start_date) AS since, max(start_date) AS until
        FROM records GROUP BY ALL)""",
    "deaths AS (SELECT person_id, min(death_date) AS died FROM death GROUP BY ALL)",
    """SELECT concept_id, person_id, index_date,
              CASE WHEN died < index_date THEN 'dead_before'
                   WHEN since > index_date - 365 THEN 'short_history'
                   WHEN died <= index_date + 365 THEN 'case'
                   WHEN died > index_date + 365 OR until > index_date + 365 THEN 'control'
                   ELSE 'lost' END AS status
       FROM candidates JOIN seen USING (person_id) LEFT JOIN deaths USING (person_id)""",
)

TREATMENT_PATHWAYS = build_statement(
    PATIENTS,
    ANCESTORS,
    _CANDIDATES_CTE,
    """steps AS (
        SELECT person_id, onset, string_agg(drug, '+' ORDER BY drug) AS step
        FROM (SELECT person_id, drug_concept_id AS drug, min(drug_exposure_start_date) AS onset
              FROM drug_exposure WHERE drug <> 0 GROUP BY ALL)
        GROUP BY ALL)""",
    """followed AS (
        SELECT concept_id, string_agg(step, '>') OVER so_far AS pathway,
               CAST(count(*) OVER so_far AS INT) AS depth, lead(step) OVER so_far AS next, dead
        FROM candidates JOIN steps USING (person_id) WHERE onset >= index_date
        WINDOW so_far AS (PARTITION BY concept_id, person_id ORDER BY onset))""",
    """SELECT concept_id, pathway, depth, count(*) AS patients, count(*) - count(next) AS ended,
              count(*) FILTER (dead = 1) AS dead_patients
       FROM followed GROUP BY ALL HAVING count(*) >= 2""",
)
