"""DuckDB reference queries for the ``quality`` jobs."""

from carekin.plans.inputs_sql import CONCEPTS, RECORDS, build_statement

SOURCE_QUALITY_REPORT = build_statement(
    RECORDS,
    """tallies AS (
        SELECT table_name, count(record_id) AS total_rows,
               count(record_id) - count(DISTINCT record_id) AS repeated_id,
               count(record_id) FILTER (p.person_id IS NULL) AS unknown_person,
               count(*) FILTER (r.concept_id = 0) AS unmapped_concept,
               count(*) FILTER (r.concept_id <> 0 AND c.concept_id IS NULL) AS unknown_concept,
               count(*) FILTER (r.concept_id <> 0 AND vocabulary_id <> home_vocabulary)
                   AS wrong_vocabulary,
               count(invalid_reason) AS retired_concept,
               count(*) FILTER (year(start_date) < year_of_birth) AS before_birth,
               count(*) FILTER (start_date > died) AS after_death
        FROM (VALUES ('condition_occurrence'), ('drug_exposure'), ('observation')) t(table_name)
        LEFT JOIN records r USING (table_name)
        LEFT JOIN person p ON p.person_id = r.person_id
        LEFT JOIN concept c ON c.concept_id = r.concept_id
        LEFT JOIN (SELECT person_id, min(death_date) AS died FROM death GROUP BY ALL) d
               ON d.person_id = p.person_id
        GROUP BY table_name)""",
    """SELECT table_name, check_name, failing_rows, total_rows
       FROM tallies UNPIVOT (failing_rows FOR check_name IN (
           repeated_id, unknown_person, unmapped_concept, unknown_concept, wrong_vocabulary,
           retired_concept, before_birth, after_death))""",
)

DANGLING_CONCEPT_CODES = build_statement(
    RECORDS,
    CONCEPTS,
    """SELECT domain, concept_id, coalesce(r.source_value, '') AS source_value,
              CASE WHEN concept_id = 0 THEN 'unmapped'
                   WHEN concept_name IS NULL THEN 'unknown'
                   ELSE 'other_vocabulary' END AS reason,
              count(DISTINCT record_id) AS records, count(DISTINCT person_id) AS persons
       FROM records r LEFT JOIN concept USING (concept_id)
       WHERE concept_id NOT IN (SELECT concept_id FROM concepts) GROUP BY ALL""",
)
