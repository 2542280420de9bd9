"""DuckDB SQL equivalents of the exact (non-approximate) ``concepts`` jobs."""

from carekin.plans.inputs_sql import PATIENTS, RECORDS, build_statement

_PATIENT_CONCEPTS_CTE = """
held AS (
    SELECT *, count(*) OVER (PARTITION BY domain, concept_id) AS holders
    FROM (SELECT DISTINCT domain, person_id, concept_id
          FROM records SEMI JOIN person USING (person_id) WHERE concept_id <> 0))"""

DIAGNOSIS_COOCCURRENCE = build_statement(
    RECORDS,
    _PATIENT_CONCEPTS_CTE,
    """SELECT a.concept_id AS concept_id_1, b.concept_id AS concept_id_2, count(*) AS both_patients,
              a.holders AS patients_1, b.holders AS patients_2,
              count(*) * (SELECT count(*) FROM person) / (a.holders * b.holders) AS lift
       FROM held a JOIN held b USING (person_id, domain)
       WHERE domain = 'diagnosis' AND a.concept_id < b.concept_id
       GROUP BY a.concept_id, b.concept_id, a.holders, b.holders HAVING count(*) >= 2""",
)

DIAGNOSIS_NEAREST_MEDICATIONS = build_statement(
    RECORDS,
    _PATIENT_CONCEPTS_CTE,
    """scored AS (
        SELECT a.concept_id AS condition_concept_id, b.concept_id AS drug_concept_id,
               count(*) AS shared, shared / (max(a.holders + b.holders) - shared) AS score
        FROM held a JOIN held b USING (person_id)
        WHERE a.domain = 'diagnosis' AND b.domain = 'medication'
        GROUP BY a.concept_id, b.concept_id)""",
    """SELECT condition_concept_id,
              CAST(row_number() OVER (PARTITION BY condition_concept_id
                                      ORDER BY score DESC, drug_concept_id) AS INT) AS rank,
              drug_concept_id, shared, score
       FROM scored QUALIFY rank <= 10""",
)

FREQUENT_CONCEPT_SETS = build_statement(
    PATIENTS,
    RECORDS,
    _PATIENT_CONCEPTS_CTE,
    "items AS MATERIALIZED (SELECT DISTINCT person_id, concept_id FROM held)",
    "sets_0 AS (SELECT person_id, dead, []::BIGINT[] AS ids FROM patients)",
    *(
        f"""sets_{size + 1} AS MATERIALIZED (
            SELECT person_id, dead, list_append(s.ids, concept_id) AS ids
            FROM sets_{size} s JOIN items USING (person_id)
            WHERE coalesce(concept_id > s.ids[-1], true)
            QUALIFY 100 * count(*) OVER (PARTITION BY s.ids, concept_id)
                    >= (SELECT greatest(count(*), 500) FROM person))"""
        for size in range(4)
    ),
    """SELECT array_to_string(ids, ',') AS concept_ids, CAST(len(ids) AS INT) AS set_size,
              count(*) AS patients, count(*) FILTER (dead = 1) AS dead_patients
       FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4) GROUP BY ids""",
)
