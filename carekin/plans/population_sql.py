"""DuckDB reference queries for the ``population`` jobs that produce exact results."""

from carekin.plans.inputs_sql import FEATURES, neighbours, build_statement

_NEIGHBOUR_CTES = (*FEATURES, neighbours("nearest", "patients", "patients"))
_SIMILAR_PAIRS_CTE = """linked AS MATERIALIZED (
    FROM nearest_overlaps WHERE least(a, b) >= 10 AND 2 * i >= a + b - i)"""

ALL_PATIENT_NEIGHBOURS = build_statement(
    *_NEIGHBOUR_CTES,
    "SELECT person_id, rank, neighbour_id, score FROM nearest WHERE metric = 'Jaccard'",
)

SIMILAR_PATIENT_PAIRS = build_statement(
    *_NEIGHBOUR_CTES,
    _SIMILAR_PAIRS_CTE,
    """SELECT person_id AS person_id_1, neighbour_id AS person_id_2, i AS shared,
              i / (a + b - i) AS score
       FROM linked WHERE person_id < neighbour_id""",
)

SIMILAR_PATIENT_GROUPS = build_statement(
    *_NEIGHBOUR_CTES,
    _SIMILAR_PAIRS_CTE,
    """reached(person_id, origin) AS (
        SELECT person_id, person_id FROM person
        UNION
        SELECT neighbour_id, origin FROM reached JOIN linked USING (person_id)
        WHERE origin < neighbour_id)""",
    """SELECT person_id, min(origin) AS group_id,
              count(*) OVER (PARTITION BY min(origin)) AS group_size
       FROM reached GROUP BY person_id""",
)
