"""DuckDB SQL reference query for the exact result of ``withdrawal``."""

from carekin.plans.inputs_sql import FEATURES, REQUESTED, neighbours, build_statement

PATIENT_WITHDRAWAL = build_statement(
    *FEATURES,
    REQUESTED,
    "remaining AS (FROM patients EXCEPT FROM requested)",
    neighbours("earlier", "patients", "patients"),
    neighbours("refilled", "remaining", "remaining"),
    """SELECT person_id, r.rank, neighbour_id, r.score, e.rank AS old_rank
       FROM refilled r LEFT JOIN earlier e USING (metric, person_id, neighbour_id)
       WHERE metric = 'Jaccard'""",
)
