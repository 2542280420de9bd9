"""DuckDB reference queries for the final output of the streaming jobs in ``neighbours``."""

from carekin.plans.cohort_sql import MEMBER_NEIGHBOUR_CTES
from carekin.plans.inputs_sql import (
    FEATURES,
    REQUESTED,
    neighbours,
    build_statement,
    votes,
)
from carekin.plans.lookup_sql import LOOKUP_RESULT_CTES

WATCHED_NEIGHBOURS = build_statement(
    *FEATURES,
    REQUESTED,
    neighbours("nearest", "requested", "patients"),
    "SELECT person_id, rank, neighbour_id, score FROM nearest WHERE metric = 'Jaccard'",
)

REQUEST_VOTES = build_statement(
    *LOOKUP_RESULT_CTES,
    """SELECT request_id, if(r.person_id IS NULL, 'unknown_patient', 'answered') AS status,
              q.metric_used,
              coalesce(list(neighbour_id ORDER BY rank) FILTER (rank > 0), []) AS neighbour_ids,
              avg(p.dead) AS probability
       FROM questions q
       LEFT JOIN answers USING (request_id)
       LEFT JOIN requested r ON r.person_id = q.person_id
       LEFT JOIN patients p ON p.person_id = neighbour_id
       GROUP BY ALL""",
)

DEATH_VOTES = build_statement(
    *MEMBER_NEIGHBOUR_CTES,
    votes("votes", "members", "fellows", "Minimum"),
    "SELECT person_id, dead, neighbours, dead_neighbours, probability FROM votes",
)
