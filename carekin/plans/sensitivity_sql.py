"""DuckDB reference queries for the ``sensitivity`` jobs."""

from carekin.plans.inputs_sql import (
    FEATURES,
    GRAPH,
    REQUESTED,
    neighbours,
    build_statement,
    walk_neighbours,
)
from carekin.plans.outcomes_sql import CLINICAL_EPISODES


def _walk_ctes(name: str, arcs_table: str) -> str:
    """Build a CTE that scores and ranks patients by a random walk from each requested patient."""
    return f"""
{name} AS MATERIALIZED (
    WITH transitions AS MATERIALIZED (
        SELECT *, 1 / count(*) OVER (PARTITION BY src_type, src_id) AS weight FROM {arcs_table}),
    {walk_neighbours("requested", "patients")}
    SELECT 'RandomWalk' AS metric, walk AS person_id, rank, vertex_id AS neighbour_id, walked.score
    FROM walked LEFT JOIN by_walk ON by_walk.person_id = walk AND neighbour_id = vertex_id
    WHERE vertex_type = 'patient')"""


def _neighbour_ctes(name: str, features_table: str, arcs_table: str) -> list[str]:
    """Build CTEs for the requested patients' neighbours and votes under all four metrics."""
    return [
        neighbours(f"{name}_by_sets", "requested", "patients", features_table),
        _walk_ctes(f"{name}_by_walk", arcs_table),
        f"""{name} AS (
            SELECT * EXCLUDE (shared) FROM {name}_by_sets
            UNION ALL FROM {name}_by_walk WHERE rank IS NOT NULL)""",
        f"""{name}_votes AS (
            SELECT l.person_id, metric, avg(dead) AS probability
            FROM {name} l JOIN patients p ON p.person_id = neighbour_id GROUP BY ALL)""",
    ]


UNMAPPED_CODE_IMPACT = build_statement(
    *FEATURES,
    *GRAPH,
    REQUESTED,
    "mapped_features AS (FROM features WHERE (feature_type, feature_id) <> ('concept', 0))",
    """mapped_arcs AS (
        FROM arcs WHERE ('concept', 0) NOT IN ((src_type, src_id), (dst_type, dst_id)))""",
    *_neighbour_ctes("former", "features", "arcs"),
    *_neighbour_ctes("mapped", "mapped_features", "mapped_arcs"),
    """SELECT person_id, metric, neighbour_id, former.rank AS old_rank, mapped.rank AS new_rank,
              mapped.score AS new_score, former_votes.probability AS old_probability,
              mapped_votes.probability AS new_probability
       FROM former FULL JOIN mapped USING (person_id, metric, neighbour_id)
       LEFT JOIN former_votes USING (person_id, metric)
       LEFT JOIN mapped_votes USING (person_id, metric)""",
)

EPISODE_WEIGHTED_WALK = build_statement(
    *GRAPH,
    REQUESTED,
    f"""episode_links AS (
        SELECT person_id, far_type, far_id FROM links
        WHERE edge_type NOT IN ('diagnosis', 'medication') OR far_id = 0
           OR person_id NOT IN (SELECT person_id FROM person)
        UNION ALL SELECT person_id, 'concept', concept_id FROM ({CLINICAL_EPISODES}))""",
    """episode_arcs AS (
        SELECT src_type, src_id, dst_type, dst_id FROM arcs WHERE src_type = dst_type
        UNION ALL SELECT 'patient', person_id, far_type, far_id FROM episode_links
        UNION ALL SELECT far_type, far_id, 'patient', person_id FROM episode_links)""",
    _walk_ctes("by_episode", "episode_arcs"),
    _walk_ctes("by_record", "arcs"),
    """SELECT person_id, neighbour_id, e.rank AS episode_rank, r.rank AS record_rank,
              e.score AS episode_score, r.score AS record_score
       FROM by_episode e JOIN by_record r USING (person_id, neighbour_id)
       WHERE coalesce(e.rank, r.rank) IS NOT NULL""",
)
