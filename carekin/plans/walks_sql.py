"""DuckDB SQL reference queries for the jobs in ``walks`` that have exact results."""

from carekin.plans.inputs_sql import (
    GRAPH,
    MEMBERS,
    round_to_nine_digits,
    build_statement,
    walk,
)

PAGERANK_TOP_VERTICES = build_statement(
    *GRAPH,
    walk("SELECT 0, vertex_type, vertex_id, 1::DOUBLE FROM vertices"),
    f"""SELECT coalesce(v.kind, 'dangling') AS kind,
               CAST(row_number() OVER (PARTITION BY v.kind
                    ORDER BY {round_to_nine_digits("score")} DESC, vertex_type, vertex_id) AS INT) AS rank,
               vertex_type, vertex_id, score
        FROM walked JOIN vertices v USING (vertex_type, vertex_id) QUALIFY rank <= 5""",
)

COHORT_LOOKALIKE_WALK = build_statement(
    *GRAPH,
    MEMBERS,
    walk("SELECT 0, 'patient', person_id, 1 / count(*) OVER () FROM members"),
    "degrees AS (SELECT person_id, count(*) AS degree FROM links GROUP BY ALL)",
    """SELECT person_id, coalesce(w.score, 0) AS score,
              coalesce(w.score, 0) / degree AS score_per_edge
       FROM patients JOIN degrees USING (person_id)
       LEFT JOIN walked w ON vertex_type = 'patient' AND vertex_id = person_id
       WHERE person_id NOT IN (SELECT person_id FROM members)""",
)

MORTALITY_LABEL_PROPAGATION = build_statement(
    *GRAPH,
    MEMBERS,
    """spread_0 AS MATERIALIZED (
        SELECT vertex_type, vertex_id, m.dead AS fixed, coalesce(m.dead::DOUBLE, 0.5) AS risk
        FROM vertices LEFT JOIN members m
             ON person_id = if(vertex_type = 'patient', vertex_id, NULL))""",
    *(
        f"""spread_{step + 1} AS MATERIALIZED (
            SELECT vertex_type, vertex_id, fixed, coalesce(fixed, mean, risk) AS risk
            FROM spread_{step} LEFT JOIN (
                SELECT src_type, src_id, sum(weight * risk) AS mean
                FROM transitions JOIN spread_{step} ON vertex_type = dst_type AND vertex_id = dst_id
                GROUP BY ALL) ON src_type = vertex_type AND src_id = vertex_id)"""
        for step in range(10)
    ),
    """SELECT person_id, dead, risk FROM spread_10 JOIN patients ON person_id = vertex_id
       WHERE vertex_type = 'patient' AND fixed IS NULL""",
)
