"""DuckDB SQL equivalents of the ``graph`` jobs."""

from carekin.plans.inputs_sql import FEATURES, GRAPH, build_statement

GRAPH_VERTICES = build_statement(*GRAPH, "SELECT * FROM vertices")
GRAPH_EDGES = build_statement(*GRAPH, "SELECT * FROM arcs")
WALK_TRANSITION_WEIGHTS = build_statement(*GRAPH, "SELECT * FROM transitions")

GRAPH_BUILD = build_statement(
    *GRAPH,
    """SELECT 'vertex' AS element, category,
              (SELECT count(*) FROM vertices WHERE coalesce(kind, 'dangling') = category) AS total
       FROM unnest(['patient', 'age', 'gender', 'race', 'diagnosis', 'medication', 'observation',
                    'dangling']) t(category)
       UNION ALL
       SELECT 'edge', category, (SELECT count(*) FROM arcs WHERE edge_type = category)
       FROM unnest(['gender', 'race', 'age', 'diagnosis', 'medication', 'observation', 'ancestor',
                    'relation']) t(category)""",
)

PATIENT_FEATURES = build_statement(
    *FEATURES,
    "SELECT *, count(*) OVER (PARTITION BY person_id) AS set_size FROM features",
)

GRAPH_TRIPLET_CENSUS = build_statement(
    *GRAPH,
    """SELECT coalesce(s.kind, 'dangling') AS src_kind, edge_type,
              coalesce(d.kind, 'dangling') AS dst_kind, count(*) AS edges,
              count(DISTINCT (src_type, src_id, dst_type, dst_id)) AS vertex_pairs,
              count(DISTINCT (src_type, src_id)) AS src_vertices,
              count(DISTINCT (dst_type, dst_id)) AS dst_vertices
       FROM arcs
       JOIN vertices s ON s.vertex_type = src_type AND s.vertex_id = src_id
       JOIN vertices d ON d.vertex_type = dst_type AND d.vertex_id = dst_id
       GROUP BY ALL""",
)

VERTEX_DEGREES = build_statement(
    *GRAPH,
    """leaving AS (
        SELECT src_type AS vertex_type, src_id AS vertex_id, count(*) AS outgoing,
               count(DISTINCT (dst_type, dst_id)) AS reached
        FROM arcs GROUP BY ALL)""",
    """entering AS (
        SELECT dst_type AS vertex_type, dst_id AS vertex_id, count(*) AS incoming
        FROM arcs GROUP BY ALL)""",
    """SELECT vertex_type, vertex_id, kind, coalesce(outgoing, 0) AS out_degree,
              coalesce(incoming, 0) AS in_degree, coalesce(reached, 0) AS out_neighbours
       FROM vertices
       LEFT JOIN leaving USING (vertex_type, vertex_id)
       LEFT JOIN entering USING (vertex_type, vertex_id)""",
)
