"""DuckDB reference queries for the reports on the lowest-id patient and on requested patients."""

from carekin.plans.inputs_sql import (
    FEATURES,
    GRAPH,
    REQUESTED,
    neighbours,
    build_statement,
    top_names,
    votes,
    walk_neighbours,
)
from carekin.plans.lookup_sql import (
    ALL_NEIGHBOURS_CTE,
    SET_NEIGHBOUR_CTES,
    WALK_NEIGHBOUR_CTES,
    SUMMARY_CTES,
)

SIMILARITY_REPORT_RUN = build_statement(
    *SET_NEIGHBOUR_CTES,
    *WALK_NEIGHBOUR_CTES,
    ALL_NEIGHBOURS_CTE,
    *SUMMARY_CTES,
    """SELECT metric AS section, rank, CAST(neighbour_id AS VARCHAR) AS item, score AS amount
       FROM by_all
       UNION ALL
       SELECT 'vote', 1, 'Minimum', avg(dead)
       FROM by_sets JOIN patients p ON p.person_id = neighbour_id WHERE metric = 'Minimum'
       UNION ALL
       SELECT facet, rank, name, patients FROM top_names""",
)

STORED_GRAPH_REPORTS = build_statement(
    *GRAPH,
    *FEATURES,
    REQUESTED,
    neighbours("by_sets", "requested", "patients"),
    walk_neighbours("requested", "patients"),
    votes("votes", "requested", "by_sets", "Minimum"),
    top_names("SELECT person_id, neighbour_id FROM by_sets WHERE metric = 'Minimum'"),
    """SELECT person_id, metric AS section, rank, CAST(neighbour_id AS VARCHAR) AS item,
              score AS amount
       FROM (FROM by_sets UNION ALL FROM by_walk)
       UNION ALL SELECT person_id, 'vote', 1, 'Minimum', probability FROM votes
       UNION ALL SELECT group_id, facet, rank, name, patients FROM top_names""",
)
