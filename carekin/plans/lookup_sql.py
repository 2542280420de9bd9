"""DuckDB reference queries for the ``lookup`` jobs, using the patient with the lowest id."""

from carekin.plans.inputs_sql import (
    CONCEPTS,
    FEATURES,
    GRAPH,
    MEMBERS,
    REQUESTED,
    neighbours,
    build_statement,
    top_names,
    walk_neighbours,
)

SET_NEIGHBOUR_CTES = (*FEATURES, neighbours("by_sets", "first_patient", "patients"))
WALK_NEIGHBOUR_CTES = (*GRAPH, walk_neighbours("first_patient", "patients"))
ALL_NEIGHBOURS_CTE = "by_all AS (FROM by_sets UNION ALL FROM by_walk)"
SUMMARY_CTES = (
    CONCEPTS,
    top_names("SELECT 0, neighbour_id FROM by_sets WHERE metric = 'Minimum'"),
)

_RANKING = (
    "SELECT rank, neighbour_id AS person_id, shared, score FROM by_sets WHERE metric = "
)
SIMILAR_MINIMUM = build_statement(*SET_NEIGHBOUR_CTES, _RANKING + "'Minimum'")
SIMILAR_COSINE = build_statement(*SET_NEIGHBOUR_CTES, _RANKING + "'Cosine'")
SIMILAR_JACCARD = build_statement(*SET_NEIGHBOUR_CTES, _RANKING + "'Jaccard'")

SIMILAR_RANDOM_WALK = build_statement(
    *WALK_NEIGHBOUR_CTES, "SELECT rank, neighbour_id AS person_id, score FROM by_walk"
)

SIMILAR_WITHIN_COHORT = build_statement(
    *FEATURES,
    *GRAPH,
    MEMBERS,
    neighbours("by_sets", "first_patient", "members"),
    walk_neighbours("first_patient", "members"),
    ALL_NEIGHBOURS_CTE,
    "SELECT metric, rank, neighbour_id AS person_id, score FROM by_all",
)

KNN_MORTALITY_VOTE = build_statement(
    *SET_NEIGHBOUR_CTES,
    *WALK_NEIGHBOUR_CTES,
    ALL_NEIGHBOURS_CTE,
    """SELECT metric, CAST(count(dead) AS INT) AS neighbours,
              CAST(coalesce(sum(dead), 0) AS INT) AS dead_neighbours, avg(dead) AS probability
       FROM unnest(['Minimum', 'Cosine', 'Jaccard', 'RandomWalk']) t(metric)
       LEFT JOIN by_all USING (metric)
       LEFT JOIN patients p ON p.person_id = neighbour_id
       GROUP BY metric""",
)

NEIGHBOUR_SUMMARY = build_statement(
    *SET_NEIGHBOUR_CTES, *SUMMARY_CTES, "SELECT * EXCLUDE (group_id) FROM top_names"
)

LOOKUP_RESULT_CTES = (
    *FEATURES,
    *GRAPH,
    REQUESTED,
    """questions AS (
        SELECT DISTINCT request_id, person_id,
               if(metric IN ('Minimum', 'Cosine', 'Jaccard'), metric, 'RandomWalk') AS metric_used
        FROM lookup_request)""",
    """walkers AS (
        SELECT person_id FROM requested
        WHERE person_id IN (SELECT person_id FROM questions WHERE metric_used = 'RandomWalk'))""",
    neighbours("by_sets", "requested", "patients"),
    walk_neighbours("walkers", "patients"),
    ALL_NEIGHBOURS_CTE,
    """answers AS (
        SELECT request_id, rank, metric_used, neighbour_id, score
        FROM questions q JOIN by_all n ON n.person_id = q.person_id AND metric = metric_used)""",
)

LOOKUP_REQUEST_NEIGHBOURS = build_statement(
    *LOOKUP_RESULT_CTES, "SELECT * FROM answers"
)

NEIGHBOUR_SHARED_FEATURES = build_statement(
    *FEATURES,
    REQUESTED,
    neighbours("by_sets", "requested", "patients"),
    """counted AS (
        SELECT *, count(*) OVER (PARTITION BY feature_type, feature_id) AS holders
        FROM features)""",
    """SELECT n.person_id, rank, neighbour_id, own.feature_type, own.feature_id,
              concept_name AS name, holders
       FROM by_sets n
       JOIN counted own ON own.person_id = n.person_id
       JOIN features other ON other.person_id = neighbour_id
            AND other.feature_type = own.feature_type AND other.feature_id = own.feature_id
       LEFT JOIN concept ON concept_id = if(own.feature_type = 'concept', own.feature_id, NULL)
       WHERE metric = 'Jaccard'""",
)
