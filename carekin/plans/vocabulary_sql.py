"""DuckDB SQL reference queries for the jobs in ``vocabulary``."""

from carekin.plans.inputs_sql import (
    ANCESTORS,
    CONCEPTS,
    RECORDS,
    RELATIONS,
    build_statement,
)

VOCABULARY_CONCEPTS = build_statement(CONCEPTS, "SELECT * FROM concepts")
VOCABULARY_ANCESTORS = build_statement(ANCESTORS, "SELECT * FROM ancestors")
VOCABULARY_RELATIONS = build_statement(RELATIONS, "SELECT * FROM relations")

ANCESTOR_CLOSURE_REBUILD = build_statement(
    """parents AS (
        SELECT DISTINCT concept_id_1 AS parent, concept_id_2 AS child
        FROM concept_relationship JOIN relationship_type USING (relationship_id)
        WHERE invalid_reason IS NULL AND defines_ancestry = 1)""",
    """chains(top, bottom, levels) USING KEY (top, bottom) AS (
        SELECT parent, child, 1 FROM parents
        UNION ALL
        SELECT DISTINCT c.top, p.child, c.levels + 1
        FROM chains c JOIN parents p ON p.parent = c.bottom
        ANTI JOIN recurring.chains seen ON seen.top = c.top AND seen.bottom = p.child)""",
    """stored AS (
        SELECT ancestor_concept_id AS top, descendant_concept_id AS bottom,
               min(min_levels_of_separation) AS stored_levels, count(*) AS copies
        FROM concept_ancestor GROUP BY ALL)""",
    """SELECT top AS ancestor_concept_id, bottom AS descendant_concept_id,
              levels AS derived_levels, stored_levels,
              CASE WHEN copies IS NULL THEN 'missing' WHEN levels IS NULL THEN 'extra'
                   WHEN levels = stored_levels THEN 'same' ELSE 'differs' END AS status
       FROM chains FULL JOIN stored USING (top, bottom) WHERE top <> bottom""",
)

RETIRED_CONCEPT_REMAP = build_statement(
    RECORDS,
    "retired AS (SELECT concept_id FROM concept WHERE invalid_reason IS NOT NULL)",
    """successors AS (
        SELECT concept_id_1 AS here, min(concept_id_2) AS successor
        FROM concept_relationship JOIN relationship_type USING (relationship_id)
        WHERE invalid_reason IS NULL AND relationship_name = 'Replaced by'
          AND concept_id_1 IN (FROM retired) AND concept_id_2 IN (SELECT concept_id FROM concept)
        GROUP BY ALL)""",
    """trails AS (
        SELECT concept_id, concept_id AS here, [concept_id] AS visited FROM retired
        UNION ALL
        SELECT concept_id, successor, list_append(visited, successor)
        FROM trails JOIN successors USING (here) WHERE NOT list_contains(visited, successor))""",
    """ends AS (
        SELECT concept_id, arg_max(here, len(visited)) AS here, max(len(visited)) - 1 AS links
        FROM trails GROUP BY concept_id)""",
    """SELECT concept_id,
              CASE WHEN successor IS NOT NULL THEN 'cycle'
                   WHEN invalid_reason IS NOT NULL THEN 'dead_end' ELSE 'resolved' END AS status,
              if(status = 'resolved', here, NULL) AS current_concept_id,
              CAST(if(status = 'resolved', links, NULL) AS INT) AS hops,
              (SELECT count(*) FROM records r WHERE r.concept_id = e.concept_id) AS clinical_rows
       FROM ends e LEFT JOIN successors USING (here)
       JOIN (SELECT concept_id AS here, invalid_reason FROM concept) USING (here)""",
)

CONCEPT_ROLLUP_PREVALENCE = build_statement(
    RECORDS,
    ANCESTORS,
    """held AS (
        SELECT person_id, concept_id FROM records SEMI JOIN person USING (person_id)
        WHERE domain <> 'observation')""",
    """reached AS (
        SELECT *, true AS direct FROM held
        UNION ALL
        SELECT person_id, ancestor_concept_id, false
        FROM held JOIN ancestors ON descendant_concept_id = concept_id)""",
    """SELECT concept_id, vocabulary_id,
              count(DISTINCT person_id) FILTER (direct) AS direct_patients,
              count(DISTINCT person_id) AS total_patients
       FROM concept LEFT JOIN reached USING (concept_id)
       WHERE vocabulary_id IN (1, 8) GROUP BY ALL""",
)
