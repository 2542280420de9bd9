"""Shared DuckDB CTEs and helpers for building the jobs' SQL statements."""

from __future__ import annotations


def build_statement(*parts: str) -> str:
    """Build a statement from CTEs followed by a final SELECT, deduplicating the CTEs."""
    return "WITH RECURSIVE " + ",\n".join(dict.fromkeys(parts[:-1])) + "\n" + parts[-1]


def round_to_nine_digits(expr: str) -> str:
    return f"CAST(printf('%.8e', {expr}) AS DOUBLE)"


PATIENTS = """
patients AS (
    SELECT person_id, gender_concept_id, coalesce(race_concept_id, 0) AS race_concept_id,
           coalesce(ethnicity_concept_id, 0) AS ethnicity_concept_id, year_of_birth,
           CAST(trunc((2024 - year_of_birth) / 10.0) * 10 AS INT) AS age_decade,
           CAST(person_id IN (SELECT person_id FROM death) AS INT) AS dead
    FROM person),
first_patient AS (SELECT person_id FROM person ORDER BY person_id LIMIT 1)"""

MEMBERS = """
members AS (SELECT * FROM patients WHERE person_id IN (SELECT person_id FROM cohort_list))"""

REQUESTED = """
requested AS (SELECT * FROM patients WHERE person_id IN (SELECT person_id FROM lookup_request))"""

RECORDS = """
records AS (
    SELECT 'diagnosis' AS domain, 'condition_occurrence' AS table_name, 1 AS home_vocabulary,
           condition_occurrence_id AS record_id, person_id, condition_concept_id AS concept_id,
           condition_start_date AS start_date, condition_end_date AS end_date,
           CAST(NULL AS DECIMAL(14,3)) AS value_as_number, condition_source_value AS source_value
    FROM condition_occurrence
    UNION ALL
    SELECT 'medication', 'drug_exposure', 8, drug_exposure_id, person_id, drug_concept_id,
           drug_exposure_start_date, drug_exposure_end_date, NULL, drug_source_value
    FROM drug_exposure
    UNION ALL
    SELECT 'observation', 'observation', 6, observation_id, person_id, observation_concept_id,
           observation_date, NULL, value_as_number, observation_source_value
    FROM observation)"""

CONCEPTS = """
concepts AS (
    SELECT concept_id, vocabulary_id, kind, concept_name, concept_code
    FROM concept JOIN (VALUES (1, 'diagnosis'), (6, 'observation'), (8, 'medication'),
                              (12, 'gender'), (13, 'race')) kinds(vocabulary_id, kind)
                 USING (vocabulary_id)),
named AS (
    SELECT 'concept' AS feature_type, concept_id AS feature_id, kind, concept_name AS name
    FROM concepts
    UNION ALL
    SELECT 'age', range, 'age', CAST(range AS VARCHAR) FROM range(10, 101, 10))"""

ANCESTORS = """
ancestors AS (
    SELECT a.vocabulary_id, ancestor_concept_id, descendant_concept_id
    FROM concept_ancestor
    JOIN concept a ON a.concept_id = ancestor_concept_id
    JOIN concept d ON d.concept_id = descendant_concept_id AND d.vocabulary_id = a.vocabulary_id
    WHERE a.concept_id <> d.concept_id AND a.vocabulary_id IN (1, 8, 13))"""

RELATIONS = """
relations AS (
    SELECT s.vocabulary_id, concept_id_1 AS source_concept_id, concept_id_2 AS dest_concept_id,
           relationship_name AS relation
    FROM concept_relationship
    JOIN relationship_type USING (relationship_id)
    JOIN concept s ON s.concept_id = concept_id_1
    JOIN concept d ON d.concept_id = concept_id_2 AND d.vocabulary_id = s.vocabulary_id
    WHERE s.concept_id <> d.concept_id AND s.vocabulary_id IN (1, 6, 8, 13))"""

_EDGES_AND_VERTICES = """
links(person_id, far_type, far_id, edge_type, relation) AS (
    SELECT person_id, 'concept', gender_concept_id, 'gender', 'BELONGS' FROM patients
    UNION ALL SELECT person_id, 'concept', race_concept_id, 'race', 'BELONGS' FROM patients
    UNION ALL SELECT person_id, 'age', age_decade, 'age', 'BELONGS' FROM patients
    UNION ALL SELECT person_id, 'concept', concept_id, domain, NULL FROM records),
arcs(src_type, src_id, dst_type, dst_id, edge_type, relation) AS MATERIALIZED (
    SELECT 'patient', person_id, far_type, far_id, edge_type, relation FROM links
    UNION ALL SELECT far_type, far_id, 'patient', person_id, edge_type, relation FROM links
    UNION ALL SELECT 'concept', descendant_concept_id, 'concept', ancestor_concept_id,
                     'ancestor', 'IS-A' FROM ancestors
    UNION ALL SELECT 'concept', ancestor_concept_id, 'concept', descendant_concept_id,
                     'ancestor', 'CHILD' FROM ancestors
    UNION ALL SELECT 'concept', source_concept_id, 'concept', dest_concept_id,
                     'relation', relation FROM relations),
recorded(vertex_type, vertex_id, kind, name, dead) AS (
    SELECT *, CAST(NULL AS INT) FROM named
    UNION ALL SELECT 'patient', person_id, 'patient', NULL, dead FROM patients),
vertices AS MATERIALIZED (
    SELECT * FROM recorded
    UNION ALL
    SELECT *, NULL, NULL, NULL FROM (
        (SELECT src_type, src_id FROM arcs UNION SELECT dst_type, dst_id FROM arcs)
        EXCEPT SELECT vertex_type, vertex_id FROM recorded)),
transitions AS MATERIALIZED (
    SELECT src_type, src_id, dst_type, dst_id, count(*) AS edges,
           count(*) / sum(count(*)) OVER (PARTITION BY src_type, src_id) AS weight
    FROM arcs GROUP BY src_type, src_id, dst_type, dst_id)"""

GRAPH = (PATIENTS, RECORDS, CONCEPTS, ANCESTORS, RELATIONS, _EDGES_AND_VERTICES)


def features(
    name: str, year: int = 2024, records: str = "true", demographics: bool = True
) -> str:
    """Build a CTE of distinct patient features; ``records`` is a predicate on the clinical rows."""
    return f"""
{name} AS MATERIALIZED (SELECT DISTINCT * FROM (
    SELECT person_id, 'concept' AS feature_type, concept_id AS feature_id FROM records
    WHERE {records} AND person_id IN (SELECT person_id FROM person)
    UNION ALL
    SELECT person_id, unnest(['concept', 'concept', 'age']),
           unnest([gender_concept_id, race_concept_id,
                   CAST(trunc(({year} - year_of_birth) / 10.0) * 10 AS BIGINT)])
    FROM patients WHERE {demographics}))"""


FEATURES = (PATIENTS, RECORDS, features("features"))


def neighbours(
    name: str,
    queries: str,
    candidates: str,
    feature_table: str = "features",
    k: int = 10,
) -> str:
    """Build CTEs for a brute-force top-``k`` search per query and set similarity metric."""
    return f"""
{name}_sized AS (SELECT *, count(*) OVER (PARTITION BY person_id) AS n FROM {feature_table}),
{name}_overlaps AS (
    SELECT q.person_id, c.person_id AS neighbour_id, q.n AS a, c.n AS b, count(*) AS i
    FROM (FROM {name}_sized SEMI JOIN {queries} USING (person_id)) q
    JOIN (FROM {name}_sized SEMI JOIN {candidates} USING (person_id)) c
        USING (feature_type, feature_id)
    WHERE q.person_id <> c.person_id GROUP BY ALL),
{name} AS (
    SELECT metric, person_id,
           CAST(row_number() OVER (PARTITION BY metric, person_id
                                   ORDER BY ratio DESC, neighbour_id) AS INT) AS rank,
           neighbour_id, i AS shared, if(metric = 'Cosine', sqrt(ratio), ratio) AS score
    FROM (SELECT *, unnest(['Minimum', 'Cosine', 'Jaccard']) AS metric,
                 unnest([i / least(a, b), i * i / (a * b), i / (a + b - i)]) AS ratio
          FROM {name}_overlaps)
    QUALIFY rank <= {k})"""


def walk(seeds: str, steps: int = 10) -> str:
    """Build the ``walked`` CTE: the final scores of a random walk with restart.

    ``seeds`` is a query returning (walk, vertex_type, vertex_id, score).
    """
    step_ctes = [f"""
step_{step + 1} AS MATERIALIZED (
    SELECT walk, vertex_type, vertex_id, sum(score) AS score FROM (
        SELECT walk, vertex_type, vertex_id, 0.15 * score AS score FROM step_0
        UNION ALL
        SELECT walk, dst_type, dst_id, 0.85 * score * weight
        FROM step_{step} JOIN transitions ON src_type = vertex_type AND src_id = vertex_id)
    GROUP BY ALL)""" for step in range(steps)]
    seed_cte = f"step_0(walk, vertex_type, vertex_id, score) AS MATERIALIZED ({seeds})"
    return ",".join([seed_cte, *step_ctes, f"\nwalked AS (FROM step_{steps})"])


def walk_neighbours(queries: str, candidates: str) -> str:
    """Build the ``by_walk`` CTE: the top ten candidates per query patient by random walk score."""
    return f"""{walk(f"SELECT person_id, 'patient', person_id, 1::DOUBLE FROM {queries}")},
by_walk AS (
    SELECT 'RandomWalk' AS metric, walk AS person_id,
           CAST(row_number() OVER (PARTITION BY walk
                                   ORDER BY {round_to_nine_digits("score")} DESC, vertex_id) AS INT) AS rank,
           vertex_id AS neighbour_id, CAST(NULL AS BIGINT) AS shared, score
    FROM walked
    WHERE vertex_type = 'patient' AND vertex_id <> walk AND score > 0
      AND vertex_id IN (SELECT person_id FROM {candidates})
    QUALIFY rank <= 10)"""


def votes(
    name: str, subjects: str, knn_table: str, metric: str, outcomes: str = "patients"
) -> str:
    """Build a CTE that predicts each subject's mortality from their neighbours in ``knn_table``."""
    return f"""
{name} AS (
    SELECT s.person_id, s.dead, CAST(count(n.rank) AS INT) AS neighbours,
           CAST(coalesce(sum(o.dead), 0) AS INT) AS dead_neighbours, avg(o.dead) AS probability,
           arg_min(n.neighbour_id, n.rank) AS nearest_id, arg_min(n.score, n.rank) AS nearest_score
    FROM {subjects} s
    LEFT JOIN {knn_table} n ON n.person_id = s.person_id AND n.metric = '{metric}'
    LEFT JOIN {outcomes} o ON o.person_id = n.neighbour_id
    GROUP BY s.person_id, s.dead)"""


def auc_cte(scores_query: str, group_cols: str) -> str:
    """Build the ``quality`` CTE: rank-sum AUC per group, from ``dead`` and ``probability``."""
    return f"""
placed AS (
    SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY probability NULLS LAST)
              + (count(*) OVER (PARTITION BY {group_cols}, probability) - 1) / 2 AS place
    FROM ({scores_query})),
quality AS (
    SELECT {group_cols}, count(probability) AS scored, count(dead) - scored AS unscored,
           count(probability) FILTER (dead = 1) AS dead_scored,
           avg(probability) AS mean_probability,
           avg((probability - dead) ** 2) AS brier,
           (sum(place) FILTER (dead = 1 AND probability IS NOT NULL)
            - dead_scored * (dead_scored + 1) / 2)
           / nullif(dead_scored * (scored - dead_scored), 0) AS auc
    FROM placed GROUP BY {group_cols})"""


def top_names(group_members: str) -> str:
    """Build the ``top_names`` CTE: the five most common names per group in each of the six facets.

    ``group_members`` is a query returning (group_id, person_id).
    """
    return f"""
top_names AS (
    SELECT group_id, facet,
           CAST(row_number() OVER (PARTITION BY group_id, facet
                                   ORDER BY patients DESC, name) AS INT) AS rank, name, patients
    FROM (SELECT group_id, kind AS facet, name, count(DISTINCT person_id) AS patients
          FROM ({group_members}) g(group_id, person_id)
          JOIN features USING (person_id) JOIN named USING (feature_type, feature_id)
          GROUP BY ALL)
    QUALIFY rank <= 5)"""
