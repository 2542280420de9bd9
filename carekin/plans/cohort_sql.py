"""DuckDB SQL equivalents of the ``cohort`` jobs."""

from carekin.plans.inputs_sql import (
    ANCESTORS,
    CONCEPTS,
    FEATURES,
    MEMBERS,
    PATIENTS,
    RECORDS,
    neighbours,
    round_to_nine_digits,
    build_statement,
    top_names,
)

MEMBER_NEIGHBOUR_CTES = (
    *FEATURES,
    MEMBERS,
    neighbours("fellows", "members", "members"),
)
_JACCARD_NEIGHBOURS = (
    "SELECT person_id, rank, neighbour_id, score FROM fellows WHERE metric = 'Jaccard'"
)

COHORT_BALANCE = build_statement(
    PATIENTS,
    MEMBERS,
    RECORDS,
    """described AS (
        SELECT dead, unnest(['age', 'diagnosis', 'medication', 'observation']) AS covariate,
               unnest([2024 - year_of_birth,
                       count(DISTINCT concept_id) FILTER (domain = 'diagnosis'),
                       count(DISTINCT concept_id) FILTER (domain = 'medication'),
                       count(DISTINCT concept_id) FILTER (domain = 'observation')]) AS x
        FROM members LEFT JOIN records USING (person_id)
        GROUP BY person_id, dead, year_of_birth)""",
    """SELECT covariate, avg(x) FILTER (dead = 1) AS dead_mean,
              avg(x) FILTER (dead = 0) AS living_mean,
              (dead_mean - living_mean) / nullif(sqrt(
                  (var_samp(x) FILTER (dead = 1) + var_samp(x) FILTER (dead = 0)) / 2), 0)
                  AS standardized_difference
       FROM described GROUP BY covariate""",
)

COHORT_SUMMARY = build_statement(
    *FEATURES,
    MEMBERS,
    CONCEPTS,
    top_names("SELECT dead, person_id FROM members"),
    "SELECT group_id AS dead, facet, rank, name, patients FROM top_names",
)

COHORT_NEIGHBOURS = build_statement(
    *MEMBER_NEIGHBOUR_CTES, "SELECT * EXCLUDE (shared) FROM fellows"
)

COHORT_NEIGHBOURS_BY_RARITY = build_statement(
    *FEATURES,
    MEMBERS,
    """weighted AS (
        SELECT *, ln((SELECT count(*) FROM person)
                     / count(*) OVER (PARTITION BY feature_type, feature_id)) ** 2 AS square
        FROM features)""",
    """normed AS (
        SELECT *, sum(square) OVER (PARTITION BY person_id) AS norm
        FROM weighted SEMI JOIN members USING (person_id) WHERE square > 0)""",
    """scored AS (
        SELECT q.person_id, c.person_id AS neighbour_id,
               sum(q.square) / sqrt(max(q.norm) * max(c.norm)) AS score
        FROM normed q JOIN normed c USING (feature_type, feature_id)
        WHERE q.person_id <> c.person_id GROUP BY ALL)""",
    f"""SELECT person_id,
               CAST(row_number() OVER (PARTITION BY person_id
                    ORDER BY {round_to_nine_digits("score")} DESC, neighbour_id) AS INT) AS rank,
               neighbour_id, score
        FROM scored QUALIFY rank <= 10""",
)

COHORT_NEIGHBOURS_BY_HIERARCHY = build_statement(
    *FEATURES,
    MEMBERS,
    ANCESTORS,
    """widened AS (SELECT DISTINCT * FROM (
        FROM features
        UNION ALL
        SELECT person_id, 'concept', ancestor_concept_id
        FROM features JOIN ancestors ON descendant_concept_id = feature_id
        WHERE feature_type = 'concept'))""",
    neighbours("fellows", "members", "members", "widened"),
    _JACCARD_NEIGHBOURS,
)

COHORT_NEIGHBOURS_BY_LAB_RESULTS = build_statement(
    PATIENTS,
    MEMBERS,
    """findings AS (
        SELECT person_id, observation_concept_id AS feature_id,
               CASE WHEN value_as_number < range_low THEN 'low'
                    WHEN value_as_number > range_high THEN 'high' ELSE 'normal' END AS feature_type
        FROM observation
        WHERE observation_concept_id <> 0 AND value_as_number IS NOT NULL
          AND range_low IS NOT NULL AND range_high IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY person_id, observation_concept_id
                                   ORDER BY observation_date DESC, observation_id DESC) = 1)""",
    neighbours("fellows", "members", "members", "findings"),
    _JACCARD_NEIGHBOURS,
)

COHORT_NEIGHBOUR_SUMMARIES = build_statement(
    *MEMBER_NEIGHBOUR_CTES,
    CONCEPTS,
    top_names("SELECT person_id, neighbour_id FROM fellows WHERE metric = 'Minimum'"),
    "SELECT group_id AS person_id, facet, rank, name, patients FROM top_names",
)

NEIGHBOUR_DIAGNOSIS_SUGGESTIONS = build_statement(
    *MEMBER_NEIGHBOUR_CTES,
    """diagnoses AS (
        SELECT person_id, concept_id FROM features JOIN concept ON concept_id = feature_id
        WHERE feature_type = 'concept' AND vocabulary_id = 1)""",
    """proposed AS (
        SELECT n.person_id, concept_id, CAST(count(*) AS INT) AS votes
        FROM fellows n JOIN diagnoses d ON d.person_id = neighbour_id
        WHERE metric = 'Jaccard' GROUP BY ALL HAVING votes >= 2)""",
    """SELECT person_id,
              CAST(row_number() OVER (PARTITION BY person_id
                                      ORDER BY votes DESC, concept_id) AS INT) AS rank,
              concept_id, votes
       FROM proposed ANTI JOIN diagnoses USING (person_id, concept_id) QUALIFY rank <= 5""",
)

MEASURE_AGREEMENT = build_statement(
    *MEMBER_NEIGHBOUR_CTES,
    """compared AS (
        SELECT person_id, unnest(['Cosine', 'Cosine', 'Jaccard']) AS metric_1,
               unnest(['Jaccard', 'Minimum', 'Minimum']) AS metric_2
        FROM members)""",
    """SELECT c.person_id, metric_1, metric_2, CAST(count(a.rank) AS INT) AS list_size,
              CAST(count(b.rank) AS INT) AS in_both,
              count(*) FILTER (a.rank = 1 AND b.rank = 1) > 0 AS same_first
       FROM compared c
       LEFT JOIN fellows a ON a.person_id = c.person_id AND a.metric = metric_1
       LEFT JOIN fellows b ON b.person_id = c.person_id AND b.metric = metric_2
                          AND b.neighbour_id = a.neighbour_id
       GROUP BY ALL""",
)
