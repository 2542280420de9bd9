"""DuckDB reference queries for the ``mortality`` jobs."""

from carekin.plans.cohort_sql import MEMBER_NEIGHBOUR_CTES
from carekin.plans.inputs_sql import (
    FEATURES,
    GRAPH,
    MEMBERS,
    PATIENTS,
    RECORDS,
    features,
    neighbours,
    build_statement,
    auc_cte,
    votes,
    walk_neighbours,
)

_POPULATION_VOTE_CTES = (
    *FEATURES,
    MEMBERS,
    neighbours("nearest", "members", "patients"),
    votes("votes_all", "members", "nearest", "Minimum"),
)


def _variant_auc_sql(column: str, *variants: str) -> str:
    """Build the AUC CTE over each ``votes_<variant>``; a null row retains variants without votes."""
    selects = (
        f"""SELECT '{variant}' AS {column}, dead, probability FROM votes_{variant}
            UNION ALL SELECT '{variant}', NULL, NULL""" for variant in variants
    )
    return auc_cte(" UNION ALL ".join(selects), column)


COHORT_MORTALITY_SCORES = build_statement(
    *_POPULATION_VOTE_CTES,
    "SELECT person_id, dead, neighbours, probability FROM votes_all",
)

COHORT_WALK_VOTES = build_statement(
    *GRAPH,
    MEMBERS,
    walk_neighbours("members", "members"),
    votes("votes", "members", "by_walk", "RandomWalk"),
    "SELECT person_id, dead, neighbours, nearest_id, nearest_score, probability FROM votes",
)

COHORT_MORTALITY_AUC = build_statement(
    *_POPULATION_VOTE_CTES,
    *MEMBER_NEIGHBOUR_CTES,
    votes("votes_cohort", "members", "fellows", "Minimum"),
    _variant_auc_sql("candidates", "all", "cohort"),
    "SELECT candidates, scored, unscored, dead_scored, auc FROM quality",
)

LIVING_PATIENT_RISK = build_statement(
    *FEATURES,
    MEMBERS,
    "living AS (FROM patients WHERE dead = 0)",
    neighbours("nearest", "living", "members"),
    votes("votes", "living", "nearest", "Minimum"),
    "SELECT person_id, neighbours, nearest_id, probability FROM votes",
)

KNN_PARAMETER_SWEEP = build_statement(
    *FEATURES,
    MEMBERS,
    neighbours("nearest", "members", "members", k=50),
    """settings AS (
        SELECT metric, unnest([1, 3, 5, 10, 20, 50]) AS k
        FROM unnest(['Minimum', 'Cosine', 'Jaccard']) t(metric))""",
    auc_cte(
        """SELECT s.metric, k, m.person_id, m.dead, avg(o.dead) AS probability
           FROM settings s
           LEFT JOIN nearest n ON n.metric = s.metric AND rank <= k
           LEFT JOIN patients m ON m.person_id = n.person_id
           LEFT JOIN patients o ON o.person_id = n.neighbour_id
           GROUP BY ALL""",
        "metric, k",
    ),
    "SELECT metric, k, scored, auc, brier FROM quality",
)

_ABLATION_CTES = {
    "none": features("without_none"),
    "diagnosis": features("without_diagnosis", records="domain <> 'diagnosis'"),
    "medication": features("without_medication", records="domain <> 'medication'"),
    "observation": features("without_observation", records="domain <> 'observation'"),
    "demographics": features("without_demographics", demographics=False),
}

FEATURE_SOURCE_ABLATION = build_statement(
    PATIENTS,
    RECORDS,
    MEMBERS,
    *_ABLATION_CTES.values(),
    *(
        neighbours(f"near_{name}", "members", "members", f"without_{name}")
        for name in _ABLATION_CTES
    ),
    *(
        votes(f"votes_{name}", "members", f"near_{name}", "Minimum")
        for name in _ABLATION_CTES
    ),
    _variant_auc_sql("left_out", *_ABLATION_CTES),
    "SELECT left_out, scored, unscored, auc FROM quality",
)

COHORT_AUC_BY_SUBGROUP = build_statement(
    *_POPULATION_VOTE_CTES,
    auc_cte(
        """SELECT unnest(['gender', 'race', 'age']) AS facet,
                  unnest([gender_concept_id, race_concept_id, age_decade]) AS group_id,
                  dead, probability
           FROM votes_all JOIN patients USING (person_id, dead) WHERE probability IS NOT NULL""",
        "facet, group_id",
    ),
    """SELECT facet, group_id, scored AS members, dead_scored AS dead_members, mean_probability, auc
       FROM quality""",
)

NEIGHBOUR_HUBS = build_statement(
    *_POPULATION_VOTE_CTES,
    """SELECT neighbour_id AS person_id, count(*) AS lists, count(*) FILTER (rank = 1) AS first_on,
              (SELECT count(*) FROM features f WHERE f.person_id = neighbour_id) AS features, dead
       FROM nearest JOIN patients p ON p.person_id = neighbour_id
       WHERE metric = 'Minimum' GROUP BY neighbour_id, dead""",
)

LANDMARK_VOTE_CTES = (
    PATIENTS,
    RECORDS,
    MEMBERS,
    """eligible AS (
        SELECT person_id, CAST(count(*) FILTER (death_date < '2024-01-01') > 0 AS INT) AS dead
        FROM members LEFT JOIN death USING (person_id)
        GROUP BY person_id HAVING count(*) FILTER (death_date < '2022-01-01') = 0)""",
    features("earlier", 2022, "start_date < '2022-01-01'"),
    neighbours("nearest", "eligible", "eligible", "earlier"),
    votes("votes", "eligible", "nearest", "Minimum", outcomes="eligible"),
)

LANDMARK_MORTALITY_SCORES = build_statement(
    *LANDMARK_VOTE_CTES,
    "SELECT person_id, dead AS outcome, neighbours, probability FROM votes",
)

FEATURE_MORTALITY_PROFILE = build_statement(
    *FEATURES,
    """cells AS (
        SELECT feature_type, feature_id,
               count(*) FILTER (dead = 1) AS a, count(*) FILTER (dead = 0) AS b,
               (SELECT count(*) FROM patients WHERE dead = 1) - a AS c,
               (SELECT count(*) FROM patients WHERE dead = 0) - b AS d
        FROM features JOIN patients USING (person_id) GROUP BY feature_type, feature_id)""",
    """SELECT feature_type, feature_id, a + b AS patients, a AS dead_patients,
              (a + b) / (a + b + c + d) AS prevalence,
              (2 * a + 1) * (2 * d + 1) / ((2 * b + 1) * (2 * c + 1)) AS odds_ratio
       FROM cells""",
)
