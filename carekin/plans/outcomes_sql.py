"""DuckDB reference queries for the ``outcomes`` jobs."""

from carekin.plans.inputs_sql import (
    PATIENTS,
    RECORDS,
    features,
    neighbours,
    build_statement,
)
from carekin.plans.mortality_sql import LANDMARK_VOTE_CTES

CLINICAL_EPISODES = build_statement(
    """given(domain, id, person_id, concept_id, first_day, last_day, supply) AS (
        SELECT 'diagnosis', condition_occurrence_id, person_id, condition_concept_id,
               condition_start_date, condition_end_date, 0 FROM condition_occurrence
        UNION
        SELECT 'medication', drug_exposure_id, person_id, drug_concept_id,
               drug_exposure_start_date, drug_exposure_end_date, days_supply FROM drug_exposure)""",
    """spans AS (
        SELECT *, if(last_day >= first_day, last_day,
                     first_day + if(supply BETWEEN 1 AND 365, supply, 0)) AS until
        FROM given SEMI JOIN person USING (person_id) WHERE concept_id <> 0)""",
    """marked AS (
        SELECT *, first_day - max(until) OVER (
                   PARTITION BY domain, person_id, concept_id ORDER BY first_day, id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 30 AS begins
        FROM spans)""",
    """numbered AS (
        SELECT *, CAST(1 + count(*) FILTER (begins) OVER (
                   PARTITION BY domain, person_id, concept_id ORDER BY first_day, id) AS INT)
               AS episode_no
        FROM marked)""",
    """SELECT domain, person_id, concept_id, episode_no, min(first_day) AS start_date,
              max(until) AS end_date, count(DISTINCT id) AS records
       FROM numbered GROUP BY ALL""",
)

RISK_GROUP_SURVIVAL = build_statement(
    *LANDMARK_VOTE_CTES,
    """ends AS (
        SELECT dead_neighbours AS votes, died_on IS NOT NULL AS died,
               CAST(greatest(coalesce(died_on, seen_on) - DATE '2022-01-01', 0) AS INT) AS day
        FROM votes
        LEFT JOIN (SELECT person_id, min(death_date) AS died_on FROM death GROUP BY ALL)
            USING (person_id)
        LEFT JOIN (SELECT person_id, max(start_date) AS seen_on FROM records GROUP BY ALL)
            USING (person_id)
        WHERE neighbours > 0)""",
    """days AS (
        SELECT votes, day,
               (SELECT count(*) FROM ends o WHERE o.votes = e.votes AND o.day >= e.day) AS at_risk,
               count(*) FILTER (died) AS deaths, count(*) FILTER (NOT died) AS censored
        FROM ends e GROUP BY votes, day)""",
    """SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY votes ORDER BY day) AS survival
       FROM days""",
)

MEDICATION_MATCHED_OUTCOMES = build_statement(
    PATIENTS,
    RECORDS,
    features("without_drugs", records="domain <> 'medication'"),
    neighbours("alike", "patients", "patients", "without_drugs"),
    """takers AS MATERIALIZED (
        SELECT DISTINCT drug_concept_id, person_id, dead
        FROM drug_exposure JOIN patients USING (person_id) WHERE drug_concept_id <> 0)""",
    """matched AS (
        SELECT t.drug_concept_id, t.person_id, max(i / (a + b - i)) AS score,
               arg_min(neighbour_id, (-i / (a + b - i), neighbour_id)) AS comparator_id
        FROM takers t JOIN alike_overlaps USING (person_id)
        ANTI JOIN takers o ON o.drug_concept_id = t.drug_concept_id AND o.person_id = neighbour_id
        GROUP BY ALL)""",
    """SELECT drug_concept_id, count(*) AS takers, count(score) AS pairs,
              count(DISTINCT comparator_id) AS comparators,
              count(score) FILTER (t.dead = 1) AS taker_deaths,
              count(score) FILTER (c.dead = 1) AS comparator_deaths, avg(score) AS mean_score,
              (taker_deaths - comparator_deaths) / nullif(pairs, 0) AS risk_difference
       FROM takers t LEFT JOIN matched USING (drug_concept_id, person_id)
       LEFT JOIN patients c ON c.person_id = comparator_id
       GROUP BY drug_concept_id""",
)
