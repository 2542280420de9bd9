"""Cohort jobs: nearest neighbour search within a study list, and analyses of the results.

``study_list`` is a table of ``person_id``, the path to a text file of ids, or by default the
source's cohort_list. The cohort members are the distinct patients it lists.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from carekin.functions.measures import COSINE, JACCARD, MINIMUM, SET_MEASURES
from carekin.operators.features import (
    SetTable,
    count_patients_per_feature,
    explode_features,
    prefilter_records,
)
from carekin.operators.joins import lookup_join
from carekin.operators.neighbours import NEIGHBOURS, nearest, find_all_neighbours
from carekin.operators.patients import DIAGNOSIS, DOMAINS, with_death_flag
from carekin.operators.ranking import with_row_numbers, top_per_group
from carekin.operators.summaries import (
    top_names,
    top_names_of_neighbours,
    with_both_sets,
)
from carekin.operators.vocabulary import select_concepts
from carekin.plans.inputs import AS_OF_YEAR, Inputs, StudyList
from carekin.sources.outputs import Output
from carekin.sources.scratch import materialize
from carekin.sources.tables import Source


def case_control_matching(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    seed: int = 0,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Build a study list by matching deceased and living patients on gender, race and age decade.

    Within each stratum, cases and controls are numbered in a pseudorandom order determined by
    ``seed`` and paired by row number. The matched ids are written as text, one per line.
    """
    inputs = Inputs(spark, source, as_of_year)
    stratum_cols = ["gender_concept_id", "race_concept_id", "age_decade"]
    patients = with_death_flag(inputs.patients, inputs["death"]).selectExpr(
        *stratum_cols, "dead", "person_id", f"xxhash64(person_id, {seed:d}) AS draw"
    )
    numbered = with_row_numbers(
        patients, [*stratum_cols, "dead"], ["draw", "person_id"], "pair_no"
    )
    pairs = numbered.groupBy(*stratum_cols, "pair_no").agg(
        expr("max(if(dead = 1, person_id, NULL)) AS case_id"),
        expr("max(if(dead = 0, person_id, NULL)) AS control_id"),
    )
    with Output(spark, output).publish() as version:
        pairs = version.write("pairs", pairs.dropna(subset=["case_id", "control_id"]))
        ids = pairs.selectExpr("stack(2, string(case_id), string(control_id))")
        version.write_lines("study_list", ids)
    return pairs


def cohort_balance(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Compare deceased and living members on age and distinct concept counts per domain.

    Reports the standardized mean difference, using the pooled standard deviation. Above about 0.1,
    a neighbour vote can score well on the cohort just by separating long records from short ones.
    """
    inputs = Inputs(spark, source, as_of_year)
    members = inputs.members(study_list)
    domain_filters = {domain.name: f"link_type = '{domain.name}'" for domain in DOMAINS}
    feature_sets = inputs.feature_sets(members, columns=domain_filters)
    member_features = with_death_flag(members, inputs["death"]).join(
        feature_sets, "person_id"
    )
    covariates = member_features.selectExpr(
        "dead",
        f"double({as_of_year:d}) - year_of_birth AS age",
        *(f"double(size({domain.name})) AS {domain.name}" for domain in DOMAINS),
    ).unpivot("dead", None, "covariate", "value")

    dead_value = "if(dead = 1, value, NULL)"
    living_value = "if(dead = 0, value, NULL)"
    moments = covariates.groupBy("covariate").agg(
        expr(f"avg({dead_value}) AS dead_mean"),
        expr(f"avg({living_value}) AS living_mean"),
        expr(
            f"sqrt((var_samp({dead_value}) + var_samp({living_value})) / 2) AS deviation"
        ),
    )
    difference_expr = (
        "try_divide(dead_mean - living_mean, deviation) AS standardized_difference"
    )
    return moments.selectExpr("covariate", "dead_mean", "living_mean", difference_expr)


def cohort_summary(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Return the top diagnoses, medications, labs, races, genders and ages for deceased and living members."""
    inputs = Inputs(spark, source, as_of_year)
    feature_sets = with_death_flag(
        inputs.feature_sets(inputs.members(study_list)), inputs["death"]
    )
    return top_names(feature_sets, inputs.feature_names(), ["dead"])


def cohort_neighbours(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    measures: Sequence[str] = SET_MEASURES,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Find each member's nearest neighbours in the cohort for several set measures in one search."""
    members = Inputs(spark, source, as_of_year).member_sets(study_list)
    return nearest(members, members, measures, k).drop("shared")


def cohort_neighbours_by_rarity(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Find nearest neighbours in the cohort by IDF-weighted cosine similarity.

    A feature's weight is ln(patients / patients with the feature), so rare features dominate
    instead of demographics and routine labs.
    """
    inputs = Inputs(spark, source, as_of_year)
    population = SetTable.store(inputs.feature_sets())
    informative_features = count_patients_per_feature(population.frame).filter(
        f"holders < {population.count}"
    )
    weights = informative_features.selectExpr(
        "feature", f"pow(ln({population.count} / holders), 2) AS weight"
    )
    members = population.frame.join(
        inputs.members(study_list), "person_id", "left_semi"
    )
    weighted_sets = (
        lookup_join(
            explode_features(members), materialize(weights), "feature", costly=True
        )
        .groupBy("person_id")
        .agg(expr("sort_array(collect_list(struct(feature, weight))) AS entries"))
        .selectExpr(
            "person_id", "entries.feature AS features", "entries.weight AS weights"
        )
    )
    return find_all_neighbours(SetTable.store(weighted_sets), COSINE, k)


def cohort_neighbours_by_hierarchy(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    measure: str = JACCARD,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Find nearest neighbours after adding each concept's ancestors, so related codes partially match."""
    inputs = Inputs(spark, source, as_of_year)
    member_features = explode_features(inputs.feature_sets(inputs.members(study_list)))
    ancestors = inputs.ancestors().selectExpr(
        "descendant_concept_id AS feature", "ancestor_concept_id"
    )
    with_ancestors = lookup_join(
        member_features, materialize(ancestors), "feature", "left", costly=True
    )
    expanded_sets = with_ancestors.groupBy("person_id").agg(
        expr(
            "array_union(collect_set(feature), collect_set(ancestor_concept_id)) AS features"
        )
    )
    return find_all_neighbours(SetTable.store(expanded_sets), measure, k)


def cohort_neighbours_by_lab_results(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    measure: str = JACCARD,
    k: int = NEIGHBOURS,
) -> DataFrame:
    """Find nearest neighbours by whether the latest result of each lab was low, normal or high."""
    inputs = Inputs(spark, source)
    members = inputs.members(study_list).select("person_id")
    lab_results = _latest_lab_results(prefilter_records(inputs["observation"], members))
    lab_results = materialize(lab_results.join(members, "person_id"))

    # Each observation has exactly one (lab, state) pair, so the pair's minimum observation id is a unique key.
    result_cols = ["observation_concept_id", "state"]
    feature_keys = lab_results.groupBy(*result_cols).agg(
        expr("min(observation_id) AS feature")
    )
    by_member = lookup_join(lab_results, feature_keys, result_cols).groupBy("person_id")
    feature_sets = SetTable.store(
        by_member.agg(expr("collect_list(feature) AS features"))
    )
    return find_all_neighbours(feature_sets, measure, k)


def _latest_lab_results(observation: DataFrame) -> DataFrame:
    """Return the ``state`` and ``observation_id`` of the latest valid result per person and lab."""
    state_expr = """CASE WHEN value_as_number < range_low THEN 'low'
                    WHEN value_as_number > range_high THEN 'high'
                    ELSE 'normal' END"""
    return (
        observation.filter("observation_concept_id != 0")
        .dropna(subset=["value_as_number", "range_low", "range_high"])
        .groupBy("person_id", "observation_concept_id")
        .agg(
            expr(
                f"max(struct(observation_date, observation_id, {state_expr} AS state)) AS latest"
            )
        )
        .select(
            "person_id",
            "observation_concept_id",
            "latest.state",
            "latest.observation_id",
        )
    )


def cohort_neighbour_summaries(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    measure: str = MINIMUM,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Return the top five features in each of six categories among each member's nearest neighbours."""
    inputs = Inputs(spark, source, as_of_year)
    members = inputs.member_sets(study_list)
    neighbours = find_all_neighbours(members, measure, k)
    return top_names_of_neighbours(neighbours, members, inputs.feature_names())


def neighbour_diagnosis_suggestions(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    min_votes: int = 2,
    suggestions: int = 5,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Suggest diagnoses that a member lacks and at least ``min_votes`` of their neighbours have."""
    inputs = Inputs(spark, source, as_of_year)
    members = inputs.member_sets(study_list)
    pairs = with_both_sets(find_all_neighbours(members, JACCARD, k), members.frame)
    missing_concepts = pairs.selectExpr(
        "person_id", "explode(array_except(theirs, own)) AS concept_id"
    )
    diagnoses = select_concepts(inputs["concept"], [DIAGNOSIS.name]).select(
        "concept_id"
    )
    votes = (
        lookup_join(missing_concepts, diagnoses, "concept_id", "left_semi")
        .groupBy("person_id", "concept_id")
        .agg(expr("int(count(*)) AS votes"))
        .filter(col("votes") >= min_votes)
    )
    ranked = top_per_group(
        votes, ["person_id"], [desc("votes"), "concept_id"], suggestions
    )
    return ranked.select("person_id", "rank", "concept_id", "votes")


def measure_agreement(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Compare each member's nearest neighbour lists for every pair of set measures."""
    members = Inputs(spark, source, as_of_year).member_sets(study_list)
    ranked_list_template = (
        "sort_array(collect_list(if(metric = '{0}', struct(rank, neighbour_id), NULL)))"
    )
    list_cols = (
        expr(ranked_list_template.format(m))["neighbour_id"].alias(m)
        for m in SET_MEASURES
    )
    neighbour_lists = (
        nearest(members, members, SET_MEASURES, k).groupBy("person_id").agg(*list_cols)
    )

    comparisons = [
        f"""struct('{a}' AS metric_1, '{b}' AS metric_2,
                   coalesce(array_size({a}), 0) AS list_size,
                   coalesce(array_size(array_intersect({a}, {b})), 0) AS in_both,
                   coalesce(get({a}, 0) = get({b}, 0), false) AS same_first)"""
        for a, b in combinations(sorted(SET_MEASURES), 2)
    ]
    all_members = members.frame.select("person_id").join(
        neighbour_lists, "person_id", "left"
    )
    return all_members.selectExpr(
        "person_id", f"inline(array({', '.join(comparisons)}))"
    )
