"""Random walk and label propagation jobs over the full graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carekin.functions.measures import round_to_nine_digits
from carekin.operators import walks
from carekin.operators.graph import DANGLING, VERTEX_KEY
from carekin.operators.neighbours import NEIGHBOURS
from carekin.operators.patients import with_death_flag
from carekin.operators.ranking import top_per_group
from carekin.operators.recall import RECALL
from carekin.operators.walk_neighbours import find_walk_neighbours_approx
from carekin.operators.walks import DEFAULT_RESTART, DEFAULT_STEPS
from carekin.plans.inputs import AS_OF_YEAR, Inputs, StudyList
from carekin.sources.scratch import materialize
from carekin.sources.tables import Source


def pagerank_top_vertices(
    spark: SparkSession,
    source: Source,
    steps: int = DEFAULT_STEPS,
    top: int = 5,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Return the top vertices of each kind by PageRank, with all scores initialized to 1."""
    inputs = Inputs(spark, source, as_of_year)
    named_features = inputs.feature_names().select("feature")
    with inputs.walk_graph() as graph:
        feature_keys = graph.features.select("feature").union(named_features).distinct()
        features = feature_keys.selectExpr("feature", "1D AS score")
        patients = graph.patient_degrees().selectExpr("person_id", "1D AS score")
        scores = walks.walk(
            graph, patients, steps, DEFAULT_RESTART, features
        ).by_vertex()

        vertices = scores.join(inputs.recorded_vertices(), VERTEX_KEY, "left").fillna(
            DANGLING, "kind"
        )
        ranked = top_per_group(
            vertices, ["kind"], [round_to_nine_digits("score").desc(), *VERTEX_KEY], top
        )
        return materialize(ranked.select("kind", "rank", *VERTEX_KEY, "score"))


def walk_scores_converged(
    spark: SparkSession,
    source: Source,
    person_id: int | None = None,
    tolerance: float = 1e-4,
    restart: float = DEFAULT_RESTART,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Score patients by a random walk from the query patient, to within a total error tolerance."""
    inputs = Inputs(spark, source, as_of_year)
    seeds = inputs.query_patient(person_id).selectExpr("person_id", "1D AS score")
    if seeds.isEmpty():
        return seeds
    with inputs.walk_graph() as graph:
        scores = walks.converged_walk(graph, seeds, tolerance, restart)
        return materialize(scores.join(inputs["person"], "person_id", "left_semi"))


def cohort_lookalike_walk(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    steps: int = DEFAULT_STEPS,
    restart: float = DEFAULT_RESTART,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Score lookalike candidates outside a study list with one random walk seeded by its members.

    ``score_per_edge`` normalizes by degree to offset the bias towards patients with long histories.
    """
    inputs = Inputs(spark, source, as_of_year)
    members = inputs.members(study_list).select("person_id")
    seeds = members.withColumn("score", lit(1 / max(members.count(), 1)))
    non_members = (
        inputs["person"].select("person_id").join(members, "person_id", "left_anti")
    )
    with inputs.walk_graph() as graph:
        scores = walks.walk(graph, seeds, steps, restart).patients
        return materialize(
            scores.join(non_members, "person_id", "left_semi")
            .join(graph.patient_degrees(), "person_id")
            .selectExpr("person_id", "score", "score / degree AS score_per_edge")
        )


def mortality_label_spreading(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    steps: int = DEFAULT_STEPS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Estimate mortality risk outside a study list by propagating its members' outcome labels."""
    inputs = Inputs(spark, source, as_of_year)
    members = with_death_flag(inputs.members(study_list), inputs["death"])
    labels = materialize(members.selectExpr("person_id", "double(dead) AS value"))
    with inputs.walk_graph() as graph:
        risks = materialize(walks.spread_labels(graph, labels, steps, prior=0.5))
    return inputs.outcomes().join(risks.withColumnRenamed("value", "risk"), "person_id")


def cohort_walk_neighbours_approx(
    spark: SparkSession,
    source: Source,
    study_list: StudyList = None,
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Find each member's approximate top-k random walk neighbours among all patients.

    To avoid scoring every patient, those unlikely to be reached by a walk are pruned. Pruning is
    limited so that the target ``recall`` is still met against the exact neighbours of a sample.
    """
    inputs = Inputs(spark, source, as_of_year)
    members = inputs.members(study_list)
    with inputs.walk_graph() as graph:
        return find_walk_neighbours_approx(graph, members, inputs.patients, k, recall)
