"""Sensitivity of patients' nearest neighbours to recording practices: unmapped codes and refills.

``patients`` is a table of ``person_id`` or a text file of ids, and defaults to the source's
lookup_request table. Null and unknown ids are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carekin.operators import requests
from carekin.operators.features import IS_MAPPED_CONDITION, SetTable, patient_links
from carekin.operators.folded_graph import CompactGraph
from carekin.operators.frames import union_all
from carekin.operators.neighbours import NEIGHBOURS
from carekin.operators.patients import OBSERVATION, split_unknown_persons
from carekin.operators.votes import add_mortality_votes
from carekin.operators.walk_neighbours import top_k_neighbours
from carekin.operators.walks import WalkGraph
from carekin.plans.inputs import AS_OF_YEAR, Inputs, StudyList
from carekin.plans.outcomes import GAP_DAYS, episodes_of_care
from carekin.session import run_concurrently
from carekin.sources.scratch import materialize
from carekin.sources.tables import Source

_PAIR = ["person_id", "neighbour_id"]


def unmapped_code_impact(
    spark: SparkSession,
    source: Source,
    patients: StudyList = None,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Compare neighbours and mortality votes per metric with concept 0 ('old') and without ('new').

    Concept 0 represents every unmapped code and missing race, so sharing it is uninformative.
    """
    inputs = Inputs(spark, source, as_of_year)
    requested = _requested_patients(inputs, patients)
    group_keys = ["person_id", "metric"]

    def find_neighbours(drop_unmapped: bool) -> DataFrame:
        with Inputs(spark, source, as_of_year, drop_unmapped).walk_graph() as graph:
            feature_sets = SetTable.store(graph.feature_sets(inputs.patients))
            return requests.neighbours_by_all_measures(
                requested, requested, feature_sets, graph, k
            )

    def compute_votes(neighbours: DataFrame, alias: str) -> DataFrame:
        votes = add_mortality_votes(
            neighbours.select(*group_keys).distinct(),
            neighbours,
            inputs["death"],
            group_keys,
        )
        return votes.select(*group_keys, col("probability").alias(alias))

    old, new = run_concurrently(spark, find_neighbours, [False, True])
    join_keys = [*group_keys, "neighbour_id"]
    return (
        old.selectExpr(*join_keys, "rank AS old_rank")
        .join(
            new.selectExpr(*join_keys, "rank AS new_rank", "score AS new_score"),
            join_keys,
            "full",
        )
        .join(compute_votes(old, "old_probability"), group_keys, "left")
        .join(compute_votes(new, "new_probability"), group_keys, "left")
    )


def episode_weighted_walk(
    spark: SparkSession,
    source: Source,
    patients: StudyList = None,
    gap_days: int = GAP_DAYS,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Compare random-walk neighbours using one edge per episode of care versus one per record.

    A neighbour in either top-k list gets both scores, and a null rank for a list that omits them.
    """
    inputs = Inputs(spark, source, as_of_year)
    requested = _requested_patients(inputs, patients)

    def run_walk(graph: WalkGraph) -> tuple[CompactGraph, DataFrame, DataFrame]:
        compact_graph = CompactGraph.of(graph)
        walk_state = materialize(compact_graph.walk(requested))
        return (
            compact_graph,
            walk_state,
            top_k_neighbours(compact_graph.best(walk_state, inputs.patients, k), k),
        )

    episode_graph_args = (
        _episode_links(inputs, gap_days),
        inputs.concept_edges(),
        inputs.keys,
    )
    with WalkGraph.build(
        *episode_graph_args
    ) as episode_graph, inputs.walk_graph() as record_graph:
        walks = run_concurrently(spark, run_walk, [episode_graph, record_graph])
        episode_ranks, record_ranks = (
            neighbours.select(*_PAIR, "rank") for *_, neighbours in walks
        )
        result = pairs = materialize(
            episode_ranks.join(record_ranks, _PAIR, "full").toDF(*_PAIR, "one", "other")
        )
        for compact_graph, walk_state, _ in walks:
            result = result.join(
                materialize(compact_graph.scores(walk_state, pairs.select(*_PAIR))),
                _PAIR,
            )
    return result.toDF(
        *_PAIR, "episode_rank", "record_rank", "episode_score", "record_score"
    )


def _requested_patients(inputs: Inputs, patients: StudyList) -> DataFrame:
    study_list = inputs["lookup_request"] if patients is None else patients
    return materialize(inputs.members(study_list).select("person_id"))


def _episode_links(inputs: Inputs, gap_days: int) -> DataFrame:
    """Build one link per episode, and one per record for labs, unmapped codes and unknown persons."""
    records = inputs.records()
    episode_filter = f"domain != '{OBSERVATION.name}' AND {IS_MAPPED_CONDITION}"
    _, orphan_records = split_unknown_persons(
        records.filter(episode_filter), inputs["person"]
    )
    non_episode_records = records.filter(f"NOT ({episode_filter})")
    link_sources = [
        episodes_of_care(inputs, gap_days),
        non_episode_records,
        orphan_records,
    ]
    return patient_links(inputs.patients, union_all(link_sources))
