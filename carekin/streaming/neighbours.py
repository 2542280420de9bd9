"""Streaming jobs that maintain neighbour lists, lookup responses and mortality votes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_union,
    desc,
    explode,
    expr,
)

from carekin.functions.features import FeatureKeys
from carekin.functions.measures import JACCARD, MINIMUM
from carekin.operators import requests
from carekin.operators.features import SetTable
from carekin.operators.folded_graph import CompactGraph
from carekin.operators.frames import union_all
from carekin.operators.joins import lookup_join
from carekin.operators.neighbours import NEIGHBOURS, nearest, find_all_neighbours
from carekin.operators.ranking import top_per_group
from carekin.operators.votes import add_mortality_votes
from carekin.plans.inputs import AS_OF_YEAR, Inputs, StudyList
from carekin.sources.keyed_table import KeyedTable
from carekin.sources.outputs import Output, Version
from carekin.sources.scratch import materialize
from carekin.sources.tables import Source
from carekin.streaming.arrivals import Arrivals

SETS = "person_id BIGINT, age_decade INT, concepts ARRAY<BIGINT>"
LISTS = "person_id BIGINT, rank INT, neighbour_id BIGINT, score DOUBLE"
ANSWERS = """request_id BIGINT, status STRING, metric_used STRING, neighbour_ids ARRAY<BIGINT>,
             probability DOUBLE"""
VOTES = "person_id BIGINT, dead INT, neighbours INT, dead_neighbours INT, probability DOUBLE"


def watch_neighbours(
    spark: SparkSession,
    source: Source,
    arrivals: Arrivals,
    output: str | None = None,
    watched: StudyList = None,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Maintain the top-k Jaccard neighbours of watched patients (default: those in lookup_request).

    All feature sets are stored in a table, and each micro-batch upserts those of its patients.
    Neighbour lists are rescored against these patients only, and only changed rows are written.
    The sets table is fully scanned, but never rewritten, when a watched patient's own set changes
    or a neighbour ranks below the list's previous k-th entry.
    """
    inputs = Inputs(spark, source, as_of_year)
    watched = inputs.members(inputs["lookup_request"] if watched is None else watched)
    watched = materialize(watched.select("person_id"))
    output_dir = Output(spark, output)
    lists = KeyedTable(output_dir, LISTS, ["person_id", "rank"])
    sets = KeyedTable(output_dir.child("sets"), SETS, ["person_id"])
    if not lists.exists:
        initial_concepts = array_distinct(array("gender_concept_id", "race_concept_id"))
        sets.merge(inputs.patients.withColumn("concepts", initial_concepts))
        lists.merge(_search_everyone(sets, watched, k))

    links = arrivals.records(spark).select("person_id", "concept_id")
    # Intersections never shrink, so neither do lists: upserting by rank leaves no stale rows.
    arrivals.upsert_batches(
        links, lists, partial(_update_neighbour_lists, sets, lists, watched, k)
    )
    return lists.read()


def _update_neighbour_lists(
    sets: KeyedTable, lists: KeyedTable, watched: DataFrame, k: int, links: DataFrame
) -> DataFrame:
    updated_sets = _upsert_concept_sets(sets, links)
    unchanged_ids = materialize(watched.join(updated_sets, "person_id", "left_anti"))
    previous = lists.read(only=unchanged_ids)
    retained = previous.join(
        updated_sets.selectExpr("person_id AS neighbour_id"),
        "neighbour_id",
        "left_anti",
    )
    rescored = _search_neighbours(sets.read(only=unchanged_ids), updated_sets, k)
    order = [desc("score"), "neighbour_id"]
    merged = materialize(
        top_per_group(union_all([retained, rescored]), ["person_id"], order, k)
    )

    # All other candidates ranked below the previous k-th entry, so they can only enter the top k
    # if the new k-th entry also ranks below that cutoff.
    cutoffs = previous.filter(f"rank = {k:d}").selectExpr(
        "person_id", "score bar", "neighbour_id bar_id"
    )
    below_cutoff = merged.join(cutoffs, "person_id").filter(
        "(-score, neighbour_id) > (-bar, bar_id)"
    )
    stale_ids = materialize(
        watched.join(union_all([updated_sets, below_cutoff]), "person_id", "left_semi")
    )
    results = [merged.join(stale_ids, "person_id", "left_anti")]
    if not stale_ids.isEmpty():
        results.append(_search_everyone(sets, stale_ids, k))
    return union_all(results).join(previous, lists.columns, "left_anti")


def _upsert_concept_sets(sets: KeyedTable, links: DataFrame) -> DataFrame:
    """Merge new concepts into patients' sets and return the updated rows. Idempotent on replay."""
    incoming = links.groupBy("person_id").agg(
        expr("collect_set(concept_id) AS arrived")
    )
    joined = sets.read(only=incoming.select("person_id")).join(incoming, "person_id")
    updated = joined.withColumn("concepts", array_union("concepts", "arrived"))
    updated = materialize(updated.drop("arrived"))
    sets.merge(updated)
    return updated


def _search_everyone(sets: KeyedTable, patients: DataFrame, k: int) -> DataFrame:
    return _search_neighbours(sets.read(only=patients), sets.read(), k)


def _search_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the top-k Jaccard neighbours of each query among the candidates.

    Future concept ids are unknown, so age feature keys are reassigned on each call to avoid
    collisions with the concepts in these sets.
    """
    sides = materialize(queries), candidates
    keys = FeatureKeys.avoiding(union_all(sides).select(explode("concepts")))
    features = array_append("concepts", keys.key("'age'", "age_decade")).alias(
        "features"
    )
    query_sets, candidate_sets = (
        SetTable.measure(df.select("person_id", features)) for df in sides
    )
    return nearest(query_sets, candidate_sets, [JACCARD], k)


def answer_requests(
    spark: SparkSession,
    source: Source,
    arrivals: Arrivals,
    output: str | None = None,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Answer each request once with neighbours and a mortality vote, using a precomputed graph.

    Requests with a null or unknown patient id get the status 'unknown_patient'.
    """
    inputs = Inputs(spark, source, as_of_year)
    request_stream = requests.questions(arrivals.stream(spark, "lookup_request"))
    output_dir = Output(spark, output)
    with inputs.walk_graph() as graph:
        sets = SetTable.store(graph.feature_sets(inputs.patients))
        compact_graph = CompactGraph.of(graph, reused=True)

        def append_batch(batch: DataFrame, version: Version) -> None:
            output_dir.append(
                version,
                "answers",
                _answer_requests(inputs, compact_graph, sets, k, batch),
            )

        arrivals.publish_batches(request_stream, output_dir, append_batch)
    return output_dir.read_appended("answers", ANSWERS)


def _answer_requests(
    inputs: Inputs, graph: CompactGraph, sets: SetTable, k: int, batch: DataFrame
) -> DataFrame:
    neighbours = requests.answers(batch, sets, graph, k)
    known_patients = inputs["person"].selectExpr("person_id", "'answered' AS status")
    with_status = lookup_join(batch, known_patients, "person_id", "left")
    ranked_ids = (
        "sort_array(collect_list(struct(rank, neighbour_id))).neighbour_id AS ids"
    )
    return add_mortality_votes(
        with_status, neighbours, inputs["death"], ["request_id"], [ranked_ids]
    ).selectExpr(
        "request_id",
        "coalesce(status, 'unknown_patient') AS status",
        "metric_used",
        "coalesce(ids, array()) AS neighbour_ids",
        "probability",
    )


def track_death_votes(
    spark: SparkSession,
    source: Source,
    arrivals: Arrivals,
    output: str | None = None,
    study_list: StudyList = None,
    measure: str = MINIMUM,
    k: int = NEIGHBOURS,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Update each cohort member's mortality vote as death records for the cohort arrive.

    Neighbours are computed once, on the first run. A person's first death record then updates
    only their own row and the rows of members who have them as a neighbour.
    """
    inputs = Inputs(spark, source, as_of_year)
    output_dir = Output(spark, output)
    votes = KeyedTable(output_dir, VOTES, ["person_id"])
    lists = output_dir.child("lists")
    if not votes.exists:
        saved_neighbours = lists.save(
            "neighbours",
            find_all_neighbours(inputs.member_sets(study_list), measure, k),
        )
        members = inputs.members(study_list).selectExpr("person_id", "0 AS dead")
        votes.merge(
            add_mortality_votes(members, saved_neighbours, deceased=members.limit(0))
        )

    neighbours = lists.current().read("neighbours")
    unique_deaths = arrivals.stream(spark, "death").select("person_id").dropDuplicates()
    arrivals.upsert_batches(
        unique_deaths, votes, partial(_recompute_votes, votes, neighbours)
    )
    return votes.read()


def _recompute_votes(
    votes: KeyedTable, neighbours: DataFrame, newly_dead: DataFrame
) -> DataFrame:
    """Return updated vote rows for members who are in ``newly_dead`` or have a neighbour in it."""
    dead_neighbours = lookup_join(
        neighbours, newly_dead.toDF("neighbour_id"), "neighbour_id", "left_semi"
    )
    death_counts = dead_neighbours.groupBy("person_id").agg(
        expr("int(count(*)) AS lost")
    )
    deltas = death_counts.join(
        newly_dead.selectExpr("*", "1 AS died"), "person_id", "full"
    ).fillna(0)
    affected = votes.read(only=deltas.select("person_id")).join(deltas, "person_id")
    return affected.selectExpr(
        "person_id",
        "greatest(dead, died) AS dead",
        "neighbours",
        "dead_neighbours + lost AS dead_neighbours",
        "try_divide(dead_neighbours + lost, neighbours) AS probability",
    )
