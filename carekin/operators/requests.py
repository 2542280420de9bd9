"""Neighbour lookups for requests that each specify a patient and a similarity measure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from carekin.functions.measures import RANDOM_WALK, SET_MEASURES, resolve_measure
from carekin.operators.features import SetTable
from carekin.operators.folded_graph import CompactGraph
from carekin.operators.frames import union_all
from carekin.operators.joins import lookup_join
from carekin.operators.neighbours import nearest
from carekin.operators.patients import filter_listed_patients
from carekin.operators.walk_neighbours import find_walk_neighbours
from carekin.operators.walks import WalkGraph
from carekin.sources.scratch import materialize


def questions(requests: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming requests into ``(request_id, person_id, metric_used)``."""
    measure = resolve_measure("metric").alias("metric_used")
    return requests.select("request_id", "person_id", measure).dropDuplicates(
        ["request_id"]
    )


def answers(
    requests: DataFrame, sets: SetTable, graph: WalkGraph | CompactGraph, k: int
) -> DataFrame:
    """Return the neighbours for each request. Requests for the same patient share a search."""
    is_walk = col("metric_used") == RANDOM_WALK
    set_requests = requests.filter(~is_walk)
    walk_requests = requests.filter(is_walk)
    neighbours = neighbours_by_all_measures(set_requests, walk_requests, sets, graph, k)
    neighbours = neighbours.withColumnRenamed("metric", "metric_used")
    responses = lookup_join(requests, neighbours, ["person_id", "metric_used"])
    return responses.select(
        "request_id", "rank", "metric_used", "neighbour_id", "score"
    )


def neighbours_by_all_measures(
    set_queries: DataFrame,
    walk_queries: DataFrame,
    sets: SetTable,
    graph: WalkGraph | CompactGraph,
    k: int,
) -> DataFrame:
    """Materialize neighbours by set measure for ``set_queries`` and by walk for ``walk_queries``."""
    set_neighbours = nearest(sets.only(set_queries), sets, SET_MEASURES, k)
    walk_neighbours = find_walk_neighbours(
        graph, filter_listed_patients(sets.frame, walk_queries), sets.frame, k
    )
    return materialize(
        union_all(
            [set_neighbours, walk_neighbours.withColumn("metric", lit(RANDOM_WALK))]
        )
    )
