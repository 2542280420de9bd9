"""Nearest neighbour search by random walk: single-patient, batch and approximate.

Every search returns a materialized ``(person_id, rank, neighbour_id, score)`` table with up to
``k`` candidates per patient, excluding the patient and non-positive scores. Neighbours are ranked
by descending score, rounded to nine significant digits, with ties broken by the lower id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from carekin.functions.measures import round_to_nine_digits
from carekin.operators.folded_graph import CompactGraph
from carekin.operators.ranking import top_per_group
from carekin.operators.recall import RECALL, check_recall, probes_of
from carekin.operators.walks import (
    DEFAULT_RESTART,
    DEFAULT_STEPS,
    WalkGraph,
    validate_walk_params,
    walk,
)
from carekin.sources.scratch import materialize


def find_walk_neighbours_for_query(
    graph: WalkGraph,
    start: DataFrame,
    candidates: DataFrame,
    k: int,
    steps: int = DEFAULT_STEPS,
    restart: float = DEFAULT_RESTART,
) -> DataFrame:
    """Find the neighbours of the single patient in ``start``; return no rows if it is empty."""
    validate_walk_params(steps, restart)
    if not (patient := start.first()):
        return top_k_neighbours(
            start.selectExpr("person_id", "person_id neighbour_id", "0D AS score"), k
        )
    seed = start.sparkSession.sql(
        f"VALUES ({patient.person_id}L, 1D) AS seed(person_id, score)"
    )
    candidate_scores = walk(graph, seed, steps, restart).patients.join(
        candidates, "person_id", "left_semi"
    )
    pair_exprs = f"{patient.person_id}L AS person_id", "person_id AS neighbour_id"
    return top_k_neighbours(candidate_scores.selectExpr(*pair_exprs, "score"), k)


def find_walk_neighbours(
    graph: WalkGraph | CompactGraph,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    steps: int = DEFAULT_STEPS,
    restart: float = DEFAULT_RESTART,
) -> DataFrame:
    """Find neighbours with a separate, exact walk from each query patient."""
    validate_walk_params(steps, restart)
    compact_graph = graph if isinstance(graph, CompactGraph) else CompactGraph.of(graph)
    return top_k_neighbours(
        compact_graph.reach(queries, candidates, k, steps, restart), k
    )


def find_walk_neighbours_approx(
    graph: WalkGraph,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    target_recall: float = RECALL,
) -> DataFrame:
    """Find approximate neighbours by pruning unlikely candidates and scoring the rest exactly.

    Only the last step of a walk gets more expensive as the population grows. By the Cauchy-Schwarz
    inequality, the score a patient can receive in that step is bounded in terms of ``pull``: the
    sum over their features of the squared edge count divided by the feature's degree. A sample of
    queries is searched exactly, and the ``pull`` threshold is calibrated to retain the fraction
    ``target_recall`` of their true neighbours.
    """
    check_recall(target_recall)
    compact_graph = CompactGraph.of(graph)
    if target_recall < 1:
        score_bounds = compact_graph.links.groupBy("person_id").agg(
            expr("sum(edges * inflow) AS pull")
        )
        score_bounds = score_bounds.join(candidates, "person_id", "left_semi")
        score_bounds = materialize(
            score_bounds.withColumn("pull", round_to_nine_digits("pull"))
        )
        true_neighbours = top_k_neighbours(
            compact_graph.reach(probes_of(queries), score_bounds, k), k
        )
        neighbour_bounds = score_bounds.join(
            broadcast(true_neighbours.selectExpr("neighbour_id AS person_id")),
            "person_id",
        )
        quantile_expr = (
            f"percentile_disc({target_recall}D) WITHIN GROUP (ORDER BY pull DESC)"
        )
        candidates = score_bounds.filter(
            col("pull") >= (neighbour_bounds.selectExpr(quantile_expr).first()[0] or 0)
        )
    return top_k_neighbours(compact_graph.reach(queries, candidates, k), k)


def top_k_neighbours(scores: DataFrame, k: int) -> DataFrame:
    """Return each patient's top ``k`` neighbours from ``(person_id, neighbour_id, score)`` rows."""
    valid_scores = scores.filter("score > 0 AND person_id != neighbour_id")
    ranked = top_per_group(
        valid_scores,
        ["person_id"],
        [round_to_nine_digits("score").desc(), "neighbour_id"],
        k,
    )
    return materialize(ranked.select("person_id", "rank", "neighbour_id", "score"))
