"""Find the paths through concepts and ages that contribute most to each match's walk score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr

from carekin.functions.features import FeatureKeys
from carekin.functions.measures import round_to_nine_digits
from carekin.operators.frames import repartition_for_fanout
from carekin.operators.joins import lookup_join
from carekin.operators.ranking import top_per_group
from carekin.operators.walks import DEFAULT_RESTART, DEFAULT_STEPS, WalkGraph
from carekin.sources.scratch import LoopCheckpointer, materialize

_MATCH_KEYS = ["person_id", "neighbour_id"]
# Relax the pruning bounds by this factor so that they never drop a path that would win a tie-break.
_PRUNING_FACTOR = 0.999999


def top_contributing_paths(
    graph: WalkGraph,
    matches: DataFrame,
    n: int,
    steps: int = DEFAULT_STEPS,
    restart: float = DEFAULT_RESTART,
) -> DataFrame:
    """Return the top ``n`` paths for each ``(person_id, neighbour_id)``, by score contribution.

    Each row has ``path_rank``, ``contribution``, the intermediate vertices in ``stops``, and their
    string form in ``path``, which is also the tie-breaker. Paths are extended one step at a time.
    A path is pruned only if ``n`` others to the same vertex are guaranteed to outrank it, or if it
    cannot reach the top ``n`` of any match.
    """
    damping, spark = 1 - restart, matches.sparkSession
    weight = (col("edges") / col("degree") * damping).alias("weight")
    transitions = lookup_join(graph.concept_links, graph.features, "feature")
    transitions = materialize(transitions.select("feature", "target", weight))
    neighbour_links = graph.links.selectExpr(
        "person_id AS neighbour_id", "feature", "edges"
    )
    final_hops = lookup_join(
        neighbour_links.join(matches[_MATCH_KEYS], "neighbour_id"),
        graph.features,
        "feature",
    )
    final_hops = materialize(final_hops.select(*_MATCH_KEYS, "feature", weight))
    reachable_final_hops = lookup_join(
        final_hops, transitions.selectExpr("target feature").distinct(), "feature"
    )
    max_final_weights = materialize(
        reachable_final_hops.groupBy(*_MATCH_KEYS).agg(
            F.max("weight").alias("best_exit")
        )
    )

    paths = graph.links.join(matches, "person_id", "left_semi").selectExpr(
        "person_id",
        "feature",
        f"share * {damping}D AS value",
        "array(feature) AS stops",
    )
    paths = materialize(
        paths.withColumn("path", _format_vertex_name(graph.keys, "feature"))
    )
    checkpointer = LoopCheckpointer(spark, keep=4)
    best_paths = None
    vertex_thresholds = None
    for length in range(2, steps + 1):
        contribution = expr("value * weight") * (restart if length < steps else 1)
        completed = paths.join(final_hops, ["person_id", "feature"])
        completed = completed.select(
            *_MATCH_KEYS, "stops", "path", contribution.alias("contribution")
        )
        completed = (
            completed
            if best_paths is None
            else completed.union(best_paths.drop("rank"))
        )
        best_paths = checkpointer.store(
            _top_paths(completed, _MATCH_KEYS, "contribution", n)
        )
        if length == steps:
            break

        # Track the n-th best path value at each vertex, taking the maximum over the lengths so far.
        nth_best_expr = f"if(count(*) >= {n:d}, min(value), 0) AS mark"
        nth_best_values = paths.groupBy("person_id", "feature").agg(expr(nth_best_expr))
        nth_best_values = (
            nth_best_values
            if vertex_thresholds is None
            else nth_best_values.union(vertex_thresholds)
        )
        vertex_thresholds = checkpointer.store(
            nth_best_values.groupBy("person_id", "feature").agg(expr("max(mark) mark"))
        )
        patient_thresholds = max_final_weights.join(
            best_paths.filter(f"rank = {n:d}"), _MATCH_KEYS, "left"
        ).groupBy("person_id")
        patient_thresholds = patient_thresholds.agg(
            expr(f"min(nvl(contribution, 0) / best_exit) * {_PRUNING_FACTOR} AS bar")
        )
        max_multiplier = max(restart, damping ** (steps - length - 1))
        extended = _extend_paths(
            paths.join(patient_thresholds, "person_id"), transitions, graph.keys
        )
        extended = extended.filter(f"value * {max_multiplier}D >= bar")
        extended = _top_paths(extended, ["person_id", "feature"], "value", n)
        extended = extended.join(vertex_thresholds, ["person_id", "feature"], "left")
        extended = extended.filter(
            f"value >= nvl(mark, 0) * {restart * _PRUNING_FACTOR}D"
        )
        paths = checkpointer.store(extended.select(*paths.columns))
        if paths.isEmpty():
            break
    return best_paths.withColumnRenamed("rank", "path_rank")


def _extend_paths(
    paths: DataFrame, transitions: DataFrame, keys: FeatureKeys
) -> DataFrame:
    return lookup_join(
        repartition_for_fanout(paths, "person_id", "feature"), transitions, "feature"
    ).select(
        "person_id",
        "bar",
        col("target").alias("feature"),
        expr("value * weight AS value"),
        expr("array_append(stops, target) AS stops"),
        concat_ws(",", "path", _format_vertex_name(keys, "target")).alias("path"),
    )


def _top_paths(
    paths: DataFrame, group_cols: list[str], value_col: str, n: int
) -> DataFrame:
    return top_per_group(
        paths, group_cols, [round_to_nine_digits(value_col).desc(), "path"], n
    )


def _format_vertex_name(keys: FeatureKeys, key_col: str) -> Column:
    return concat_ws(":", *keys.decoded(key_col))
