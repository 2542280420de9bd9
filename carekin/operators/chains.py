"""Traversal of directed edges ``(src, dst)`` by path doubling, in logarithmically many passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carekin.operators.frames import union_all
from carekin.operators.joins import lookup_join, tiled_join
from carekin.sources.scratch import LoopCheckpointer


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, levels)`` for each pair of distinct ids connected by a path.

    Cycles are allowed. Once all paths of up to n levels are known, any longer path of up to 2n is
    one of exactly n followed by a known one. Extending only that frontier keeps each pass's
    intermediate data close to the size of its result.
    """
    checkpointer = LoopCheckpointer(edges.sparkSession)
    closure = checkpointer.store(
        edges.filter("src != dst").distinct().selectExpr("*", "1 AS levels")
    )
    depth = 1
    while not (frontier := closure.filter(f"levels = {depth}")).isEmpty():
        suffixes = closure.selectExpr(
            "src AS middle", "dst", f"levels + {depth} AS levels"
        )
        prefixes = frontier.selectExpr("src", "dst AS middle")
        paths = union_all(
            [closure, tiled_join(prefixes, suffixes, ["middle"], expr("src != dst"))]
        )
        closure = checkpointer.store(
            paths.groupBy("src", "dst").agg(expr("min(levels) AS levels"))
        )
        depth *= 2
    return closure


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Resolve each ``src``, which must have one successor, to its terminal id by pointer jumping.

    Returns ``(src, dst, hops)``, with null ``dst`` and ``hops`` for chains that lead into a cycle.
    """
    checkpointer = LoopCheckpointer(successors.sparkSession)
    state = checkpointer.store(
        successors.selectExpr("src", "dst", "1L AS hops", "false AS ended")
    )
    prev_unresolved = None
    # Each pass resolves at least one remaining acyclic chain, so no progress means only cycles remain.
    while (num_unresolved := state.filter("NOT ended").count()) not in (
        0,
        prev_unresolved,
    ):
        prev_unresolved = num_unresolved
        pointers = state.toDF("dst", "next_dst", "next_hops", "next_ended")
        next_state = lookup_join(state, pointers, "dst", "left").selectExpr(
            "src",
            "coalesce(next_dst, dst) AS dst",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        state = checkpointer.store(next_state)
    return state.selectExpr(
        "src", "if(ended, dst, NULL) AS dst", "if(ended, hops, NULL) AS hops"
    )
