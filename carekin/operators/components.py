"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from carekin.operators.joins import lookup_join
from carekin.operators.kernels.labels import least_connected
from carekin.sources.scratch import LoopCheckpointer, materialize

# A graph with at most this many edges (8 MB) is solved in a single task.
REMAINDER_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component)`` for an edge list of two id columns, ignoring self-loops.

    Each pass merges every vertex into the neighbour with the lowest hash. This shrinks any graph,
    including long chains, by a constant factor, so the number of passes is logarithmic. Each
    component is labelled with one of its vertex ids.
    """
    checkpointer = LoopCheckpointer(edges.sparkSession)
    edges = checkpointer.store(_canonicalize_edges(edges))
    mappings = []
    while edges.count() > REMAINDER_EDGES:
        neighbours = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (vertex, other)"
        )
        representative = expr(
            f"min_by(other, xxhash64(other, {len(mappings)})) AS component"
        )
        mapping = materialize(neighbours.groupBy("vertex").agg(representative))
        edges = checkpointer.store(
            _canonicalize_edges(relabel(relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)

    remaining_edges = edges.withColumn("block", lit(0)).groupBy("block")
    labels = remaining_edges.applyInArrow(
        least_connected, "vertex BIGINT, component BIGINT"
    )
    labels = checkpointer.store(labels)
    for mapping in reversed(mappings):
        labels = checkpointer.store(relabel(mapping, "component", labels))
    return labels


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a != b")
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def relabel(frame: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values of ``column`` using an (old, new) mapping; unmatched values are unchanged."""
    joined = lookup_join(frame, mapping.toDF(column, "label"), column, "left")
    return joined.withColumn(column, coalesce("label", column)).select(*frame.columns)
