"""Vertex embeddings by random projection of short-walk distributions (FastRP; Chen et al., 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carekin.operators.walks import WalkGraph, propagate


def vertex_vectors(
    graph: WalkGraph, dimensions: int, steps: int, seed: int
) -> DataFrame:
    """Return ``(vertex_type, vertex_id, embedding)`` for every vertex with an outgoing edge.

    Each feature gets a random vector, scaled down by its degree so that hubs don't dominate. A
    vertex's embedding is the normalized mean of the vectors ``steps`` or ``steps + 1`` hops away.
    Vertices whose walks end on the same features, via records or vocabulary links, get similar
    embeddings. Closer features are excluded, because rare codes would make all vertices dissimilar.
    A vertex whose walks all reach dead ends gets a zero vector.
    """
    columns = [f"axis_{i}" for i in range(dimensions)]
    # Scores propagate along reversed edges and represent degree * value, as in ``spread_labels``.
    reversed_graph = graph.reversed()
    random_exprs = (
        f"if(xxhash64(feature, {seed:d}, '{c}') < 0, -scale, scale) AS {c}"
        for c in columns
    )
    features = graph.features.selectExpr("feature", "pow(degree, 0.75) AS scale")
    features = features.selectExpr("feature", *random_exprs)
    patients = propagate(
        reversed_graph, None, features, 1, damping=1, refill=0
    ).patients
    scores = propagate(reversed_graph, patients, features, steps, damping=1, refill=0)

    norm_expr = f"sqrt({' + '.join(f'{c} * {c}' for c in columns)}) AS length"
    normalized_exprs = ", ".join(f"if(length > 0, {c} / length, 0)" for c in columns)
    with_norm = scores.by_vertex().selectExpr("*", norm_expr)
    return with_norm.selectExpr(
        "vertex_type", "vertex_id", f"array({normalized_exprs}) AS embedding"
    )
