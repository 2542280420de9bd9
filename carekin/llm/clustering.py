"""Deterministic k-means clustering of embeddings using exact integer arithmetic.

Each vector's distances to a few pivots are computed once and stored as apex coordinates (a simplex
projection). In each iteration the apexes bound the distances to all centroids, so exact distances
are computed only for centroids that could be the nearest. An iteration scans the stored vectors and
shuffles one partial sum per task, cluster and component, so skewed cluster sizes are not a problem.

The input has ``vec_id`` and the array ``embedding``; other columns are never read. A vector is
dropped if it is null, has the wrong length, or contains a null, NaN or infinity. Duplicate rows and
null ids are kept. If there are no valid vectors, no clusters are returned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from carekin.llm.kernels.simplex import Centroids, Simplex, as_matrix
from carekin.operators.frames import constant_table
from carekin.sources.scratch import LoopCheckpointer, materialize

DEFAULT_ITERATIONS = 5
DEFAULT_PIVOTS = 32
QUANTIZATION_SCALE = 256


@dataclass(frozen=True)
class Clustering:
    """The result of k-means, as two materialized DataFrames.

    ``members`` is ``(vec_id, cluster, distance, compared)``, where ``distance`` is squared and
    ``compared`` is the number of centroids left after pruning. ``clusters`` is
    ``(cluster, centroid, size, inertia)``, with one row per non-empty cluster.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int = DEFAULT_ITERATIONS,
    seed: int = 0,
    scale: int = QUANTIZATION_SCALE,
    pivots: int = DEFAULT_PIVOTS,
) -> Clustering:
    """Run k-means on the embeddings, quantizing each component ``x`` to ``floor(scale * x)``.

    The initial centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, null ids
    last. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest
    index, and updates the centroid of each non-empty cluster to its mean, rounded down. ``pivots``
    affects only performance.
    """
    if min(dimensions, clusters, scale, pivots) < 1 or rounds < 0:
        raise ValueError(
            "dimensions, clusters, scale and pivots start at 1, and rounds at 0"
        )
    vectors = quantize_embeddings(embeddings, dimensions, scale)
    initial_centroids = _init_centroids(vectors, dimensions, clusters, seed)
    centroids = Centroids(
        initial_centroids, simplex := Simplex(initial_centroids, pivots)
    )

    def project(column: pa.Array) -> pa.Array:
        return simplex.project(column)

    checkpointer = LoopCheckpointer(embeddings.sparkSession)
    apex = arrow_udf(project, "ARRAY<DOUBLE>")("vector")
    points = checkpointer.store(vectors.withColumn("apex", apex))
    for _ in range(rounds):
        centroids = _update_centroids(centroids, points)
    members = checkpointer.store(_assign_clusters(points, centroids))
    return Clustering(members, materialize(_summarize_clusters(centroids, members)))


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Return ``(vec_id, vector)`` for the valid embeddings, quantized to integers."""
    is_finite = "forall(embedding, x -> nvl(abs(x) < double('inf'), false))"
    valid_df = embeddings.select("vec_id", "embedding")
    valid_df = valid_df.filter(f"size(embedding) = {dimensions:d} AND {is_finite}")
    quantize_expr = f"transform(embedding, x -> floor({scale:d} * double(x))) AS vector"
    return valid_df.selectExpr("vec_id", quantize_expr)


def _init_centroids(
    vectors: DataFrame, dimensions: int, clusters: int, seed: int
) -> np.ndarray:
    """Sample initial centroids by hash. Empty input yields a placeholder centroid at the origin."""
    hash_order = expr(f"sha2(concat('{seed:d}:', vec_id), 256)").asc_nulls_last()
    sample = (
        vectors.orderBy(hash_order, "vector")
        .limit(clusters)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return (
        as_matrix(sample, dimensions)
        if len(sample)
        else np.zeros((1, dimensions), np.int64)
    )


def _update_centroids(centroids: Centroids, points: DataFrame) -> Centroids:
    schema = "cluster BIGINT, totals ARRAY<BIGINT>"
    partial_sums = points.select("vector", "apex").mapInArrow(centroids.totals, schema)
    component_sums = partial_sums.selectExpr(
        "cluster", "posexplode(totals) AS (component, total)"
    )
    component_sums = (
        component_sums.groupBy("cluster", "component").sum("total").toArrow()
    )
    cluster, component, total = (column.to_numpy() for column in component_sums.columns)
    totals = np.pad(centroids.vectors, [(0, 0), (0, 1)], constant_values=1)
    totals[cluster, component] = total
    return Centroids(totals[:, :-1] // totals[:, -1:], centroids.simplex)


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    def assign(vectors: pa.Array, apexes: pa.Array) -> pa.Array:
        return centroids.assign(vectors, apexes)

    nearest = arrow_udf(assign, "cluster INT, distance BIGINT, compared BIGINT")(
        "vector", "apex"
    )
    return points.select("vec_id", nearest.alias("nearest")).select(
        "vec_id", "nearest.*"
    )


def _summarize_clusters(centroids: Centroids, members: DataFrame) -> DataFrame:
    cluster_ids = np.arange(len(centroids.vectors), dtype=np.int32)
    centroids_df = constant_table(
        members.sparkSession, cluster=cluster_ids, centroid=centroids.vectors
    )
    metrics = count("*").alias("size"), F.sum("distance").alias("inertia")
    return centroids_df.join(members.groupBy("cluster").agg(*metrics), "cluster")
