"""K-means clustering of feature sets, represented as L2-normalized binary vectors."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, sort_array

from carekin.models.feature_space import FeatureSpace, multiply_by_matrix, totals
from carekin.operators.features import SetTable
from carekin.sources.scratch import LoopCheckpointer, cached, materialize

_MLLIB_ITERATIONS = 12
# Clustering has converged when at most this fraction of patients is closer to another centroid.
_REASSIGNMENT_TOLERANCE = 0.03


def cluster(
    sets: SetTable, num_clusters: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with ``cluster_no`` and ``distance`` to the exact centroid, and the centroids.

    MLlib first clusters by cosine distance: with Euclidean distance on such sparse vectors, a few
    diffuse clusters would absorb nearly all patients. Euclidean iterations follow, usually just
    one, until few patients would be reassigned.
    """
    if num_clusters < 1:
        raise ValueError(
            f"the number of clusters must be at least 1, not {num_clusters}"
        )
    if num_clusters == 1 or not sets.count:
        assigned = sets.frame.selectExpr("*", "0 AS nearest")
    else:
        assigned = assign(
            sets.frame, materialize(_fit_cosine_centres(sets, num_clusters, seed))
        )
    checkpointer = LoopCheckpointer(sets.frame.sparkSession, keep=2)
    assigned = checkpointer.store(assigned)
    while True:
        members, centres = _reassign_clusters(assigned)
        centres = checkpointer.store(centres)
        assigned = checkpointer.store(assign(members, centres))
        num_to_reassign = assigned.filter(
            "distances[cluster_no] - distances[nearest] > 1e-9"
        ).count()
        if num_to_reassign <= _REASSIGNMENT_TOLERANCE * sets.count:
            return (
                assigned.selectExpr(
                    *members.columns, "distances[cluster_no] AS distance"
                ),
                centres,
            )


def assign(sets: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the squared ``distances`` to each centroid and the index of the ``nearest`` one.

    Centroids are the columns of the matrix ``(feature, centres)``. If it is empty, a single
    centroid at the origin is used.
    """
    norms_df = (
        centres.selectExpr("posexplode(centres)")
        .groupBy("pos")
        .agg(expr("sum(col * col)"))
    )
    squared_norms = [
        squared_norm for _, squared_norm in sorted(norms_df.collect())
    ] or [0.0]
    distance_expr = "greatest(1 + square - 2 * dot / sqrt(size(features)), 0D)"
    distances_expr = f"zip_with(centres, squares, (dot, square) -> {distance_expr})"
    return (
        multiply_by_matrix(sets, centres, "centres", len(squared_norms))
        .withColumn("squares", lit(squared_norms))
        .selectExpr(*sets.columns, f"{distances_expr} AS distances")
        .selectExpr(
            "*", "int(array_position(distances, array_min(distances))) - 1 AS nearest"
        )
    )


def _fit_cosine_centres(sets: SetTable, num_clusters: int, seed: int) -> DataFrame:
    """Fit centroids with MLlib's k-means, using cosine distance.

    Duplicate sets become one weighted row, so they can't be picked as several initial centroids.
    """
    deduplicated = sets.frame.groupBy(sort_array("features").alias("features")).agg(
        expr("min(person_id) AS person_id"), expr("count(*) AS copies")
    )
    kmeans = KMeans(
        featuresCol="vector",
        weightCol="copies",
        k=num_clusters,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=_MLLIB_ITERATIONS,
        seed=seed,
    )
    space = FeatureSpace.of(sets.frame)
    with cached(
        space.vectors(replace(sets, frame=deduplicated), unit_length=True)
    ) as vectors:
        return space.table(
            centres=np.column_stack(kmeans.fit(vectors).clusterCenters())
        )


def _reassign_clusters(assigned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each set to its nearest cluster and recompute centroids, dropping empty clusters."""
    cluster_ids, sizes = zip(
        *sorted(assigned.groupBy("nearest").count().collect()) or [(0, 1)]
    )
    cluster_no = array_position(lit(list(cluster_ids)), col("nearest")).cast("int") - 1
    members = assigned.select("person_id", "features", cluster_no.alias("cluster_no"))

    weight_template = "if(cluster_no = {}, 1 / sqrt(size(features)) / {}, 0D)"
    weight_exprs = ", ".join(
        weight_template.format(*cluster) for cluster in enumerate(sizes)
    )
    contributions = members.selectExpr("features", f"array({weight_exprs}) AS centres")
    return members, totals(contributions, "centres", len(sizes))
