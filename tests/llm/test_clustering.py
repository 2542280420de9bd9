from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from carekin.llm import clustering, queries
from carekin.llm.kernels.simplex import Centroids, Simplex
from tests.comparison import assert_rows_equal, table_to_rows
from tests.llm.corpora import read


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    """Compute the expected job output with brute-force k-means."""
    valid_rows = [
        (id, [math.floor(256 * x) for x in values])
        for id, values in rows
        if len(values or ()) == 64
        and all(x is not None and math.isfinite(x) for x in values)
    ]

    def sampling_key(row: tuple) -> tuple:
        return (
            "last" if row[0] is None else hashlib.sha256(b"2:%d" % row[0]).hexdigest()
        ), row[1]

    vectors = np.array([vector for _, vector in valid_rows])
    centroids = np.array(
        [vector for _, vector in sorted(valid_rows, key=sampling_key)[:40]]
    )
    for update_centroids in [True] * 5 + [False]:
        sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest, distances = sq_distances.argmin(axis=1), sq_distances.min(axis=1)
        for cluster in set(nearest) if update_centroids else ():
            centroids[cluster] = vectors[nearest == cluster].sum(axis=0) // sum(
                nearest == cluster
            )
    digests = [
        hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids
    ]
    return [
        (
            id,
            cluster,
            distance,
            distances[nearest == cluster].sum(),
            distances.sum(),
            digests[cluster],
        )
        for (id, _), cluster, distance in zip(
            valid_rows, nearest.tolist(), distances.tolist()
        )
    ]


def to_arrow_table(rows: list[tuple]) -> pa.Table:
    """Build an embeddings table with extra columns named like the operator's internal ones."""
    ids = pa.array([id for id, _ in rows], pa.int64())
    vectors = pa.array([vector for _, vector in rows], pa.list_(pa.float32()))
    conflicting = dict.fromkeys(
        ["vector", "apex", "cluster", "distance", "x", "odd.name"], ids
    )
    return pa.table({"vec_id": ids, "embedding": vectors, **conflicting})


def check_job(spark, data_dir) -> None:
    rows = table_to_rows(read(data_dir, "embeddings").select(["vec_id", "embedding"]))
    expected = [
        (*row[:3], int(row[3]), int(row[4]), row[5]) for row in reference_clusters(rows)
    ]
    assert_rows_equal(queries.embedding_clusters(spark, data_dir), expected)


def test_job_matches_brute_force_kmeans(spark, larger_sample):
    check_job(spark, larger_sample)


def test_empty_table(spark, tmp_path):
    pq.write_table(to_arrow_table([]), tmp_path / "embeddings.parquet")
    result = queries.embedding_clusters(spark, tmp_path)
    assert (
        result.dtypes[1:3] == [("cluster", "int"), ("distance", "bigint")]
        and result.isEmpty()
    )


points = arrays(
    np.int64, st.tuples(st.integers(1, 12), st.just(5)), elements=st.integers(-3, 3)
)


@settings(deadline=None, database=None, max_examples=300)
@given(points, points, points, st.integers(1, 7), st.sampled_from([1, 1000, 10**8]))
def test_bounds_hold_on_degenerate_and_badly_scaled_data(
    vectors, centroids, pivots, num_pivots, scale
):
    vectors, centroids, pivots = (
        p * [scale, 1, 1, 1, 1] for p in (vectors, centroids, pivots)
    )
    simplex = Simplex(pivots, num_pivots)
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    apexes = simplex.apexes(vectors)
    lower, upper = simplex.bounds(apexes, simplex.apexes(centroids))
    assert (lower <= sq_distances).all() and (sq_distances <= upper).all()
    nearest, distances, _ = Centroids(centroids, simplex).nearest(vectors, apexes)
    assert (nearest == sq_distances.argmin(axis=1)).all() and (
        distances == sq_distances.min(axis=1)
    ).all()


def test_bounds_prune_most_comparisons_on_clustered_data(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 1, (12, 64)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (600, 64)
    )
    embeddings = spark.createDataFrame(
        to_arrow_table(list(enumerate(vectors.tolist())))
    )
    result = clustering.cluster_embeddings(
        embeddings, 64, clusters=40, rounds=1, pivots=12
    )
    assert result.members.groupBy().avg("compared").first()[0] < 6
    assert result.clusters.groupBy().sum("size").first()[0] == 600


def test_rejects_vector_norms_too_large_for_exact_distances(spark):
    with pytest.raises(ValueError, match="too long"):
        clustering.cluster_embeddings(
            spark.createDataFrame(to_arrow_table([(1, [1e30])])), 1, 1
        )
