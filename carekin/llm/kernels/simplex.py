"""Nearest centroids of integer vectors by n-simplex projection (Connor et al., SISAP 2017).

The pairwise distances between a few **pivots** define a base simplex, and a vector's distances to
the pivots define an **apex** above it. The distance between two apexes is a lower bound on the
distance between their vectors. Reflecting one apex across the base gives an upper bound.
"""

import numpy as np
import pyarrow as pa

from carekin.llm.kernels.arrays import lists, to_struct_array

# Squared distances between vectors up to this norm fit in 63 bits.
MAX_VECTOR_NORM = 2**30
# A new pivot's squared altitude must exceed this fraction of the first edge's squared length.
_DEGENERACY_TOLERANCE = 1e-4
# Bounds are widened by this fraction of their squared lengths, well above any rounding error.
_BOUND_TOLERANCE = 1e-4


class Simplex:
    """A base simplex of up to ``count`` pivots, chosen greedily by altitude over earlier pivots."""

    def __init__(self, candidates, count):
        sq_dists = squared_distances(validate_vectors(candidates), candidates).astype(
            float
        )
        pivot_indices = [0]
        coords = np.zeros((len(candidates), 0))
        self.extent = sq_dists[0].max()
        while len(pivot_indices) < count:
            sq_altitudes = sq_dists[0] - (coords**2).sum(axis=1)
            if (
                sq_altitudes[pivot := sq_altitudes.argmax()]
                <= _DEGENERACY_TOLERANCE * self.extent
            ):
                break
            projections = (
                sq_dists[0] + sq_dists[0, pivot] - sq_dists[pivot]
            ) / 2 - coords @ coords[pivot]
            coords = np.column_stack(
                [coords, projections / np.sqrt(sq_altitudes[pivot])]
            )
            pivot_indices.append(pivot)
        self.pivots = candidates[pivot_indices]
        self.corners = coords[pivot_indices[1:]]
        self.edges = sq_dists[0, pivot_indices[1:]]

    def apexes(self, vectors):
        """Return one row per vector: its coordinates in the base hyperplane, then its altitude."""
        sq_dists = squared_distances(vectors, self.pivots).astype(float)
        dot_products = (sq_dists[:, :1] + self.edges - sq_dists[:, 1:]) / 2
        coords = np.linalg.solve(self.corners, dot_products.T).T
        altitudes = np.sqrt(np.maximum(sq_dists[:, 0] - (coords**2).sum(axis=1), 0))
        return np.column_stack([coords, altitudes])

    def bounds(self, apexes, other_apexes):
        """Return lower and upper bounds on the squared distances between the original vectors."""
        sq_norms = (apexes**2).sum(axis=1)[:, None] + (other_apexes**2).sum(axis=1)
        lower = sq_norms - 2 * apexes @ other_apexes.T
        slack = _BOUND_TOLERANCE * (sq_norms + self.extent)
        return lower - slack, lower + 4 * apexes[:, -1:] * other_apexes[:, -1] + slack

    def project(self, vectors):
        """Apply ``apexes`` to an Arrow column."""
        return _to_list_array(
            self.apexes(validate_vectors(as_matrix(vectors, self.pivots.shape[1])))
        )


class Centroids:
    def __init__(self, vectors, simplex):
        self.vectors = vectors
        self.simplex = simplex
        self.apexes = simplex.apexes(vectors)

    def nearest(self, vectors, apexes):
        """Return each vector's nearest centroid, squared distance and number of comparisons.

        Ties go to the lowest centroid index.
        """
        lower, upper = self.simplex.bounds(apexes, self.apexes)
        approx_nearest = self.vectors[(lower + upper).argmin(axis=1)]
        cutoff = np.minimum(upper.min(axis=1), _squared_norms(vectors - approx_nearest))
        is_candidate = lower <= cutoff[:, None]
        distances = np.full(is_candidate.shape, np.iinfo(np.int64).max)
        for cluster, centroid in enumerate(self.vectors):
            rows = np.flatnonzero(is_candidate[:, cluster])
            distances[rows, cluster] = _squared_norms(vectors[rows] - centroid)
        return distances.argmin(axis=1), distances.min(axis=1), is_candidate.sum(axis=1)

    def assign(self, vectors, apexes):
        """Apply ``nearest`` to Arrow columns."""
        cluster, distance, num_compared = self.nearest(*self._matrices(vectors, apexes))
        return to_struct_array(
            cluster=cluster.astype(np.int32), distance=distance, compared=num_compared
        )

    def totals(self, batches):
        """Yield each cluster's vector sum over ``batches``, with the vector count appended."""
        totals = np.zeros((len(self.vectors), self.vectors.shape[1] + 1), np.int64)
        for batch in batches:
            vectors, apexes = self._matrices(batch["vector"], batch["apex"])
            vectors_with_count = np.pad(vectors, [(0, 0), (0, 1)], constant_values=1)
            np.add.at(totals, self.nearest(vectors, apexes)[0], vectors_with_count)
        non_empty = np.flatnonzero(totals[:, -1])
        yield pa.record_batch(
            {"cluster": non_empty, "totals": _to_list_array(totals[non_empty])}
        )

    def _matrices(self, vectors, apexes):
        return as_matrix(vectors, self.vectors.shape[1]), as_matrix(
            apexes, self.apexes.shape[1]
        )


def squared_distances(vectors, others):
    return np.column_stack([_squared_norms(vectors - other) for other in others])


def validate_vectors(vectors):
    if (np.linalg.norm(vectors.astype(float), axis=1) > MAX_VECTOR_NORM).any():
        raise ValueError(
            "a vector is too long for exact distances; choose a smaller scale"
        )
    return vectors


def as_matrix(column, width):
    return column.flatten().to_numpy().reshape(-1, width)


def _to_list_array(matrix):
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _squared_norms(vectors):
    return np.einsum("ij,ij->i", vectors, vectors)
