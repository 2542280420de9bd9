"""In-memory connected components for the small graph that remains after contraction."""

import numpy as np
import pyarrow as pa


def least_connected(edges):
    """Label each endpoint of the edges ``(a, b)`` with the minimum vertex id in its component."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    vertices, vertex_idx = np.unique(endpoints, return_inverse=True)
    a, b = np.split(vertex_idx, 2)
    root = np.arange(len(vertices))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"vertex": vertices, "component": vertices[root]})
