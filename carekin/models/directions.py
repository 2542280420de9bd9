"""Principal directions of the patient feature vectors, computed by truncated SVD."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from carekin.models.feature_space import multiply_by_matrix, totals
from carekin.operators.features import count_patients_per_feature
from carekin.operators.kernels.products import to_list_array, to_matrix
from carekin.sources.scratch import LoopCheckpointer

LOG = logging.getLogger(__name__)

MAX_PASSES = 20
# Stop when a pass improves the captured energy (squared norm) by no more than this fraction.
_CONVERGENCE_TOLERANCE = 0.002


def principal_directions(
    sets: DataFrame, num_components: int, seed: int = 0, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return a matrix ``(feature, directions)`` with ``num_components`` orthonormal columns.

    Columns beyond the rank of the data are zero. Uses subspace iteration (Halko et al., 2011): each
    pass multiplies a tall-and-skinny basis by the feature co-occurrence matrix, through joins with
    the sets and without materializing that matrix. Only Gram matrices of
    ``(4 * num_components) ** 2`` values are collected to the driver.
    """
    width = 2 * num_components
    checkpointer = LoopCheckpointer(sets.sparkSession, keep=2)
    # Frequent features carry most of the energy, so weighting the initial basis by frequency
    # saves passes.
    noise_expr = f"xxhash64(feature, {seed:d}, n) / 1e19"
    init_expr = f"transform(sequence(1, {width}), n -> {noise_expr} * holders)"
    basis = checkpointer.store(
        count_patients_per_feature(sets).selectExpr(
            "feature", f"{init_expr} AS directions"
        )
    )
    energy = 0.0
    for _ in range(max_passes):
        image = totals(
            multiply_by_matrix(sets, basis, "directions", width), "directions", width
        )
        stacked = basis.join(image.toDF("feature", "image"), "feature")
        stacked = checkpointer.store(
            stacked.selectExpr("feature", "concat(directions, image) AS values")
        )
        gram = _gram_matrix(stacked, 2 * width)
        whitening = _orthonormalising_transform(gram[:width, :width])
        eigvals, eigvecs = np.linalg.eigh(
            whitening.T @ gram[:width, width:] @ whitening
        )
        prev_energy = energy
        energy = eigvals[-num_components:].sum()
        if energy - prev_energy <= _CONVERGENCE_TOLERANCE * energy:
            break
        next_coeffs = np.pad(
            _orthonormalising_transform(gram[width:, width:]), [(width, 0), (0, 0)]
        )
        basis = checkpointer.store(_combine_columns(stacked, next_coeffs))
    else:
        LOG.warning("the directions were still improving after %d passes", max_passes)
    top_coeffs = (whitening @ eigvecs * (eigvals > 1e-9 * eigvals.max()))[:, ::-1][
        :, :num_components
    ]
    return checkpointer.store(
        _combine_columns(stacked, np.pad(top_coeffs, [(0, width), (0, 0)]))
    )


def _orthonormalising_transform(gram: np.ndarray) -> np.ndarray:
    """Return a transform that orthonormalises columns with this Gram matrix.

    Linearly dependent directions are mapped to zero.
    """
    eigvals, eigvecs = np.linalg.eigh(gram)
    independent = eigvals > 1e-13 * eigvals.max()
    return eigvecs * independent / np.sqrt(np.where(independent, eigvals, 1))


def _gram_matrix(matrix: DataFrame, width: int) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            rows = to_matrix(batch["values"], width)
            gram += rows.T @ rows
        yield pa.record_batch({"place": np.arange(gram.size), "product": gram.ravel()})

    partials = matrix.select("values").mapInArrow(
        compute_partial_gram, "place BIGINT, product DOUBLE"
    )
    entries = partials.groupBy("place").sum("product").toArrow().sort_by("place")
    return entries.column(1).to_numpy().reshape(width, width)


def _combine_columns(matrix: DataFrame, coeffs: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def multiply(values: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(values, len(coeffs)) @ coeffs)

    return matrix.select("feature", multiply("values").alias("directions"))
