from __future__ import annotations

import numpy as np
import pyarrow as pa

from carekin.operators.kernels import walk_blocks


def test_fold_stripe_results_sum_to_dense_matrix_product():
    shares, inflows = np.random.default_rng(0).random((2, 30, 6)) / 30
    columns = {"slots": [np.arange(6, dtype=np.int32)] * 30, "shares": [*shares]}
    (packed_batch,) = walk_blocks.bundle(
        [pa.record_batch(columns | {"inflows": [*inflows]})]
    )
    actual = np.zeros((5, 5))
    for stripe in range(2):
        stripe_batch = packed_batch.append_column("stripe", pa.array([stripe]))
        for target, source, weight in walk_blocks.fold_stripe(
            [stripe_batch], 5, 2, tile=2, offset=0
        ):
            actual[target.to_numpy(), source.to_numpy()] += weight.to_numpy()
    assert np.allclose(actual, (shares.T @ inflows)[:5, :5], rtol=1e-12, atol=0)
