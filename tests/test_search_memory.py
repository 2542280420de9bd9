from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from carekin.operators.kernels import overlap


def test_block_search_peak_memory_is_below_input_size():
    entries = np.arange(3_000_000)
    features = pa.ListArray.from_arrays(
        np.arange(0, len(entries) + 1, 100), entries % 997
    )
    block = pa.table({"person_id": range(len(features)), "features": features})
    tracemalloc.start()
    try:
        actual = overlap.best_matches(block[:300], block, ["Jaccard"], 2)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < entries.nbytes
    assert sorted(actual["neighbour_id"].to_pylist()) == [
        *range(300),
        *range(997, 1297),
    ]
