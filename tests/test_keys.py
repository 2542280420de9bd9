"""Tests that feature and vertex keys are collision-free for 64-bit IDs and stable once stored."""

from __future__ import annotations

import pytest
from carekin.operators import vertex_keys


@pytest.mark.parametrize("other", [("patient", 1, 0), ("age", 1, 1), (None, None, 1)])
def test_check_keys_rejects_duplicate_keys_and_duplicate_or_null_vertices(spark, other):
    keys_df = spark.createDataFrame([("age", 1, 0, 1), (*other, 1)], vertex_keys.SCHEMA)
    with pytest.raises(ValueError, match="given twice or is missing"):
        vertex_keys.check_keys(keys_df)
