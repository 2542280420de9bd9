from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carekin.functions.measures import SET_MEASURES
from carekin.operators.kernels import lanes, overlap
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.test_neighbour_search import to_arrow_table, edge_case_sets, small_sets


@settings(deadline=None, database=None)
@given(
    small_sets,
    small_sets,
    st.sampled_from(SET_MEASURES),
    st.sampled_from([0, 0.2, 1 / 3, 0.5, 1]),
    st.booleans(),
)
def test_lanes_kernel_matches_brute_force(
    queries, candidates, measure, threshold, include_ties
):
    queries = {id + 1000: features for id, features in queries.items()}
    query_table = to_arrow_table(queries).append_column(
        "bars", pa.array([[threshold]] * len(queries))
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(overlap, "TALLY_SETS", 1)
        patch.setattr(overlap, "_suit_lanes", lambda *_: True)
        patch.setattr(overlap, "_FIRST_WAVE", 2)
        patch.setattr(overlap, "_MATCHES_AT_ONCE", 4)
        patch.setattr(overlap, "LANES", 5)
        patch.setattr(lanes, "_SETS_AT_ONCE", 3)
        actual = overlap.matches_above_thresholds(
            query_table, to_arrow_table(candidates), [measure], 3, include_ties
        )
    expected = [
        (id, neighbour_id, len(queries[id] & candidates[neighbour_id]))
        for _, id, _, neighbour_id, score in brute_force.neighbours(
            queries, candidates, measure, 3
        )
        if score > threshold + (-1e-12 if include_ties else 1e-12)
    ]
    assert sorted(zip(*actual.select([1, 2, 3]).to_pydict().values())) == sorted(
        expected
    )


@pytest.mark.parametrize("measure", SET_MEASURES)
def test_best_matches_batches_overlap_counts_for_many_queries(monkeypatch, measure):
    candidates = {id: s | {-9 - id % 20} for id, s in edge_case_sets(4500).items()}
    queries = dict(enumerate(list(candidates.values())[:300], 10**6))
    monkeypatch.delattr(overlap, "Tally")
    actual = overlap.best_matches(
        to_arrow_table(queries), to_arrow_table(candidates), [measure], 5
    )
    sampled_queries = dict(list(queries.items())[::13])
    expected = brute_force.neighbours(sampled_queries, candidates, measure, 5)
    actual = actual.filter(
        [id in sampled_queries for id in actual["person_id"].to_pylist()]
    )
    assert_rows_equal(
        actual.select(["person_id", "neighbour_id"]),
        [(row[1], row[3]) for row in expected],
    )
