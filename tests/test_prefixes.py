from __future__ import annotations

import random

import pyarrow as pa
import pytest

from carekin.operators.kernels import prefixes
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.test_neighbour_search import to_arrow_table


def clustered_sets(count: int, first_id: int) -> dict[int, set[int]]:
    """Generate sets of varying size, each sampled mostly from one of a few feature clusters."""
    rng, sets = random.Random(first_id), {}
    for id in range(first_id, first_id + count):
        width = rng.choice([14, 15, 20, 30, 60, 300])
        cluster_features = rng.sample(
            range(1000 * width, 1001 * width), rng.randint(width // 2, width)
        )
        sets[id] = {
            *cluster_features,
            *rng.sample(range(-400, 0), rng.choice([0, 0, 1, 6])),
        }
    return sets


@pytest.mark.parametrize("pairs_per_hit", [0, 8, 10**6])
@pytest.mark.parametrize("k", [3, 500])
def test_prefix_filter_keeps_all_matches_meeting_threshold(
    monkeypatch, pairs_per_hit, k
):
    monkeypatch.setattr(prefixes, "JOINED_SETS", 1)
    monkeypatch.setattr(prefixes, "PAIRS_PER_HIT", pairs_per_hit)
    monkeypatch.setattr(prefixes, "COUPLED_QUERIES", 1)
    monkeypatch.setattr(prefixes, "_HELD_COUPLES", 20_000)
    monkeypatch.setattr(prefixes, "_AT_ONCE", 500)
    queries = clustered_sets(120, 10_000)
    candidates = clustered_sets(400, -50)
    thresholds = {id: [0, 2 / 3, 3 / 4, 9 / 10, 1][id % 5] for id in queries}
    query_table = to_arrow_table(queries)
    query_table = query_table.append_column(
        "bars", pa.array([thresholds[id.as_py()]] for id in query_table["person_id"])
    )
    expected = [
        (id, neighbour_id, float(len(queries[id] & candidates[neighbour_id])))
        for _, id, _, neighbour_id, score in brute_force.neighbours(
            queries, candidates, "Minimum", k
        )
        if score > thresholds[id] - 1e-12
    ]
    assert_rows_equal(
        prefixes.best_matches(query_table, to_arrow_table(candidates), k).select(
            [1, 2, 3]
        ),
        expected,
    )
