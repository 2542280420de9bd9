from __future__ import annotations

import random

from carekin.operators import neighbours
from carekin.operators.features import SetTable
from carekin.operators.kernels import containment, overlap
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.test_neighbour_search import to_arrow_table


def test_minimum_overlap_search_prunes_most_pairs(monkeypatch):
    rng = random.Random(0)
    pair_counts = []
    original_best_matches = overlap.best_matches
    sets = {
        id: {-1, -2, *rng.sample(range(5000), rng.randint(10, 30))}
        for id in range(3000)
    }
    sets |= {
        id + 3000: {*sorted(sets[id])[: 40 - id % 29], *[-3] * (id % 2)} for id in sets
    }
    sets |= {id: {-1, -2} for id in range(6000, 6010)}
    queries = {id + 10_000: sets[id] for id in range(3000)}

    def record_pair_count(query_table, candidate_table, *args):
        pair_counts.append(len(query_table) * len(candidate_table))
        return original_best_matches(query_table, candidate_table, *args)

    monkeypatch.setattr(overlap, "best_matches", record_pair_count)
    actual = containment.best_matches(to_arrow_table(queries), to_arrow_table(sets), 5)
    assert sum(pair_counts) < len(queries) * len(sets) / 10

    sampled_queries = dict(list(queries.items())[::43])
    expected = brute_force.neighbours(sampled_queries, sets, "Minimum", 5)
    actual = actual.filter(
        [id in sampled_queries for id in actual["person_id"].to_pylist()]
    )
    assert_rows_equal(
        actual.select(["person_id", "neighbour_id"]),
        [(row[1], row[3]) for row in expected],
    )


def test_tasks_are_balanced_despite_query_skew_across_blocks(spark, monkeypatch):
    rng = random.Random(0)
    tile_loads = []
    original_deal = neighbours.deal
    sets = {
        id: {*rng.sample(range(300), 5 if id < 1200 else 100)} for id in range(1260)
    }
    rows = [(id, sorted(features)) for id, features in sets.items()]
    table = SetTable.store(
        spark.createDataFrame(rows, "person_id BIGINT, features ARRAY<BIGINT>")
    )

    def record_tile_loads(df, *args):
        tile_loads.append(
            [count for _, count in df.groupBy("tile").sum("asks").collect()]
        )
        return original_deal(df, *args)

    monkeypatch.setattr(neighbours, "deal", record_tile_loads)
    monkeypatch.setattr(neighbours, "parallelism", lambda _: 12)
    monkeypatch.setattr(neighbours, "BLOCK_ENTRIES", 6000)
    actual = neighbours.find_all_neighbours(table, "Jaccard", 3).filter(
        "person_id % 20 = 0"
    )
    assert max(tile_loads[0]) < 1.5 * len(sets) / 12

    expected = brute_force.neighbours(
        dict(list(sets.items())[::20]), sets, "Jaccard", 3
    )
    assert_rows_equal(actual, [row[1:] for row in expected])
