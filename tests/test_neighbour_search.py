from __future__ import annotations

import random
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carekin.functions.measures import SET_MEASURES
from carekin.operators import joins, neighbours
from carekin.operators.features import SetTable
from carekin.operators.kernels import containment, overlap, tally
from carekin.operators.set_join import find_connecting_pairs
from carekin.session import run_concurrently
from tests import brute_force
from tests.comparison import assert_rows_equal, table_to_rows


def edge_case_sets(count: int, seed: int = 0) -> dict[int, set]:
    """Generate skewed feature sets keyed by person ID.

    About a third are duplicates and most contain feature 0. Two extra sets are included: one
    very large, and one disjoint from all the others.
    """
    rng = random.Random(seed)
    sets = {-1: set(range(3000)), 0: {-5}}
    for id in rng.sample(range(1, 10 * count), count):
        rare = {int(rng.paretovariate(0.5)) for _ in range(rng.choice([1, 2, 5, 20]))}
        sets[id] = (
            {0, 1, 7}
            if rng.random() < 1 / 3
            else rare | ({0} if rng.random() < 0.8 else rare)
        )
    return sets


def to_arrow_table(sets: dict) -> pa.Table:
    return pa.table(
        {"person_id": list(sets), "features": [list(s) for s in sets.values()]}
    )


small_sets = st.dictionaries(
    st.integers(-50, 50), st.sets(st.integers(0, 40), min_size=1), min_size=1
)


@settings(deadline=None, database=None)
@given(small_sets, small_sets, st.sampled_from(SET_MEASURES), st.integers(1, 6))
def test_block_search_matches_brute_force(queries, candidates, measure, k):
    queries = {id + 1000: features for id, features in queries.items()}
    actual = overlap.best_matches(
        to_arrow_table(queries), to_arrow_table(candidates), [measure], k
    )
    expected = brute_force.neighbours(queries, candidates, measure, k)
    assert_rows_equal(
        actual.select(["person_id", "neighbour_id"]),
        [(row[1], row[3]) for row in expected],
    )


@settings(deadline=None, database=None)
@given(
    small_sets,
    small_sets,
    st.sampled_from(SET_MEASURES),
    st.integers(1, 6),
    st.integers(1, 3),
)
def test_tally_search_matches_brute_force(queries, candidates, measure, k, stack_size):
    queries = {id + 1000: features for id, features in queries.items()}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(overlap, "TALLY_SETS", 1)
        patch.setattr(tally, "_STACK", stack_size)
        actual = overlap.best_matches(
            to_arrow_table(queries), to_arrow_table(candidates), [measure], k
        )
    expected = brute_force.neighbours(queries, candidates, measure, k)
    assert_rows_equal(
        actual.select(["person_id", "neighbour_id"]),
        [(row[1], row[3]) for row in expected],
    )


@pytest.mark.parametrize("measure", SET_MEASURES)
def test_dense_queries_on_large_block_skip_pair_generation(monkeypatch, measure):
    rng = random.Random(3)
    sets = [set(rng.sample(range(400), rng.randint(8, 14))) for _ in range(3500)]
    sets += [set(range(300)), set(range(20, 330)), *[set(range(40))] * 1000]
    candidates = dict(zip(rng.sample(range(10_000), len(sets)), sets))
    queries = dict(enumerate(sets[3490:3503], 10_000))
    monkeypatch.delattr(overlap, "_overlaps")
    actual = overlap.best_matches(
        to_arrow_table(queries), to_arrow_table(candidates), [measure], 5
    )
    expected = brute_force.neighbours(queries, candidates, measure, 5)
    assert_rows_equal(
        actual.select(["person_id", "neighbour_id"]),
        [(row[1], row[3]) for row in expected],
    )


def test_small_query_batch_with_rare_features_skips_index_build(monkeypatch):
    candidates = {id: {id % 7, 10 + id // 3, 9_000 + id} for id in range(5_000)}
    queries = {-1: {10, 11}, -2: {3, 9_004}, -3: {-8}}
    monkeypatch.delattr(overlap, "_Index")
    actual = overlap.best_matches(
        to_arrow_table(queries), to_arrow_table(candidates), ["Jaccard"], 5
    )
    expected = brute_force.neighbours(queries, candidates, "Jaccard", 5)
    assert_rows_equal(
        actual.select(["person_id", "neighbour_id"]),
        [(row[1], row[3]) for row in expected],
    )


@settings(deadline=None, database=None)
@given(small_sets, small_sets, st.sampled_from([0, 0.2, 1 / 3, 0.5, 1]))
def test_later_blocks_return_only_matches_meeting_threshold(
    queries, candidates, threshold
):
    queries = {id + 1000: features for id, features in queries.items()}
    thresholds = [threshold / (n + 1) for n in range(len(SET_MEASURES))]
    query_table = to_arrow_table(queries).append_column(
        "bars", pa.array([thresholds] * len(queries))
    )
    expected = [
        (n, id, neighbour_id)
        for n, measure in enumerate(SET_MEASURES)
        for _, id, _, neighbour_id, score in brute_force.neighbours(
            queries, candidates, measure, 3
        )
        if score >= thresholds[n] - 1e-12
    ]
    actual = overlap.matches_above_thresholds(
        query_table, to_arrow_table(candidates), SET_MEASURES, 3
    )
    assert_rows_equal(actual.select([0, 1, 2]), expected)


def test_out_of_group_search_builds_one_tally_for_all_groups(monkeypatch):
    sets = edge_case_sets(150)
    groups = {id: [n for n in range(1, 9) if id % n == 0] for id in sets}
    block = to_arrow_table(sets).append_column(
        "groups", pa.array(list(groups.values()))
    )
    group_lists = block["groups"].combine_chunks()
    query_table = block.take(group_lists.value_parent_indices()).append_column(
        "group", group_lists.flatten()
    )
    monkeypatch.setattr(overlap, "Tally", tally_spy := Mock(wraps=tally.Tally))
    expected = []
    for n in range(2, 9):
        splits = (
            {id: sets[id] for id in sets if bool(id % n) == outside}
            for outside in (False, True)
        )
        expected += (
            (n, row[1], row[3]) for row in brute_force.neighbours(*splits, "Jaccard", 1)
        )
    actual = overlap.best_matches_outside_group(query_table, block, "Jaccard")
    assert_rows_equal(actual.select(["group", "person_id", "neighbour_id"]), expected)
    assert tally_spy.call_count == 1


nested_sets = st.dictionaries(
    st.integers(-99, 99), st.sets(st.integers(0, 6), min_size=1)
)


@settings(deadline=None, database=None, max_examples=200)
@given(
    nested_sets.filter(len),
    nested_sets.filter(len),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_containment_resolves_queries_with_k_subsets_or_supersets(
    queries, candidates, k, batch_size
):
    queries = {id + 1000: features for id, features in queries.items()}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(containment, "FIRST_WAVE", batch_size)
        patch.setattr(containment, "_CELLS_AT_ONCE", 20)
        _, unresolved = containment.resolve_containment_matches(
            to_arrow_table(queries), to_arrow_table(candidates), k
        )
        actual = containment.best_matches(
            to_arrow_table(queries), to_arrow_table(candidates), k
        )
    expected = brute_force.neighbours(queries, candidates, "Minimum", k)
    assert_rows_equal(
        actual.select(["person_id", "neighbour_id"]),
        [(row[1], row[3]) for row in expected],
    )
    resolved_ids = {id for _, id, rank, _, score in expected if (rank, score) == (k, 1)}
    assert set(unresolved["person_id"].to_pylist()) == set(queries) - resolved_ids


def test_set_encoding_peak_memory_is_below_input_size():
    entries = np.arange(2_000_000)
    features = pa.ListArray.from_arrays(
        np.arange(0, len(entries) + 1, 100), entries % 997
    )
    table = pa.table({"person_id": range(len(features)), "features": features})
    tracemalloc.start()
    try:
        sets = containment._EncodedSets(table)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < entries.nbytes and (sets.original == sets.ids % 997).all()


def check_search(spark, queries: dict, candidates: dict, measures=SET_MEASURES) -> None:
    query_table = candidate_table = SetTable.store(
        spark.createDataFrame(to_arrow_table(queries))
    )
    if candidates is not queries:
        candidate_table = SetTable.store(
            spark.createDataFrame(to_arrow_table(candidates))
        )
    actual = neighbours.nearest(query_table, candidate_table, measures, k=4)
    expected = [
        brute_force.neighbours(queries, candidates, measure, 4) for measure in measures
    ]
    assert_rows_equal(actual.drop("shared"), sum(expected, []))


def check_searches(spark) -> None:
    all_sets = edge_case_sets(150)
    sample_sets = dict(list(all_sets.items())[:40])
    tiny_sets = {0: {-5}, 1: {0, 1, 2}}
    cases = [
        (all_sets, all_sets),
        (sample_sets, all_sets),
        (all_sets, sample_sets),
        (tiny_sets, sample_sets),
    ]
    cases.append((all_sets, all_sets, ["Minimum"]))
    run_concurrently(spark, lambda args: check_search(spark, *args), cases)


def test_single_block_search_matches_brute_force(spark):
    check_searches(spark)


def test_task_processes_queries_in_bounded_batches(spark, monkeypatch):
    original_best_matches = overlap.best_matches

    def search_with_size_check(query_table, *args):
        assert sum(map(len, query_table["features"].to_pylist()[:-1])) < 20
        return original_best_matches(query_table, *args)

    monkeypatch.setattr(neighbours, "QUERY_ENTRIES", 20, raising=False)
    monkeypatch.setattr(overlap, "best_matches", search_with_size_check)
    check_search(spark, sets := edge_case_sets(150), sets)


def test_multi_block_search_uses_all_cores_for_first_block(spark, monkeypatch):
    tile_counts = []

    def record_tile_count(df, *args):
        tile_counts.append(df.filter("asks = 1").select("tile").distinct().count())
        return joins.deal(df, *args)

    monkeypatch.setattr(neighbours, "BLOCK_ENTRIES", 200)
    monkeypatch.setattr(neighbours, "deal", record_tile_count)
    sets = {id: {id % 2, 2 + id % 5, 7 + id % 11, 18 + id % 13} for id in range(200)}
    check_search(spark, dict(list(sets.items())[::7]), sets, ["Minimum"])
    assert tile_counts[0] == spark.sparkContext.defaultParallelism


def test_near_duplicates_are_connected_with_few_edges(spark):
    sets = {
        id: {*range(id % 2, 40, 2), 100 + id // 4} - {id % 37} for id in range(3000)
    }
    edges = table_to_rows(
        find_connecting_pairs(spark.createDataFrame(to_arrow_table(sets)), 0.5)
    )
    expected = {frozenset(range(start, 3000, 2)) for start in (0, 1)}
    assert brute_force.connected_components(sets, edges) == expected and len(
        edges
    ) < 15 * len(sets)
