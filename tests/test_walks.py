from __future__ import annotations
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from carekin.operators import folded_graph, walk_neighbours, walks
from carekin.operators.kernels import walk_blocks
from carekin.plans.inputs import Inputs
from carekin.plans.walks import cohort_walk_neighbours_approx, walk_scores_converged
from carekin.session import run_concurrently
from carekin.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests import odd_tables
from tests.brute_force import Population, auc, group_by_first_column, neighbours
from tests.comparison import assert_rows_equal, table_to_rows, count_shuffled_rows
from tests.odd_tables import row


def check_separate_walks(spark, population: Population, steps: int) -> None:
    inputs = Inputs(spark, population.folder)
    with inputs.walk_graph() as graph:
        actual = walk_neighbours.find_walk_neighbours(
            graph, inputs.members(), inputs.patients, 3, steps, 0.4
        )
    expected = population.walk_neighbours(
        population.members, population.ids, 3, steps=steps, restart=0.4
    )
    assert_rows_equal(actual, expected)


def test_short_walks_match_brute_force(spark, odd_population):
    run_concurrently(
        spark,
        lambda steps: check_separate_walks(spark, odd_population, steps),
        [1, 2, 3, 4],
    )


def test_compact_matrix_size_is_independent_of_patient_count(spark, odd, monkeypatch):
    monkeypatch.setattr(folded_graph, "MAX_RELAYS", 1)
    inputs = Inputs(spark, odd)
    skewed_links = spark.range(3_000).selectExpr(
        "1L", "'diagnosis'", "'concept'", "10000 + id"
    )

    def get_matrix_bytes(num_copies: int) -> int:
        ids = expr(
            f"explode(transform(sequence(1, {num_copies}), n -> xxhash64(person_id, n)))"
        )
        links = inputs.links().withColumn("person_id", ids).union(skewed_links)
        with walks.WalkGraph.build(links, inputs.concept_edges(), inputs.keys) as graph:
            matrix = folded_graph.CompactGraph.of(graph).matrix
        return matrix.selectExpr("sum(length(weights))").first()[0]

    baseline_bytes, scaled_bytes = run_concurrently(spark, get_matrix_bytes, [1, 20])
    # Expanded into feature pairs, the 3,000-link record alone would need nine million weights.
    assert baseline_bytes == scaled_bytes < 8 * 9_000_000 / 100


def test_spark_job_count_does_not_scale_with_start_nodes(spark, odd, monkeypatch):
    monkeypatch.setattr(folded_graph, "BLOCK_CELLS", 2_000)
    inputs = Inputs(spark, odd)
    sc = spark.sparkContext
    job_counts = []
    with inputs.walk_graph() as graph:
        graph.links.count()
        for num_starts in (10, 70):
            start_nodes = materialize(inputs.patients.limit(num_starts))
            sc.setLocalProperty("spark.jobGroup.id", f"{num_starts} walks")
            walk_neighbours.find_walk_neighbours(
                graph, start_nodes, inputs.patients, 3, steps=2
            )
            job_counts.append(
                len(sc.statusTracker().getJobIdsForGroup(f"{num_starts} walks"))
            )
            sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < job_counts[1] <= job_counts[0] + 2


def test_oversized_matrix_shuffle_is_independent_of_step_count(spark, odd, monkeypatch):
    inputs = Inputs(spark, odd)
    with inputs.walk_graph() as graph:
        compact_graph = folded_graph.CompactGraph.of(graph)
        monkeypatch.setattr(folded_graph, "BLOCK_CELLS", compact_graph.cells // 10)
        start_nodes = materialize(inputs.patients.limit(8))
        short_walk_rows, long_walk_rows = (
            count_shuffled_rows(
                spark,
                lambda steps=steps: materialize(compact_graph.walk(start_nodes, steps)),
            )
            for steps in (3, 10)
        )
    assert 0 < short_walk_rows == long_walk_rows


def test_runs_one_walk_per_feature_when_start_nodes_outnumber_features(
    spark, tmp_path, monkeypatch
):
    diagnoses = [
        (id, 100 + id * n % 67) for id in range(1, 151) for n in range(1, 2 + id % 5)
    ]
    tables = dict.fromkeys(odd_tables.build(), []) | {
        "person": [row("person", id, 1 + id % 2, 1950) for id in range(1, 151)],
        "condition_occurrence": [
            row("condition_occurrence", n, *d) for n, d in enumerate(diagnoses)
        ],
        "concept": [row("concept", id, vocabulary_id=1) for id in range(100, 167)],
        "concept_ancestor": [
            row("concept_ancestor", 100 + n // 3, 101 + n) for n in range(60)
        ],
        "cohort_list": [row("cohort_list", id) for id in range(1, 151)],
    }
    calls = []
    original_walk = folded_graph.CompactGraph._walked

    def spy_walk(compact_graph, initial_df, *args):
        calls.append((initial_df.count(), compact_graph.features))
        return original_walk(compact_graph, initial_df, *args)

    monkeypatch.setattr(folded_graph.CompactGraph, "_walked", spy_walk)
    monkeypatch.setattr(folded_graph, "BLOCK_CELLS", 3_000)
    monkeypatch.setattr(folded_graph, "LINKS_PER_SHARD", 150)
    check_separate_walks(spark, Population(odd_tables.write(tmp_path, tables)), 6)
    ((num_walks, num_features),) = calls
    assert num_walks == num_features < 150


def test_compaction_shuffles_each_feature_pair_once(spark, odd, monkeypatch):
    monkeypatch.setattr(folded_graph, "MAX_RELAYS", 1)
    inputs = Inputs(spark, odd)
    links = spark.range(60 * 200).selectExpr(
        "id % 60", "'diagnosis'", "'concept'", "id DIV 60"
    )
    links = links.toDF(*inputs.links().columns)
    with walks.WalkGraph.build(links, inputs.concept_edges(), inputs.keys) as graph:
        graph.links.count()
        assert (
            count_shuffled_rows(spark, lambda: folded_graph.with_compact_graph(graph))
            < 1.5 * 200 * 200
        )


def test_sums_aggregated_in_one_task_are_not_shuffled(spark, odd, monkeypatch):
    monkeypatch.setattr(folded_graph, "MAX_RELAYS", 1)
    inputs = Inputs(spark, odd)
    links = spark.range(5 * 600).selectExpr(
        "id % 5", "'diagnosis'", "'concept'", "id DIV 5"
    )
    links = links.toDF(*inputs.links().columns)
    with walks.WalkGraph.build(links, inputs.concept_edges(), inputs.keys) as graph:
        assert (
            count_shuffled_rows(spark, lambda: folded_graph.with_compact_graph(graph))
            < 600 * 600 / 10
        )


@pytest.fixture
def without_matrix(monkeypatch):
    """Force the large-vocabulary code path and fail if the compact matrix is built."""
    monkeypatch.setattr(folded_graph, "FEW_FEATURES", 0, raising=False)
    monkeypatch.delattr(folded_graph, "write_fold")


def test_few_start_nodes_skip_matrix_build(spark, odd_population, without_matrix):
    run_concurrently(
        spark,
        lambda steps: check_separate_walks(spark, odd_population, steps),
        [1, 2, 3, 4, 7],
    )


def test_few_start_nodes_do_not_materialize_all_records(
    spark, odd_population, without_matrix
):
    population = odd_population
    inputs = Inputs(spark, odd_population.folder)
    with scratch_scope(spark), inputs.walk_graph() as graph:
        actual = walk_neighbours.find_walk_neighbours(
            graph, inputs.members(), inputs.members(), 3, 4
        )
        assert_rows_equal(
            actual,
            population.walk_neighbours(
                population.members, population.members, 3, steps=4
            ),
        )
        paths = Path(new_scratch_path(spark)).parent.rglob("*.parquet")
        assert not any(
            {"person_id", "slots"} <= {*pq.read_schema(path).names} for path in paths
        )


def test_records_are_not_split_across_bundles(monkeypatch):
    monkeypatch.setattr(walk_blocks, "_TERMS_AT_ONCE", 5)
    lengths = [1, 17, 2, 4, 4, 1, 9]
    ids = np.arange(len(lengths)).repeat(lengths)
    columns = ids, np.arange(len(ids), dtype=np.int32), ids / 9, ids / 7
    links = pa.table(columns, ["person_id", "slot", "share", "inflow"])
    bundles = pa.Table.from_batches(
        walk_blocks.bundle_links(links.to_batches(4))
    ).to_pydict()
    assert len(bundles["ids"]) > 1 and sum(bundles["ids"], []) == list(
        range(len(lengths))
    )
    assert np.frombuffer(b"".join(bundles["lengths"]), np.int32).tolist() == lengths


def test_neighbour_search_does_not_materialize_feature_score_vectors(
    spark, odd_population
):
    with scratch_scope(spark):
        check_separate_walks(spark, odd_population, 4)
        paths = Path(new_scratch_path(spark)).parent.rglob("*.parquet")
        stored_columns = {name for path in paths for name in pq.read_schema(path).names}
    assert "rank" in stored_columns and "scores" not in stored_columns


def test_compaction_merges_frequent_and_rare_features(
    spark, odd_population, monkeypatch
):
    monkeypatch.setattr(folded_graph, "BUSY_FEATURES", 9)
    monkeypatch.setattr(folded_graph, "LINKS_PER_SHARD", 300)
    monkeypatch.setattr(folded_graph, "SHARDS_PER_SUM", 1)
    check_separate_walks(spark, odd_population, 5)


def check_converged(spark, population: Population, person_id: int) -> dict:
    actual = dict(
        table_to_rows(walk_scores_converged(spark, population.folder, person_id))
    )
    expected = population.walk(person_id, steps=200)
    assert actual.keys() == expected.keys() and min(actual.values()) >= 0
    assert sum(abs(actual[id] - expected[id]) for id in expected) <= 1e-4
    return actual


def test_walk_converges_on_directed_cycle(spark, tmp_path):
    cycle_ids = range(100, 112)
    tables = dict.fromkeys(odd_tables.build(), []) | {
        "person": [row("person", 1, 100, 1950), row("person", 2, 106, 1990)],
        "concept": [row("concept", id, vocabulary_id=1) for id in cycle_ids],
        "relationship_type": [row("relationship_type", 1)],
        "concept_relationship": [
            row("concept_relationship", cycle_ids[n - 1], cycle_ids[n], 1)
            for n in range(12)
        ]
        * 20,
    }
    check_converged(spark, Population(odd_tables.write(tmp_path, tables)), 1)


def test_converged_walk_returns_no_rows_for_unknown_person(spark, odd):
    assert walk_scores_converged(spark, odd, odd_tables.STRANGER).isEmpty()


@pytest.fixture
def cousins(tmp_path) -> Population:
    """Build a population where cohort members' diagnoses match only via an ancestor concept.

    Each member's true neighbours have the ancestor of that member's diagnosis. All patients,
    including the 2,000 with no diagnoses, have identical demographics.
    """
    members = range(1, 11)
    diagnoses = [(m, 1000 + m) for m in members] * 10
    diagnoses += [(100 * m + n, 2000 + m) for m in members for n in range(10)] * 2
    person_ids = {id for id, _ in diagnoses} | set(range(5000, 7000))
    tables = dict.fromkeys(odd_tables.build(), []) | {
        "person": [row("person", id, 1, 1950) for id in person_ids],
        "condition_occurrence": [
            row("condition_occurrence", n, *d) for n, d in enumerate(diagnoses)
        ],
        "concept": [
            row("concept", id, vocabulary_id=1) for id in {id for _, id in diagnoses}
        ],
        "concept_ancestor": [
            row("concept_ancestor", 2000 + m, 1000 + m) for m in members
        ],
        "cohort_list": [row("cohort_list", m) for m in members],
    }
    return Population(odd_tables.write(tmp_path, tables))


def test_walk_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="restart probability"):
        walks.walk(None, None, restart=1.5)
    with pytest.raises(ValueError, match="at least one step"):
        walks.walk(None, None, steps=0)
