from __future__ import annotations

import pytest

from carekin.operators import components
from carekin.operators.chains import resolve_chain_ends, transitive_closure
from tests import brute_force
from tests.comparison import assert_rows_equal, table_to_rows

EDGE_SCHEMA = "src BIGINT, dst BIGINT"


def test_connected_components_handles_long_chains_and_hubs(spark, monkeypatch):
    monkeypatch.setattr(components, "REMAINDER_EDGES", 60)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-1, n) for n in range(1000, 1300)] * 2
        + [(2**62, -5)]
    )
    components_df = components.connected_components(
        spark.createDataFrame([*edges, (777, 777)], EDGE_SCHEMA)
    )
    groups = brute_force.group_by_first_column(
        (label, vertex) for vertex, label in table_to_rows(components_df)
    )
    expected = brute_force.connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert {
        frozenset(vertex for (vertex,) in group) for group in groups.values()
    } == expected


def test_transitive_closure_finds_shortest_paths_in_long_cycle(spark):
    edges_df = spark.createDataFrame(
        [(n, (n + 1) % 21) for n in range(21)] * 2, EDGE_SCHEMA
    )
    expected = [(a, b, (b - a) % 21) for a in range(21) for b in range(21) if a != b]
    assert_rows_equal(transitive_closure(edges_df), expected)


def test_resolve_chain_ends_handles_long_chain_and_cycle(spark):
    cycle = [(-1, -2), (-2, -3), (-3, -2)]
    resolved_df = resolve_chain_ends(
        spark.createDataFrame([(n, n + 1) for n in range(40)] + cycle, EDGE_SCHEMA)
    )
    assert_rows_equal(
        resolved_df,
        [(n, 40, 40 - n) for n in range(40)] + [(src, None, None) for src, _ in cycle],
    )
