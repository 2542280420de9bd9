"""Tests that queries on a stored graph alone return the same results as on its source tables."""

from __future__ import annotations

import re

import pytest

from carekin.functions.measures import SET_MEASURES
from carekin.operators import feature_index
from carekin.operators.walk_neighbours import find_walk_neighbours
from carekin.plans.walks import pagerank_top_vertices
from carekin.session import run_concurrently
from carekin.sources.outputs import Output
from tests import brute_force
from tests.comparison import table_to_rows
from tests.test_neighbour_search import to_arrow_table, edge_case_sets


def test_index_with_low_leader_limit_matches_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feature_index, "PROFILE_FEATURES", 3)
    monkeypatch.setattr(feature_index, "LEADERS", 4)
    sets = edge_case_sets(150)
    with Output(spark, tmp_path).publish() as version:
        version.write("feature_sets", spark.createDataFrame(to_arrow_table(sets)))
        index = feature_index.FeatureIndex.write(version)
    queries = dict(list(sets.items())[:12])
    actual = run_concurrently(
        spark,
        lambda id: table_to_rows(index.nearest(id, SET_MEASURES, 3)),
        [*queries, -9],
    )
    expected = [
        brute_force.neighbours(queries, sets, measure, 3) for measure in SET_MEASURES
    ]
    assert sorted(row[:4] for row in sum(actual, [])) == sorted(
        row[:4] for row in sum(expected, [])
    )
    assert not index.can_list(4)
