from __future__ import annotations

import random

from carekin.operators import set_join
from tests import brute_force
from tests.comparison import table_to_rows, count_shuffled_rows
from tests.test_neighbour_search import to_arrow_table


def test_postings_of_common_features_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(set_join, "HOLDERS_PER_BAND", 4)
    rng, actual = random.Random(5), []
    sets = {id: set(rng.sample(range(60), rng.randint(6, 14))) for id in range(600)}
    postings = set_join._build_postings(
        spark.createDataFrame(to_arrow_table(sets)), 0.5
    )
    postings = postings.selectExpr("*", "person_id AS label", "false AS in_core")
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            table_to_rows(set_join._self_join_postings(postings, 0.5))
        ),
    )
    expected = {pair[:2] for pair in brute_force.similar_pairs(sets, 0.5)}
    assert expected and expected <= {(min(a, b), max(a, b)) for a, b, _ in actual}
    assert shuffled_rows < 1.5 * postings.count()
