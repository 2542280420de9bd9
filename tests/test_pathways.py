from __future__ import annotations

import random
from collections import defaultdict

import pytest

from carekin.operators.pathways import mine_pathways
from tests.comparison import table_to_rows, count_shuffled_rows


@pytest.mark.parametrize("min_support", [1, 2, 3])
def test_long_pathways_are_mined_without_per_step_shuffles(spark, min_support):
    rng = random.Random(0)
    sequences = [rng.choices(["7", "70", "7+9"], k=60) for _ in range(40)]
    sequences += [sequences[0], sequences[0][:30], sequences[1][:1]]
    histories = [
        (id, list(range(len(steps))), steps) for id, steps in enumerate(sequences)
    ]
    cohort_entries = [
        (day, id, day, id % 2) for id in range(len(sequences) + 1) for day in (0, 2, 99)
    ]
    outcomes_by_path = defaultdict(list)
    for concept, id, day, dead in cohort_entries[:-3]:
        for depth in range(1, len(pathway := sequences[id][day:]) + 1):
            outcomes_by_path[concept, ">".join(pathway[:depth]), depth].append(
                (depth == len(pathway), dead)
            )
    expected = [
        (*path, len(rows), *map(sum, zip(*rows)))
        for path, rows in outcomes_by_path.items()
    ]

    tables = (
        spark.createDataFrame(
            cohort_entries, ["concept_id", "person_id", "index_date", "dead"]
        ),
        spark.createDataFrame(histories, ["person_id", "onsets", "steps"]),
    )
    actual = []
    shuffled_rows = count_shuffled_rows(
        spark, lambda: actual.extend(table_to_rows(mine_pathways(*tables, min_support)))
    )
    assert sorted(actual) == sorted(path for path in expected if path[3] >= min_support)
    assert shuffled_rows < 4 * len(cohort_entries)
