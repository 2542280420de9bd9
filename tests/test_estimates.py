"""Tests for jobs whose results are checked within a tolerance: sketches, resampling and matching."""

from __future__ import annotations

import numpy as np
import pytest

from carekin.plans import concepts, evaluation
from carekin.plans.evaluation_sql import PREDICTION_LINES_PARSE
from carekin.plans.inputs_sql import RECORDS, build_statement
from tests import brute_force, odd_tables
from tests.comparison import assert_rows_equal, table_to_rows
from tests.odd_tables import row


def test_concept_reach_is_close_to_exact_distinct_count(spark, larger_population):
    counts_sql = """SELECT domain, concept_id, coalesce(CAST(year(start_date) AS VARCHAR), 'all'),
                       count(*), count(DISTINCT person_id)
                FROM records GROUP BY domain, concept_id, ROLLUP (year(start_date))"""
    expected = sorted(larger_population.sql(build_statement(RECORDS, counts_sql)))
    actual = sorted(
        table_to_rows(concepts.concept_reach_approx(spark, larger_population.folder))
    )
    assert [entry[:4] for entry in actual] == [entry[:4] for entry in expected]
    assert all(
        abs(approx[4] - exact[4]) <= 0.05 * exact[4]
        for approx, exact in zip(actual, expected)
    )


def test_high_cardinality_reach_is_accurate_and_ignores_order_and_duplicates(
    spark, tmp_path
):
    unique_rows = [row("observation") | {"person_id": 7 * n} for n in range(20_000)]
    estimates = set()
    for name, rows in {
        "once": unique_rows,
        "twice": unique_rows[::-1] + unique_rows,
    }.items():
        tables = {"observation": rows, "condition_occurrence": [], "drug_exposure": []}
        reach_df = concepts.concept_reach_approx(
            spark, odd_tables.write(tmp_path / name, tables)
        )
        estimates |= {person_count for *_, person_count in table_to_rows(reach_df)}
    assert list(estimates) == [pytest.approx(20_000, rel=0.04)]


def test_auc_interval_matches_reference_bootstrap(spark, odd_population):
    parsed_lines = odd_population.sql(PREDICTION_LINES_PARSE)
    predictions_by_run = brute_force.group_by_first_column(
        (run, label, score)
        for run, _, status, label, score in parsed_lines
        if status == "ok"
    )
    actual = table_to_rows(
        evaluation.prediction_auc_interval(spark, odd_population.folder)
    )
    assert {run for run, *_ in actual} == {"ward", "Ward", "one score", "upside down"}
    assert_rows_equal(
        evaluation.prediction_auc_interval(spark, odd_population.folder), actual
    )
    rng = np.random.default_rng(1)
    for run, auc, low, high in actual:
        labels, scores = map(np.array, zip(*predictions_by_run[run]))
        strata = scores[labels == 0], scores[labels == 1]
        resamples = (
            np.concatenate([rng.choice(stratum, len(stratum)) for stratum in strata])
            for _ in range(2000)
        )
        percentiles = np.percentile(
            [brute_force.auc(labels, resample) for resample in resamples],
            [1, 5, 95, 99],
        )
        assert auc == pytest.approx(brute_force.auc(labels, scores))
        assert (
            percentiles[0] <= low <= percentiles[1]
            and percentiles[2] <= high <= percentiles[3]
        )
