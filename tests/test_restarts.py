"""Idempotency tests for jobs that are interrupted, rerun or given a duplicate delivery."""

from __future__ import annotations

from datetime import date

import pytest

from carekin.plans import updates
from carekin.plans.cohort import cohort_neighbours
from carekin.plans.inputs import Inputs
from carekin.sources.outputs import Output
from tests import odd_tables
from tests.brute_force import group_by_first_column
from tests.comparison import assert_rows_equal, assert_tables_equal, table_to_rows
from tests.odd_tables import row

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


def stop(*_):
    raise InterruptedError


def test_overlapping_and_repeated_deliveries_are_deduplicated(spark, tmp_path):
    def merge_delivery(name: str, *records: tuple):
        tables = {"observation": [row("observation", *record) for record in records]}
        tables |= {
            "condition_occurrence": [row("condition_occurrence", 3, 7, 0, APRIL)],
            "drug_exposure": [],
        }
        return updates.merge_clinical_delivery(
            spark, odd_tables.write(tmp_path / name, tables), tmp_path / "out"
        )

    merge_delivery("first", (1, 7, 600, APRIL), (1, 7, 600, APRIL), (2, 8, 600, APRIL))
    second_delivery = [
        (1, 7, 600, APRIL),
        (2, 8, 600, APRIL),
        (3, 7, 600, MARCH),
        (4, 7, 601, MAY),
        (4, 7, 601, MAY),
    ]
    expected = [
        ("diagnosis", 7, 0, 1, APRIL, APRIL, "unchanged"),
        ("observation", 7, 600, 2, MARCH, APRIL, "updated"),
        ("observation", 7, 601, 1, MAY, MAY, "inserted"),
        ("observation", 8, 600, 1, APRIL, APRIL, "unchanged"),
    ]
    assert_rows_equal(merge_delivery("second", *second_delivery), expected)
    assert_rows_equal(merge_delivery("again", *second_delivery), expected)
    versions = Output(spark, tmp_path / "out").history()
    assert [version.read("changes").count() for version in versions] == [0, 2, 3]


def test_death_notice_merge_is_idempotent_and_quarantines_unknown_patients(
    spark, tmp_path
):
    def merge_delivery(name: str, *notices: tuple):
        tables = {
            "person": [row("person", id) for id in range(1, 5)],
            "death": [row("death", *n) for n in notices],
        }
        return updates.merge_death_notices(
            spark, odd_tables.write(tmp_path / name, tables), tmp_path / "out"
        )

    merge_delivery("first", (1, APRIL), (2, APRIL))
    expected = [(1, 1, MARCH, 2, "confirmed"), (2, 1, APRIL, 1, "unchanged")]
    expected += [(3, 1, MAY, 1, "newly_dead"), (4, 0, None, 0, "unchanged")]
    for name in ("second", "again"):
        assert_rows_equal(
            merge_delivery(name, (1, MARCH), (3, MAY), (3, MAY), (9, MAY)), expected
        )
    unmatched_df = updates.PatientDeaths(spark, tmp_path / "out").unknown_notices()
    assert_rows_equal(unmatched_df.select("person_id", "death_date"), [(9, MAY)])


def test_neighbour_refresh_matches_full_recompute_and_is_idempotent(
    spark, odd, tmp_path
):
    updates.refresh_neighbour_lists(
        spark, odd, tmp_path, records_before=MARCH, as_of_year=2023
    )
    refresh_df = updates.refresh_neighbour_lists(spark, odd, tmp_path)
    assert {status for *_, status in table_to_rows(refresh_df)} == {
        "entered",
        "left",
        "moved",
        "kept",
    }
    rerun_df = updates.refresh_neighbour_lists(spark, odd, tmp_path)
    assert {status for *_, status in table_to_rows(rerun_df)} == {"kept"}
    assert Output(spark, tmp_path).current().read("changes").isEmpty()
    expected = cohort_neighbours(
        spark, odd, Inputs(spark, odd)["cohort_list"], ["Jaccard"]
    )
    assert_tables_equal(
        updates.NeighbourLists(spark, tmp_path).read(), expected.drop("metric")
    )
