"""Worked example with four synthetic patients and hand-calculated expected values."""

from __future__ import annotations

import math

import pytest

from carekin.plans import evaluation
from tests.comparison import assert_rows_equal
from tests.odd_tables import build, row, write


@pytest.fixture(scope="module")
def clinic(tmp_path_factory) -> str:
    """Write the four-patient dataset and return its directory.

    Feature sets by person ID:
    1 {F, white, 70, flu, gout}; 2 {F, white, 70}; 3 {M, 0, 70, flu}; 4 {M, 0, -10}.
    """
    patients = [
        (1, 11, 1950, 21),
        (2, 11, 1954, 21),
        (3, 12, 1945, None),
        (4, 12, 2039, 0),
    ]
    concepts = [
        (11, "F", 12),
        (12, "M", 12),
        (21, "white", 13),
        (70, "flu", 1),
        (71, "gout", 1),
    ]
    diagnoses = [(1, 70), (1, 70), (1, 71), (3, 70), (3, 0)]
    tables = dict.fromkeys(build(), []) | {
        "person": [
            row("person", *values, race_concept_id=race) for *values, race in patients
        ],
        "death": [row("death", 3), row("death", 3), row("death", 1)],
        "concept": [
            row("concept", id, name, vocabulary_id=v) for id, name, v in concepts
        ],
        "condition_occurrence": [
            row("condition_occurrence", n, *d) for n, d in enumerate(diagnoses)
        ],
    }
    return write(tmp_path_factory.mktemp("clinic"), tables)


def test_computes_roc_and_auc_from_prediction_file(spark, tmp_path):
    (tmp_path / "night run.txt").write_text(
        "(1,0.9)\n(0,0.5)\r\n(1,5E-1)\n(0,0.1)\n(1,NaN)\n"
    )
    assert_rows_equal(
        evaluation.prediction_file_auc(spark, lines=tmp_path),
        [("night run", 2, 2, 1, 3.5 / 4)],
    )
    roc_df = evaluation.prediction_file_roc(spark, lines=tmp_path).select(
        "point_no", "fpr", "tpr"
    )
    assert_rows_equal(
        roc_df, [(0, 0.0, 0.0), (1, 0.0, 0.5), (2, 0.5, 1.0), (3, 1.0, 1.0)]
    )
