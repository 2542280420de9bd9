"""Outcome estimates from the known outcomes of a patient's neighbours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carekin.operators.joins import lookup_join


def add_mortality_votes(
    subjects: DataFrame,
    neighbours: DataFrame,
    deceased: DataFrame,
    join_keys: Sequence[str] = ("person_id",),
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Add ``neighbours``, ``dead_neighbours`` and their ratio ``probability`` to each subject.

    Subjects are joined to ``neighbours`` on ``join_keys``. ``deceased`` lists deceased patients by
    ``person_id`` and may contain duplicates. A subject without neighbours has a null probability.
    ``extra_aggs`` are additional SQL aggregate expressions over a subject's neighbours.
    """
    death_flags = (
        deceased.selectExpr("person_id AS neighbour_id")
        .distinct()
        .selectExpr("*", "1 AS died")
    )
    neighbour_outcomes = lookup_join(
        neighbours, death_flags, "neighbour_id", "left", costly=True
    )
    vote_counts = neighbour_outcomes.groupBy(*join_keys).agg(
        expr("int(count(*)) AS neighbours"),
        expr("int(count(died)) AS dead_neighbours"),
        *map(expr, extra_aggs),
    )
    return (
        subjects.join(vote_counts, list(join_keys), "left")
        .withColumn("probability", expr("dead_neighbours / neighbours"))
        .fillna(0, ["neighbours", "dead_neighbours"])
    )
