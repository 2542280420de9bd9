"""Top-k ranking of the matches returned by a feature set similarity search.

A match is ``(measure_no, person_id, neighbour_id, shared, size, neighbour_size)``, where
``measure_no`` is an index into the search's list of measures.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, lit

from carekin.functions.measures import (
    SET_MEASURES,
    validate_measures,
    round_to_nine_digits,
    set_order,
    set_score,
)
from carekin.operators.ranking import top_per_group

OVERLAP_COLUMNS = ("shared", "size", "neighbour_size")


@dataclass(frozen=True)
class Ranking:
    """Selects the top ``k`` matches per patient and measure, breaking ties by lowest id.

    Unweighted scores are compared exactly, and weighted scores to nine significant digits.
    """

    measures: Sequence[str]
    k: int
    weighted: bool = False

    def __post_init__(self) -> None:
        validate_measures(self.measures, SET_MEASURES)
        if self.k < 1:
            raise ValueError(
                f"the number of neighbours must be at least 1, not {self.k}"
            )

    def with_room_for_self(self) -> Ranking:
        """Return a copy that keeps ``k + 1`` matches, as searches don't exclude self-matches."""
        return replace(self, k=self.k + 1)

    def best(self, matches: DataFrame) -> DataFrame:
        """Return the top ``k`` matches with ``score`` and ``rank`` columns added."""
        scored = matches.withColumn("score", self._per_measure(set_score))
        sort_key = (
            round_to_nine_digits("score")
            if self.weighted
            else self._per_measure(set_order)
        )
        group_keys = ["person_id", "measure_no"]
        return top_per_group(
            scored, group_keys, [sort_key.desc(), "neighbour_id"], self.k
        )

    def lists(self, matches: DataFrame) -> DataFrame:
        """Return ``(metric, person_id, rank, neighbour_id, shared, score)``, minus self-matches."""
        metric = get(lit(list(self.measures)), "measure_no").alias("metric")
        neighbours = self.best(matches.filter("person_id != neighbour_id"))
        shared = col("shared").cast("double" if self.weighted else "bigint")
        return neighbours.select(
            metric, "person_id", "rank", "neighbour_id", shared, "score"
        )

    def lists_of_one(self, person_id: int, size: int, overlaps: DataFrame) -> DataFrame:
        """Return ``lists`` for a single query set of ``size`` features.

        ``overlaps`` holds each candidate's id, overlap with the query and set size, in that order.
        """
        candidates = overlaps.toDF("neighbour_id", "shared", "neighbour_size").filter(
            "shared > 0"
        )
        measure_expr = f"explode(sequence(0, {len(self.measures) - 1})) AS measure_no"
        return self.lists(
            candidates.selectExpr(
                "*", f"{person_id}L person_id", f"{size} size", measure_expr
            )
        )

    def _per_measure(self, formula: Callable[..., Column]) -> Column:
        values = [formula(measure, *OVERLAP_COLUMNS) for measure in self.measures]
        return get(array(*values), "measure_no")
