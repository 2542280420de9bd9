"""Near-duplicate detection: pairs and clusters of patients with highly similar feature sets.

Identical sets are deduplicated first, so large groups of exact duplicates add no search cost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from carekin.operators.components import connected_components
from carekin.operators.features import deduplicate_sets
from carekin.operators.frames import union_all
from carekin.operators.joins import lookup_join, tiled_join
from carekin.operators.set_join import find_connecting_pairs, pairs_at_least
from carekin.sources.scratch import materialize

PairSearch = Callable[[DataFrame, float], DataFrame]


def find_overlapping_pairs(
    sets: DataFrame, threshold: float, search: PairSearch = pairs_at_least
) -> DataFrame:
    """Return ``(person_id_1, person_id_2, shared, score)`` for Jaccard scores >= ``threshold``.

    Exact duplicates pair with each other and with every duplicate of their matches. These pairs
    belong in the output, but are only expanded in the final join, which is spread over all tasks.
    """
    _validate_threshold(threshold)
    distinct_sets, id_mapping = deduplicate_sets(sets)
    duplicated_ids = (
        id_mapping.filter("person_id != copy_id").select("person_id").distinct()
    )
    self_pairs = distinct_sets.join(duplicated_ids, "person_id").selectExpr(
        "person_id",
        "person_id AS neighbour_id",
        "size(features) AS shared",
        "1D AS score",
    )
    pairs = materialize(
        union_all(
            [self_pairs, search(distinct_sets, threshold).select(*self_pairs.columns)]
        )
    )

    left = materialize(lookup_join(id_mapping, pairs, "person_id"))
    right = id_mapping.selectExpr("person_id AS neighbour_id", "copy_id AS other_id")
    is_unique_pair = expr("person_id != neighbour_id OR copy_id < other_id")
    return tiled_join(left, right, ["neighbour_id"], is_unique_pair).selectExpr(
        "least(copy_id, other_id) AS person_id_1",
        "greatest(copy_id, other_id) AS person_id_2",
        "bigint(shared) AS shared",
        "score",
    )


def find_overlap_components(sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(person_id, component)`` for the connected components of overlapping pairs."""
    _validate_threshold(threshold)
    distinct_sets, id_mapping = deduplicate_sets(sets)
    edges = find_connecting_pairs(distinct_sets, threshold)
    labels = connected_components(edges).withColumnRenamed("vertex", "person_id")
    return lookup_join(id_mapping, labels, "person_id", "left").selectExpr(
        "copy_id AS person_id", "coalesce(component, person_id) AS component"
    )


def _validate_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
