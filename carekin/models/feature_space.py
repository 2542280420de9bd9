"""Feature sets as vectors, and products with matrices that are tables with one row per feature."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from carekin.operators.features import (
    SetTable,
    count_patients_per_feature,
    explode_features,
)
from carekin.operators.joins import lookup_join
from carekin.operators.kernels import products
from carekin.operators.ranking import with_row_numbers
from carekin.sources.scratch import materialize

_ENTRIES_PER_PARTITION = 2_000_000
MIN_PARTITIONS = 8
# Terms are rounded to this many binary places, so that equal sets get equal sums in any order.
_FIXED_POINT_SCALE = f"{2**40}D"


@dataclass(frozen=True)
class FeatureSpace:
    """A stored table ``(feature, holders, position)`` that numbers the features for training."""

    features: DataFrame
    size: int

    @classmethod
    def of(cls, sets: DataFrame) -> FeatureSpace:
        numbered = with_row_numbers(
            count_patients_per_feature(sets), [], ["feature"], "place"
        )
        numbered = materialize(
            numbered.selectExpr("feature", "holders", "int(place - 1) position")
        )
        return cls(numbered, numbered.count())

    def table(self, **columns: np.ndarray) -> DataFrame:
        """What was learned by position, as a row per feature; a matrix gives arrays."""
        arrays = {
            n: products.to_list_array(v) if v.ndim > 1 else v
            for n, v in columns.items()
        }
        learned = pa.table({"position": np.arange(self.size, dtype=np.int32), **arrays})
        learned = self.features.sparkSession.createDataFrame(learned)
        return self.features.join(learned, "position").drop("position")

    def indexed(self, sets: SetTable, min_partitions: int = 1) -> DataFrame:
        """The sets with the ``indices`` of their features, which are their positions in order.

        Partitions and their order follow from the data alone, so that training gives the same
        model however the source's rows lie and however large the cluster is.
        """
        others = [name for name in sets.frame.columns if name != "features"]
        partitions = max(
            math.ceil(sets.entries / _ENTRIES_PER_PARTITION), min_partitions
        )
        return (
            lookup_join(
                explode_features(sets.frame),
                self.features.drop("holders"),
                "feature",
                "left",
            )
            .repartition(partitions, "person_id")
            .groupBy(*others)
            .agg(expr("sort_array(collect_list(position)) AS indices"))
            .sortWithinPartitions("person_id")
        )

    def vectors(self, sets: SetTable, unit_length: bool = False) -> DataFrame:
        """``indexed`` as a sparse MLlib ``vector`` of ones, scaled down if ``unit_length``."""
        value = "1 / sqrt(greatest(size(indices), 1))" if unit_length else "1D"
        # SQL has no constructor for sparse vectors, but it reads one from JSON inside the JVM.
        parts = f"""named_struct('type', 0, 'size', {self.size}, 'indices', indices,
                                 'values', array_repeat({value}, size(indices)))"""
        text = expr(f"to_json(struct({parts} AS vector))")
        vector = from_json(text, StructType().add("vector", VectorUDT()))["vector"]
        return (
            self.indexed(sets, MIN_PARTITIONS)
            .withColumn("vector", vector)
            .drop("indices")
        )


def multiply_by_matrix(
    sets: DataFrame, matrix: DataFrame, column: str, width: int
) -> DataFrame:
    """Give each set the sum of its features' arrays in ``column``; unknown ones add nothing."""
    held = explode_features(sets.select("person_id", "features"))
    terms = lookup_join(held, matrix.select("feature", column), "feature", "left")
    rounded = f"rint({column}[{{}}] * {_FIXED_POINT_SCALE}) / {_FIXED_POINT_SCALE}"
    sums = terms.groupBy("person_id").agg(
        _elementwise_sum(rounded, width).alias(column)
    )
    return sets.join(sums, "person_id")


def totals(sets: DataFrame, column: str, width: int) -> DataFrame:
    """Per ``feature``, the sum of the arrays in ``column`` over the sets that hold it."""
    by_feature = explode_features(sets.select("features", column)).groupBy("feature")
    return by_feature.agg(_elementwise_sum(f"{column}[{{}}]", width).alias(column))


def _elementwise_sum(term: str, width: int) -> Column:
    return expr(
        f"array({', '.join(f'nvl(sum({term.format(n)}), 0)' for n in range(width))})"
    )
