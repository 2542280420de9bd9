"""Encode features as 64-bit keys so that a patient's features fit in one primitive array."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

# The high bits of a key identify its block. One block can hold the age for any 32-bit birth year.
_BLOCK_BITS = 34
_HALF_BLOCK = 1 << _BLOCK_BITS - 1
_DEFAULT_AGE_BLOCK = -445_540_111


def age_decade(year_of_birth: str, as_of_year: int) -> Column:
    """Return the age in ``as_of_year``, truncated toward zero to a multiple of ten."""
    return expr(f"({as_of_year:d}L - {year_of_birth}) div 10 * 10")


@dataclass(frozen=True)
class FeatureKeys:
    """Feature key encoding: concepts use their id, and ages use a block with no concept ids.

    This avoids collisions between ages and concepts without a lookup table or a join.
    """

    age_block: int = _DEFAULT_AGE_BLOCK

    @classmethod
    def avoiding(cls, concept_ids: DataFrame) -> FeatureKeys:
        """Build an encoding that doesn't collide with the single-column ``concept_ids``.

        Ages use the first unused block at or after the default. The default is far below zero, so
        Parquet statistics can usually confirm that it is unused without a scan.
        """
        ids = concept_ids.toDF("id")
        if not ids.filter(cls().is_age("id")).count():
            return cls()
        used_blocks = ids.selectExpr(f"id >> {_BLOCK_BITS} AS block").distinct()
        free_blocks = (
            used_blocks.filter(f"block >= {_DEFAULT_AGE_BLOCK}")
            .selectExpr("block + 1")
            .subtract(used_blocks)
        )
        return cls(free_blocks.toDF("block").agg(F.min("block")).first()[0])

    def is_age(self, key: str) -> Column:
        return col(key).between(
            self._age_zero - _HALF_BLOCK, self._age_zero + _HALF_BLOCK - 1
        )

    def key(self, feature_type: str, feature_id: str) -> Column:
        """Encode an 'age' or 'concept' feature as a key."""
        return expr(f"{feature_id} + if({feature_type} = 'age', {self._age_zero}L, 0)")

    def decoded(self, key: str, prefix: str = "feature") -> list[Column]:
        """Decode a key into the columns ``<prefix>_type`` and ``<prefix>_id``."""
        feature_type = when(self.is_age(key), "age").otherwise("concept")
        feature_id = col(key) - when(self.is_age(key), self._age_zero).otherwise(0)
        return [feature_type.alias(f"{prefix}_type"), feature_id.alias(f"{prefix}_id")]

    def described(self, df: DataFrame) -> DataFrame:
        """Prepend the source-independent type and id columns decoded from ``feature``."""
        return df.select(*self.decoded("feature"), "*")

    def keyed(self, df: DataFrame) -> DataFrame:
        """Replace ``feature_type`` and ``feature_id`` with the encoded ``feature`` key."""
        decoded_columns = "feature_type", "feature_id"
        return df.withColumn("feature", self.key(*decoded_columns)).drop(
            *decoded_columns
        )

    @property
    def _age_zero(self) -> int:
        return (self.age_block << _BLOCK_BITS) + _HALF_BLOCK
