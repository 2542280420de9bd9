"""Patient feature sets: the concepts and age decade that each patient links to in the graph."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, expr, sort_array

from carekin.functions.features import FeatureKeys
from carekin.operators.frames import union_all
from carekin.operators.joins import fits_broadcast, lookup_join
from carekin.operators.patients import filter_listed_patients
from carekin.operators.ranking import top_per_group
from carekin.sources.scratch import materialize

# Concept 0 is the placeholder for all unmapped codes.
IS_MAPPED_CONDITION = "concept_id != 0"


def demographic_links(patients: DataFrame) -> DataFrame:
    """Return three ``(person_id, link_type, feature_type, feature_id)`` rows per patient."""
    return patients.selectExpr(
        "person_id",
        """stack(3, 'gender', 'concept', gender_concept_id,
                    'race', 'concept', race_concept_id,
                    'age', 'age', bigint(age_decade)) AS (link_type, feature_type, feature_id)""",
    )


def clinical_links(records: DataFrame) -> DataFrame:
    """Return one ``(person_id, link_type, feature_type, feature_id)`` row per clinical record."""
    return records.selectExpr(
        "person_id",
        "domain AS link_type",
        "'concept' AS feature_type",
        "concept_id AS feature_id",
    )


def patient_links(patients: DataFrame, records: DataFrame) -> DataFrame:
    """Return all person-to-feature links, including duplicates and unknown persons."""
    return union_all([demographic_links(patients), clinical_links(records)])


def prefilter_records(records: DataFrame, patients: DataFrame) -> DataFrame:
    """Filter ``records`` to ``patients`` during the scan, if their ids fit in a broadcast.

    This is only an optimization: ``build_feature_sets`` drops the other persons either way.
    """
    patient_ids = patients.select("person_id")
    if not fits_broadcast(patient_ids):
        return records
    return records.join(broadcast(patient_ids), "person_id", "left_semi")


def build_feature_sets(
    links: DataFrame, keys: FeatureKeys, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Collect each patient's distinct ``features`` in a single shuffle.

    Links are deduplicated map-side, so a patient with a huge record only shuffles their distinct
    concepts. Only known patients have an age link, which avoids a join to drop unknown persons.
    If ``columns`` is given, each named column instead holds the features matching its condition.
    """
    set_aggs = _conditional_collect_sets("feature", columns or {"features": "true"})
    is_known = expr("bool_or(link_type = 'age') AS known")
    return (
        keys.keyed(links)
        .groupBy("person_id")
        .agg(*set_aggs, is_known)
        .filter("known")
        .drop("known")
    )


def concept_sets(
    person: DataFrame, records: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Return one row per patient with records, with a concept set per condition in ``columns``.

    Unknown persons are dropped after the aggregation, when the join key is unique.
    """
    sets = records.groupBy("person_id").agg(
        *_conditional_collect_sets("concept_id", columns)
    )
    return sets.join(person.select("person_id"), "person_id")


def _conditional_collect_sets(
    value_col: str, conditions: Mapping[str, str]
) -> list[Column]:
    return [
        expr(f"collect_set(if({condition}, {value_col}, NULL))").alias(name)
        for name, condition in conditions.items()
    ]


def explode_features(sets: DataFrame) -> DataFrame:
    """Explode ``features`` to one ``feature`` per row, keeping the other columns."""
    return sets.withColumn("feature", explode("features")).drop("features")


def set_size(sets: DataFrame) -> str:
    """Return a SQL expression for a set's size: its total weight if weighted, else its length."""
    if "weights" in sets.columns:
        return "aggregate(weights, 0D, (total, weight) -> total + weight)"
    return "double(size(features))"


def count_patients_per_feature(sets: DataFrame) -> DataFrame:
    """Count the patients with each feature, as ``(feature, holders)``."""
    return explode_features(sets).groupBy("feature").agg(expr("count(*) AS holders"))


def deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical sets, keeping the lowest ``person_id`` as the canonical id.

    Returns the distinct sets and a ``(person_id, copy_id)`` mapping from each canonical id to
    every patient with that set, including itself.
    """
    keyed_sets = sets.withColumn("content", sort_array("features"))
    distinct_sets = materialize(
        top_per_group(keyed_sets, ["content"], ["person_id"], 1)[sets.columns]
    )
    canonical_ids = distinct_sets.selectExpr(
        "sort_array(features) AS content", "person_id"
    )
    all_ids = sets.selectExpr("sort_array(features) AS content", "person_id AS copy_id")
    return distinct_sets, materialize(
        lookup_join(all_ids, canonical_ids, "content").drop("content")
    )


@dataclass(frozen=True)
class SetTable:
    """Stored, non-empty sets ``(person_id, features)``, measured for a search to size its blocks.

    An optional array ``weights`` runs parallel to ``features``. A feature's weight is positive and
    the same in every set; sizes and overlaps are then sums of weights instead of counts.
    """

    frame: DataFrame
    count: int
    entries: int
    longest: int

    @classmethod
    def store(cls, sets: DataFrame) -> SetTable:
        return cls.measure(materialize(sets))

    @classmethod
    def measure(cls, sets: DataFrame) -> SetTable:
        """Compute statistics without materializing, for sets that are already cheap to re-read."""
        non_empty = sets.filter("size(features) > 0")
        stats = non_empty.selectExpr(
            "count(*)", "sum(size(features))", "max(size(features))"
        ).first()
        return cls(non_empty, *(value or 0 for value in stats))

    def only(self, patients: DataFrame) -> SetTable:
        """Filter the sets to the patients listed in ``patients``."""
        return SetTable.store(filter_listed_patients(self.frame, patients))

    @property
    def weighted(self) -> bool:
        return "weights" in self.frame.columns
