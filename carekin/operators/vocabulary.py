"""Concepts and concept relationships from the vocabularies used in the graph."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from carekin.operators.joins import lookup_join

# Vocabulary ids of the OMOP data model: SNOMED, LOINC, RxNorm, gender and race.
VOCABULARY_IDS = {
    "diagnosis": 1,
    "observation": 6,
    "medication": 8,
    "gender": 12,
    "race": 13,
}
KINDS_WITH_ANCESTORS = ("diagnosis", "medication", "race")
KINDS_WITH_RELATIONS = ("diagnosis", "observation", "medication", "race")
KINDS_IN_GRAPH = {
    "concept": tuple(VOCABULARY_IDS),
    "concept_ancestor": KINDS_WITH_ANCESTORS,
    "concept_relationship": KINDS_WITH_RELATIONS,
}


def select_concepts(
    concept: DataFrame, kinds: Iterable[str] = VOCABULARY_IDS
) -> DataFrame:
    """Filter concepts to the vocabularies of the given kinds and add a ``kind`` column."""
    when_clauses = " ".join(
        f"WHEN {VOCABULARY_IDS[kind]} THEN '{kind}'" for kind in kinds
    )
    vocabulary_ids = ", ".join(str(VOCABULARY_IDS[kind]) for kind in kinds)
    return concept.filter(f"vocabulary_id IN ({vocabulary_ids})").selectExpr(
        "concept_id",
        "vocabulary_id",
        f"CASE vocabulary_id {when_clauses} END AS kind",
        "concept_name",
        "concept_code",
    )


def ancestor_pairs(
    concept: DataFrame,
    concept_ancestor: DataFrame,
    kinds: Iterable[str] = KINDS_WITH_ANCESTORS,
) -> DataFrame:
    """Return ancestor-descendant pairs within a vocabulary, dropping self-pairs but keeping duplicates."""
    endpoint_cols = ("ancestor_concept_id", "descendant_concept_id")
    pairs = _filter_same_vocabulary(
        concept_ancestor, endpoint_cols, select_concepts(concept, kinds)
    )
    return pairs.select("vocabulary_id", *endpoint_cols)


def named_relations(
    concept: DataFrame, concept_relationship: DataFrame, relationship_type: DataFrame
) -> DataFrame:
    """Return named, directed links within a vocabulary, dropping self-loops but keeping duplicates."""
    endpoint_cols = ("concept_id_1", "concept_id_2")
    links = _filter_same_vocabulary(
        concept_relationship,
        endpoint_cols,
        select_concepts(concept, KINDS_WITH_RELATIONS),
    )
    return lookup_join(links, relationship_type, "relationship_id").selectExpr(
        "vocabulary_id",
        "concept_id_1 AS source_concept_id",
        "concept_id_2 AS dest_concept_id",
        "relationship_name AS relation",
    )


def active_links(
    concept_relationship: DataFrame, relationship_types: DataFrame
) -> DataFrame:
    """Return links of the given types that have not been invalidated, as ``(src, dst)``."""
    links = concept_relationship.filter("invalid_reason IS NULL")
    links = lookup_join(links, relationship_types, "relationship_id", "left_semi")
    return links.selectExpr("concept_id_1 AS src", "concept_id_2 AS dst")


def _filter_same_vocabulary(
    links: DataFrame, endpoint_cols: tuple[str, str], concepts: DataFrame
) -> DataFrame:
    src_concepts, dst_concepts = (
        concepts.selectExpr(f"concept_id AS {column}", "vocabulary_id")
        for column in endpoint_cols
    )
    links = lookup_join(
        links.filter(f"{endpoint_cols[0]} != {endpoint_cols[1]}"),
        src_concepts,
        endpoint_cols[0],
    )
    return lookup_join(
        links, dst_concepts, [endpoint_cols[1], "vocabulary_id"], "left_semi"
    )
