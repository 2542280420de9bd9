"""Shared job inputs derived from a source's tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from datetime import date
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from carekin.functions.features import FeatureKeys
from carekin.operators import features, graph, vocabulary
from carekin.operators.feature_index import FeatureIndex
from carekin.operators.frames import union_all
from carekin.operators.patients import (
    DOMAINS,
    Domain,
    normalize_records,
    demographics,
    filter_listed_patients,
    with_death_flag,
)
from carekin.operators.walks import WalkGraph
from carekin.sources.outputs import Version
from carekin.sources.schemas import MissingTableError, SourceError
from carekin.sources.tables import FolderSource, Source, as_source
from carekin.sources.text_files import read_study_list

# Compute ages from a fixed reference year, not the current date, so that reruns are reproducible.
AS_OF_YEAR = 2024

FEATURE_TABLES = ("person", *(domain.table for domain in DOMAINS))
PATIENT_TABLES = (*FEATURE_TABLES, "death")
GRAPH_TABLES = ("vertices", "edges", "feature_sets", "links", "postings")
_CONCEPT_COLUMNS = {
    "person": ["gender_concept_id", "race_concept_id"],
    "condition_occurrence": ["condition_concept_id"],
    "drug_exposure": ["drug_concept_id"],
    "observation": ["observation_concept_id"],
    "concept": ["concept_id"],
}

# A DataFrame with person_id, a path to a text file with one id per line, or None for cohort_list.
StudyList = DataFrame | str | None


class Inputs:
    """Lazily evaluated views of a source. No data is read until a job uses one of them.

    If the source contains a stored graph or its transition weights, then edges, feature sets and
    walks are loaded from those and the clinical tables aren't needed. In that case, ages keep the
    values they had when the graph was built.
    With ``drop_unmapped``, concept 0 is excluded from all feature sets and edges.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        as_of_year: int = AS_OF_YEAR,
        drop_unmapped: bool = False,
    ):
        self.spark = spark
        self.source = as_source(source)
        self.as_of_year = as_of_year
        self.drop_unmapped = drop_unmapped
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        self.require([table])
        return self._tables[table]

    def require(self, tables: Iterable[str]) -> None:
        """Open the tables eagerly so that a job fails fast on a missing table or column."""
        for table in tables:
            if table not in self._tables:
                try:
                    self._tables[table] = self.source.read(self.spark, table)
                except MissingTableError:
                    if table not in self._known_from_graph:
                        raise
                    self._tables[table] = self._known_from_graph[table]

    def require_graph(self) -> None:
        """Check that the source has a complete stored graph, for jobs that read only the graph."""
        if missing := [name for name in GRAPH_TABLES if name not in self._graph]:
            raise MissingTableError(
                f"the source holds no complete graph: {missing[0]} is missing"
            )

    @cached_property
    def _graph(self) -> dict[str, Version]:
        return self.source.stored(self.spark, [*GRAPH_TABLES, "transitions"])

    def _stored(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._graph[name].read(name)
        return self._tables[name]

    @cached_property
    def keys(self) -> FeatureKeys:
        """The stored graph's feature keys, falling back to keys derived from the source tables."""
        if "links" in self._graph:
            return FeatureKeys(**self._graph["links"].read_facts("keys"))
        if "transitions" in self._graph:
            return FeatureKeys.avoiding(self._stored("transitions").select("dst_id"))
        tables = tuple(filter(self._has, _CONCEPT_COLUMNS))
        if isinstance(self.source, FolderSource):
            return _cached_feature_keys(
                self.spark, self.source, tables, self.signature(tables)
            )
        return _derive_feature_keys(self, tables)

    def _has(self, table: str) -> bool:
        try:
            self.require([table])
        except SourceError:
            return False
        return True

    @cached_property
    def index(self) -> FeatureIndex | None:
        """The inverted index of ``feature_sets``, if the source has one."""
        can_use_index = "postings" in self._graph and not self.drop_unmapped
        return FeatureIndex(self._graph["postings"]) if can_use_index else None

    @cached_property
    def _known_from_graph(self) -> dict[str, DataFrame]:
        if "vertices" in self._graph:
            return graph.reconstruct_source_tables(self._stored("vertices"))
        if "transitions" in self._graph:
            age_transitions = self._stored("transitions").filter("dst_type = 'age'")
            return {"person": age_transitions.selectExpr("src_id AS person_id")}
        return {}

    def signature(self, tables: Iterable[str]) -> tuple:
        """Return the cache key for a stage built from the given tables."""
        return self.as_of_year, *(
            self.source.signature(self.spark, table) for table in tables
        )

    @cached_property
    def patients(self) -> DataFrame:
        """All patients with their demographics, or only their ids if derived from a graph."""
        person = self["person"]
        return (
            person
            if person.columns == ["person_id"]
            else demographics(person, self.as_of_year)
        )

    def outcomes(self) -> DataFrame:
        """Return ``(person_id, dead)`` for every patient."""
        return with_death_flag(self["person"].select("person_id"), self["death"])

    def members(self, study_list: StudyList = None) -> DataFrame:
        """Return the distinct patients on a study list."""
        if study_list is None:
            study_list = self["cohort_list"]
        elif not isinstance(study_list, DataFrame):
            study_list = read_study_list(self.spark, str(study_list))
        return filter_listed_patients(self.patients, study_list)

    def query_id(self, person_id: int | str | None) -> int:
        """Parse the query patient's id, defaulting to the lowest ``person_id``."""
        if person_id is None:
            person_id = (
                self["person"].selectExpr("coalesce(min(person_id), 0)").first()[0]
            )
        return parse_person_id(person_id)

    def query_patient(self, person_id: int | str | None) -> DataFrame:
        """Return the patient row matching ``query_id``, or an empty DataFrame if not found."""
        return self.patients.filter(f"person_id = {self.query_id(person_id)}L")

    def records(self, domains: Iterable[Domain] = DOMAINS) -> DataFrame:
        """Union the given clinical tables (all three by default) under a common schema."""
        return union_all(
            normalize_records(self[domain.table], domain) for domain in domains
        )

    def feature_sets(
        self,
        patients: DataFrame | None = None,
        before: date | None = None,
        columns: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Return feature sets, optionally limited to ``patients`` or records ``before`` a date."""
        if "feature_sets" in self._graph and before is None and columns is None:
            stored_sets = self._stored("feature_sets")
            if self.drop_unmapped:
                stored_sets = stored_sets.withColumn(
                    "features", expr("array_remove(features, 0L)")
                )
            return (
                stored_sets
                if patients is None
                else filter_listed_patients(stored_sets, patients)
            )
        records = self.records()
        if before is not None:
            records = records.filter(col("start_date") < before)
        if patients is None:
            patients = self.patients
        else:
            records = features.prefilter_records(records, patients)
        links = self._wanted(features.patient_links(patients, records))
        return features.build_feature_sets(links, self.keys, columns)

    def feature_names(self) -> DataFrame:
        """Return ``(feature, facet, name)`` for feature vertices with a kind, used as the facet."""
        key = self.keys.key(*graph.VERTEX_KEY)
        named_features = graph.named_feature_vertices(self["concept"]).select(
            key, "kind", "name"
        )
        return named_features.toDF("feature", "facet", "name")

    def member_sets(self, study_list: StudyList = None) -> features.SetTable:
        return features.SetTable.store(self.feature_sets(self.members(study_list)))

    def concept_sets(self, domains: Iterable[Domain], **columns: str) -> DataFrame:
        """Collect each patient's distinct concepts in ``domains``, one column per predicate."""
        return features.concept_sets(self["person"], self.records(domains), columns)

    def links(self) -> DataFrame:
        if "edges" in self._graph:
            return self._wanted(graph.split_edges(self._stored("edges"))[0])
        return self._wanted(features.patient_links(self.patients, self.records()))

    def _wanted(self, links: DataFrame) -> DataFrame:
        is_mapped = "feature_id != 0 OR feature_type = 'age'"
        return links.filter(is_mapped) if self.drop_unmapped else links

    def ancestors(self) -> DataFrame:
        pairs = self._concept_links("concept_ancestor")
        return vocabulary.ancestor_pairs(self["concept"], pairs)

    def relations(self) -> DataFrame:
        links = self._concept_links("concept_relationship")
        return vocabulary.named_relations(
            self["concept"], links, self["relationship_type"]
        )

    def _concept_links(self, table: str) -> DataFrame:
        vocab_ids = [
            vocabulary.VOCABULARY_IDS[kind] for kind in vocabulary.KINDS_IN_GRAPH[table]
        ]
        return self.source.read(self.spark, table, vocabularies=vocab_ids)

    def concept_edges(self) -> DataFrame:
        if "edges" in self._graph:
            _, edges = graph.split_edges(self._stored("edges"))
        else:
            edges = graph.concept_edges(self.ancestors(), self.relations())
        return (
            edges.filter("src_id != 0 AND dst_id != 0") if self.drop_unmapped else edges
        )

    def edges(self) -> DataFrame:
        return graph.edges(self.links(), self.concept_edges())

    def recorded_vertices(self) -> DataFrame:
        return graph.recorded_vertices(self.patients, self["concept"])

    def walk_graph(self) -> WalkGraph:
        if "links" in self._graph and not self.drop_unmapped:
            return WalkGraph.read(self._graph["links"], self.keys)
        if "transitions" in self._graph:
            transitions = self._stored("transitions")
            for endpoint in ("src", "dst") if self.drop_unmapped else ():
                transitions = transitions.filter(
                    f"{endpoint}_id != 0 OR {endpoint}_type != 'concept'"
                )
            return WalkGraph.from_transitions(transitions, self.keys)
        return WalkGraph.build(self.links(), self.concept_edges(), self.keys)


def _derive_feature_keys(inputs: Inputs, tables: Iterable[str]) -> FeatureKeys:
    id_dfs = (
        inputs[table].select(name)
        for table in tables
        for name in _CONCEPT_COLUMNS[table]
    )
    return FeatureKeys.avoiding(union_all(df.toDF("id") for df in id_dfs))


@lru_cache(maxsize=64)
def _cached_feature_keys(
    spark: SparkSession, source: FolderSource, tables: tuple[str, ...], signature: tuple
) -> FeatureKeys:
    """Derive the feature keys, cached by file signature because doing so runs a Spark job."""
    return _derive_feature_keys(Inputs(spark, source), tables)


def parse_person_id(value: int | str) -> int:
    if not re.fullmatch(r"-?[0-9]+", str(value)) or not -(2**63) <= int(value) < 2**63:
        raise ValueError(f"a patient id is a whole number of 64 bits, not {value!r}")
    return int(value)
