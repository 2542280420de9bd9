"""The property graph of patients, ages and concepts, as a vertex table and an edge table.

Vertices have a composite key of type and id, since the same id can refer to a person, a concept
and an age. The builders take two inputs: ``links`` between persons and features (see
``features.patient_links``) and ``concept_edges`` within the vocabularies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from carekin.functions.features import FeatureKeys
from carekin.operators.components import connected_components
from carekin.operators.features import explode_features
from carekin.operators.frames import union_all
from carekin.operators.joins import lookup_join
from carekin.operators.vocabulary import VOCABULARY_IDS, select_concepts
from carekin.sources.scratch import materialize

NAMED_DECADES = range(10, 101, 10)
DANGLING = "dangling"
VERTEX_KINDS = ("patient", "age", *VOCABULARY_IDS, DANGLING)
EDGE_TYPES = ("age", *VOCABULARY_IDS, "ancestor", "relation")
VERTEX_KEY = ["vertex_type", "vertex_id"]
SRC_KEY = ["src_type", "src_id"]
DST_KEY = ["dst_type", "dst_id"]


def concept_edges(ancestors: DataFrame, relations: DataFrame) -> DataFrame:
    """Build the concept edges as ``(src_id, dst_id, relation, edge_type)``.

    Ancestor pairs are emitted in both directions; relations keep their stored direction.
    """
    hierarchy_edges = ancestors.selectExpr(
        """stack(2, descendant_concept_id, ancestor_concept_id, 'IS-A',
                    ancestor_concept_id, descendant_concept_id, 'CHILD')
           AS (src_id, dst_id, relation)""",
        "'ancestor' AS edge_type",
    )
    relation_edges = relations.selectExpr(
        "source_concept_id AS src_id",
        "dest_concept_id AS dst_id",
        "relation",
        "'relation' AS edge_type",
    )
    return union_all([hierarchy_edges, relation_edges])


def edges(links: DataFrame, concept_edges: DataFrame) -> DataFrame:
    """Build all directed edges, including parallel ones, with one scan per table and no shuffle."""
    link_edges = links.selectExpr(
        """stack(2, 'patient', person_id, feature_type, feature_id,
                    feature_type, feature_id, 'patient', person_id)
           AS (src_type, src_id, dst_type, dst_id)""",
        "link_type AS edge_type",
        "CASE WHEN link_type IN ('gender', 'race', 'age') THEN 'BELONGS' END AS relation",
    )
    typed_edges = concept_edges.selectExpr(
        "*", "'concept' AS src_type", "'concept' AS dst_type"
    )
    return union_all([link_edges, typed_edges])


def split_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stored edge table back into ``links`` and ``concept_edges``."""
    links = edges.filter("src_type = 'patient'").selectExpr(
        "src_id AS person_id",
        "edge_type AS link_type",
        "dst_type AS feature_type",
        "dst_id AS feature_id",
    )
    vocab_edges = edges.filter("src_type = 'concept' AND dst_type = 'concept'")
    return links, vocab_edges.drop("src_type", "dst_type")


def reconstruct_source_tables(vertices: DataFrame) -> dict[str, DataFrame]:
    """Rebuild partial ``person``, ``death`` and ``concept`` tables from the stored vertices."""
    patients = vertices.filter("kind = 'patient'").selectExpr(
        "vertex_id AS person_id", "dead"
    )
    cases = " ".join(
        f"WHEN '{kind}' THEN {vocab_id}" for kind, vocab_id in VOCABULARY_IDS.items()
    )
    concepts = vertices.filter(col("kind").isin(*VOCABULARY_IDS)).selectExpr(
        "vertex_id AS concept_id",
        "name AS concept_name",
        f"CASE kind {cases} END AS vocabulary_id",
        "string(NULL) AS concept_code",
    )
    deaths = patients.filter("dead = 1")
    return {
        "person": patients.drop("dead"),
        "death": deaths.drop("dead"),
        "concept": concepts,
    }


def named_feature_vertices(concept: DataFrame) -> DataFrame:
    """Return the age and concept vertices that have a ``kind`` and a ``name``."""
    decades = concept.sparkSession.range(NAMED_DECADES.start, NAMED_DECADES.stop, 10, 1)
    ages = decades.selectExpr(
        "'age' AS vertex_type", "id AS vertex_id", "'age' AS kind", "string(id) AS name"
    )
    concepts = select_concepts(concept).selectExpr(
        "'concept' AS vertex_type",
        "concept_id AS vertex_id",
        "kind",
        "concept_name AS name",
    )
    return union_all([ages, concepts])


def recorded_vertices(patients: DataFrame, concept: DataFrame) -> DataFrame:
    """Return the patient and named feature vertices, keeping the ``dead`` column if present."""
    dead_expr = "dead" if "dead" in patients.columns else "int(NULL) AS dead"
    patient_vertices = patients.selectExpr(
        "'patient' AS vertex_type",
        "person_id AS vertex_id",
        "'patient' AS kind",
        dead_expr,
    )
    return union_all([named_feature_vertices(concept), patient_vertices])


def vertices(known_vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Return the known vertices plus any dangling link endpoints, which get a null ``kind``.

    Concept edges stay within the named vocabularies, so they add no new endpoints.
    """
    endpoints = links.selectExpr(
        "stack(2, 'patient', person_id, feature_type, feature_id) AS (vertex_type, vertex_id)"
    )
    return known_vertices.join(endpoints.distinct(), VERTEX_KEY, "full")


def degrees(
    known_vertices: DataFrame, links: DataFrame, concept_edges: DataFrame
) -> DataFrame:
    """Compute ``out_degree``, ``in_degree`` and distinct ``out_neighbours`` for every vertex."""
    metric_cols = ["out_degree", "in_degree", "out_neighbours"]
    endpoints = _merged(links, concept_edges).selectExpr(
        """stack(2, src_type, src_id, edges, if(two_way, edges, 0), 1L,
                    dst_type, dst_id, if(two_way, edges, 0), edges, bigint(two_way))"""
    )
    by_vertex = endpoints.toDF(*VERTEX_KEY, *metric_cols).groupBy(*VERTEX_KEY)
    totals = by_vertex.agg(*(F.sum(name).alias(name) for name in metric_cols))
    return (
        known_vertices.select(*VERTEX_KEY, "kind")
        .join(totals, VERTEX_KEY, "full")
        .fillna(0, metric_cols)
    )


def transitions(links: DataFrame, concept_edges: DataFrame) -> DataFrame:
    """Compute the ``edges`` count and transition ``weight`` per source and destination.

    The weight is the edge count divided by the out-degree of the source.
    """
    edge_counts = materialize(_merged(links, concept_edges))
    reverse_edges = edge_counts.filter("two_way").select(*DST_KEY, *SRC_KEY, "edges")
    pairs = edge_counts.select(*SRC_KEY, *DST_KEY, "edges").union(reverse_edges)
    out_degrees = materialize(pairs.groupBy(*SRC_KEY).agg(expr("sum(edges) AS degree")))
    with_degrees = lookup_join(pairs, out_degrees, SRC_KEY)
    return with_degrees.selectExpr(*pairs.columns, "edges / degree AS weight")


def count_edge_triplets(
    known_vertices: DataFrame, links: DataFrame, concept_edges: DataFrame
) -> DataFrame:
    """Count edges, vertex pairs and vertices per ``src_kind``, ``edge_type`` and ``dst_kind``."""
    edge_counts = _merged(links, concept_edges, "edge_type")
    with_kinds = _with_vertex_kind(
        _with_vertex_kind(edge_counts, known_vertices, "src"), known_vertices, "dst"
    )
    group_cols = ["src_kind", "edge_type", "dst_kind"]
    forward_counts = with_kinds.groupBy(*group_cols, "two_way").agg(
        expr("sum(edges) AS edges"),
        expr("count(*) AS pairs"),
        expr("count(DISTINCT src_type, src_id) AS sources"),
        expr("count(DISTINCT dst_type, dst_id) AS targets"),
    )
    # The two directions have different source vertex types, so their distinct counts are additive.
    metric_cols = ["edges", "vertex_pairs", "src_vertices", "dst_vertices"]
    directed_counts = forward_counts.selectExpr(
        """stack(2, true, src_kind, edge_type, dst_kind, edges, pairs, sources, targets,
                    two_way, dst_kind, edge_type, src_kind, edges, pairs, targets, sources)"""
    ).toDF("occurs", *group_cols, *metric_cols)
    return (
        directed_counts.filter("occurs")
        .groupBy(*group_cols)
        .agg(*(F.sum(c).alias(c) for c in metric_cols))
    )


def _merged(links: DataFrame, concept_edges: DataFrame, *extra_keys: str) -> DataFrame:
    """Count parallel ``edges`` per vertex pair. A patient link is a single ``two_way`` row."""
    patient_edges = links.selectExpr(
        "true AS two_way",
        "person_id AS src_id",
        "feature_type AS dst_type",
        "feature_id AS dst_id",
        "link_type AS edge_type",
    )
    vocab_edges = concept_edges.selectExpr(
        "*", "false AS two_way", "'concept' AS dst_type"
    )
    return (
        union_all([patient_edges, vocab_edges])
        .groupBy("two_way", "src_id", *DST_KEY, *extra_keys)
        .agg(expr("count(*) AS edges"))
        .selectExpr("*", "if(two_way, 'patient', 'concept') AS src_type")
    )


def _with_vertex_kind(
    edges: DataFrame, known_vertices: DataFrame, endpoint: str
) -> DataFrame:
    """Add ``<endpoint>_kind`` by looking up the endpoint's type and id; 'dangling' if unmatched."""
    join_keys = [f"{endpoint}_type", f"{endpoint}_id"]
    kind_col = f"{endpoint}_kind"
    kinds = known_vertices.select(*VERTEX_KEY, "kind").toDF(*join_keys, kind_col)
    return lookup_join(edges, kinds, join_keys, "left", costly=True).fillna(
        DANGLING, kind_col
    )


def label_connected_components(
    named_vertices: DataFrame,
    links: DataFrame,
    concept_edges: DataFrame,
    feature_keys: FeatureKeys,
) -> DataFrame:
    """Label every vertex with the id of its connected ``component``.

    Each person is first contracted into one of their own features (the ``anchor``), which reduces
    the graph to the size of the vocabulary before components are computed.
    """
    persons = (
        feature_keys.keyed(links)
        .groupBy("person_id")
        .agg(expr("collect_set(feature) AS features"))
    )
    persons = materialize(persons.selectExpr("*", "array_min(features) AS anchor"))
    contracted_edges = explode_features(persons).select("anchor", "feature")
    vocab_edges = concept_edges.selectExpr("src_id AS anchor", "dst_id AS feature")
    labels = connected_components(union_all([contracted_edges, vocab_edges])).toDF(
        "anchor", "component"
    )

    features = (
        contracted_edges.select("feature")
        .union(named_vertices.select(feature_keys.key(*VERTEX_KEY)))
        .distinct()
    )
    features = features.toDF("anchor").select(
        "*", *feature_keys.decoded("anchor", "vertex")
    )
    patients = persons.selectExpr(
        "anchor", "'patient' AS vertex_type", "person_id AS vertex_id"
    )
    labelled = lookup_join(union_all([features, patients]), labels, "anchor", "left")
    return labelled.selectExpr(*VERTEX_KEY, "coalesce(component, anchor) AS component")


def check_integrity(vertices: DataFrame, edges: DataFrame) -> None:
    """Raise ``ValueError`` if a vertex is duplicated or an edge references a missing vertex."""
    endpoints = edges.selectExpr(
        "stack(2, src_type, src_id, dst_type, dst_id) AS (vertex_type, vertex_id)",
        "0 AS stored",
    )
    occurrences = union_all(
        [vertices.selectExpr(*VERTEX_KEY, "1 AS stored"), endpoints]
    )
    counts = occurrences.groupBy(*VERTEX_KEY).agg(expr("sum(stored) AS stored"))
    if violation := counts.filter("stored != 1").first():
        vertex_type, vertex_id, stored_count = violation
        raise ValueError(
            f"{vertex_type} vertex {vertex_id} is stored {stored_count} times, not once"
        )
