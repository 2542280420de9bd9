"""Dense integer surrogate keys for graph vertices, stable across incremental runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from carekin.operators import graph
from carekin.operators.frames import union_all
from carekin.operators.graph import VERTEX_KEY
from carekin.operators.joins import lookup_join
from carekin.operators.ranking import with_row_numbers
from carekin.sources.scratch import materialize

SCHEMA = "vertex_type STRING, vertex_id BIGINT, vertex_key BIGINT, first_run INT"


def assign_new_keys(
    existing_keys: DataFrame, vertices: DataFrame, run_number: int
) -> DataFrame:
    """Assign the next sequential keys to vertices without one, ordered by type and id."""
    new_vertices = materialize(
        vertices.select(*VERTEX_KEY).join(existing_keys, VERTEX_KEY, "left_anti")
    )
    key_exprs = (
        f"place + {existing_keys.count() - 1} AS vertex_key",
        f"{run_number} AS first_run",
    )
    return with_row_numbers(new_vertices, [], VERTEX_KEY, "place").selectExpr(
        *VERTEX_KEY, *key_exprs
    )


def encode_edges(
    links: DataFrame, concept_edges: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return edges as ``(src_key, dst_key, edge_type, relation)``, with one lookup for both directions of a link."""
    feature_keys = materialize(
        keys.filter("vertex_type != 'patient'").select(*VERTEX_KEY, "vertex_key")
    )
    concept_keys = feature_keys.filter("vertex_type = 'concept'").drop("vertex_type")
    patient_keys = keys.filter("vertex_type = 'patient'").select(
        "vertex_id", "vertex_key"
    )
    links = _replace_vertex_with_key(links, feature_keys, "feature_type", "feature_id")
    links = _replace_vertex_with_key(links, patient_keys, "person_id")
    encoded_concept_edges = _replace_vertex_with_key(
        _replace_vertex_with_key(concept_edges, concept_keys, "src_id"),
        concept_keys,
        "dst_id",
    )
    endpoint_exprs = "src_id AS src_key", "dst_id AS dst_key"
    return graph.edges(links, encoded_concept_edges).selectExpr(
        *endpoint_exprs, "edge_type", "relation"
    )


def with_degrees(keys: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every key in ``keys`` or ``edges`` with its vertex, out-degree and in-degree."""
    endpoints_expr = (
        "stack(2, src_key, 1, NULL, dst_key, NULL, 1) AS (vertex_key, leaves, enters)"
    )
    degrees = edges.selectExpr(endpoints_expr).groupBy("vertex_key")
    degrees = degrees.agg(
        expr("count(leaves) out_degree"), expr("count(enters) in_degree")
    )
    return keys.join(degrees, "vertex_key", "full").fillna(
        0, ["out_degree", "in_degree"]
    )


def check_keys(keys_with_degrees: DataFrame) -> None:
    """Raise if the ``with_degrees`` output has duplicate keys, duplicate vertices or orphaned edge endpoints."""
    counts = union_all(
        keys_with_degrees.groupBy(group_key).count()
        for group_key in ("vertex_key", VERTEX_KEY)
    )
    orphaned_keys = keys_with_degrees.filter("vertex_id IS NULL").select("vertex_key")
    if violation := union_all([counts.filter("count > 1"), orphaned_keys]).first():
        raise ValueError(
            f"a vertex key is given twice or is missing: {violation.asDict()}"
        )


def _replace_vertex_with_key(
    df: DataFrame, keys: DataFrame, *vertex_cols: str
) -> DataFrame:
    """Replace the last of ``vertex_cols`` with the vertex's key, or null if it has none."""
    joined = lookup_join(df, keys.toDF(*vertex_cols, "vertex_key"), vertex_cols, "left")
    return joined.withColumn(vertex_cols[-1], col("vertex_key")).drop("vertex_key")
