"""Helpers to read a corpus, compute document keys and join results back to documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from carekin.llm.steps import split_by_bloom_filter
from carekin.operators.frames import (
    estimate_size_bytes,
    get_shuffle_partitions,
    union_all,
)

# Composite key that identifies a document without carrying its text.
KEY = ["doc_id", "text_hash"]
# Non-null equivalent of KEY for joins. Hashing a long is one-to-one.
JOIN_KEY = ["id_hash", "text_hash"]
# Maximum bytes of findings per task for a hash join, which avoids sorting texts but can't spill.
HASHED_BYTES = 16 << 20
_KEY_EXPRS = ["bigint(doc_id) AS doc_id", "xxhash64(coalesce(text, '')) AS text_hash"]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text_hash, text)``, replacing null text with an empty string."""
    return docs.selectExpr(*_KEY_EXPRS, "coalesce(text, '') AS text")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``findings`` on the document key, nesting each input row as ``doc``.

    ``findings`` must be materialized and have at most one row per document. Its columns and the
    ``found`` flag are null for unmatched documents.
    """
    return union_all(split_by_findings(docs, findings))


def split_by_findings(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``join_findings`` in two parts: Bloom filter candidates, and the rest, unshuffled."""
    findings = findings.selectExpr("*", "xxhash64(doc_id) AS id_hash", "true AS found")
    keyed_df = docs.selectExpr(
        "struct(*) AS doc", *_KEY_EXPRS, "xxhash64(bigint(doc_id)) AS id_hash"
    )
    candidates_df, unmatched_df = split_by_bloom_filter(keyed_df, findings, "id_hash")
    if estimate_size_bytes(findings) <= HASHED_BYTES * get_shuffle_partitions(
        docs.sparkSession
    ):
        findings = findings.hint("shuffle_hash")
    return candidates_df.join(findings.drop("doc_id"), JOIN_KEY, "left"), unmatched_df


def replace_text(df: DataFrame, text_expr: str) -> DataFrame:
    """Flatten the ``doc`` struct, replacing its text with the SQL expression ``text_expr``."""
    return df.select(col("doc").withField("text", expr(text_expr)).alias("doc")).select(
        "doc.*"
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, column: str, size: int
) -> DataFrame:
    """Return ``(doc_id, text, label)`` for a hash-based sample of at most ``size`` labelled ids.

    Null ids and labels are ignored, and an id with conflicting labels is treated as positive.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(column).isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col(column).cast("boolean")).alias("label")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
