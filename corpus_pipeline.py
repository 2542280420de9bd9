"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

``sf_dir`` is a directory containing the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage except the last preserves its input columns, regardless of their names or null values. All
stages process texts of any length without truncation, treat a null id like any other id, and return
an empty table for empty input.

Usage: ``python corpus_pipeline.py SOURCE OUTPUT``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from carekin.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    line_dedup,
    quality_rules,
)
from carekin.llm.corpus import read_table
from carekin.session import start_session
from carekin.sources.outputs import Output
from carekin.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts.

    Duplicate rows are kept or dropped together.
    """
    model = quality_rules.fit_line_model(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.drop_low_quality(docs, model)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove frequently shared lines from all but the highest-id document and update ``n_chars``.

    Documents left with no words are dropped, including null and empty texts. Duplicate rows count
    as one document and get the same result.
    """
    deduped = line_dedup.drop_shared_lines(docs).filter(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduped
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped.withColumn("n_chars", coalesce(length, "n_chars"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Null and empty texts never match and are kept. Duplicate rows are reduced to one. Among similar
    texts with the same id, the one with the lowest hash is kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return ``(doc_id, n_tokens, ids, round_trip)``.

    ``round_trip`` is true if the ids decode back to the original text. Each input row produces one
    output row, including duplicates. Null and empty texts have no tokens.
    """
    tokenizer = byte_bpe.Tokenizer.load()
    texts = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS digest", "text")
    # Materialize first: in a single job, encode and decode would each hold a Python worker per core.
    encoded = materialize(byte_bpe.encode(texts, tokenizer)).selectExpr(
        "*", "ids AS tokens"
    )
    return byte_bpe.decode(encoded, tokenizer).selectExpr(
        "doc_id",
        "length(tokens) DIV 4 AS n_tokens",
        "tokens AS ids",
        "sha2(decoded, 256) = digest AS round_trip",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order. Each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    source, output = sys.argv[1:]
    session = start_session("corpus-pipeline")
    Output(session, output).save("tokens", run(session, source))
