"""Jobs that run the operators on a folder of corpus tables.

Most return one row per document, conversation or vector. Large outputs, such as texts and token
ids, are returned as hashes so that two runs or two corpora are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from carekin.llm import (
    byte_bpe,
    clustering,
    conversation_repair,
    decontamination,
    jaccard_join,
    kneser_ney,
    line_dedup,
    minhash_dedup,
    quality_rules,
    recurrent_lm,
    suffix_dedup,
    token_counts,
    toxicity,
)
from carekin.llm.corpus import read_table
from carekin.sources import files


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's log10 probability with a recurrent model trained on six of seven folds."""
    return recurrent_lm.score_corpus(
        read_table(spark, folder, "documents"), _in_fold(2, of=7)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least half of any benchmark item, in any order."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.flag_contamination(docs, benchmark)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality filter."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    verdicts = quality_rules.assess_quality(
        docs, quality_rules.fit_line_model(docs, labels)
    )
    with_counts = verdicts.selectExpr(
        "*", "bigint(size(boilerplate_lines)) AS n_boilerplate_lines"
    )
    return with_counts.drop("boilerplate_lines")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents with four-word shingle Jaccard similarity >= 0.85."""
    docs = read_table(spark, folder, "documents")
    groups = jaccard_join.near_duplicate_groups(docs, shingle_words=4, threshold=0.85)
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return multilingual BPE token counts and hashes of the token ids and their decoded bytes."""
    tokenizer = byte_bpe.Tokenizer.load(folder=tokenizers)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode(docs, tokenizer).selectExpr(
        "doc_id", "length(ids) DIV 4 AS n_tokens", "sha2(ids, 256) AS ids_sha256", "ids"
    )
    return byte_bpe.decode(encoded, tokenizer).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count words in repeated passages of 50+ words and remove all but the first occurrence."""
    return suffix_dedup.report_repeats(read_table(spark, folder, "documents"))


def token_totals(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Sync the ledger with the corpus and return word and BPE token totals by source and language."""
    docs = read_table(spark, folder, "documents")
    token_ledger = token_counts.TokenLedger(spark, ledger)
    bpe_counts = token_counts.count_tokens(
        docs, byte_bpe.Tokenizer.load(), byte_bpe.MULTILINGUAL_RANKS
    )
    signature = files.signature(spark, f"{folder}/documents.parquet")
    token_ledger.reconcile(
        repr(signature), docs, token_counts.count_words(docs).unionByName(bpe_counts)
    )
    return token_ledger.totals()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's toxicity probability, holding out a third of the ids from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    held_out = _in_fold(1, of=3)
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_on_documents(docs, labels.filter(~held_out))
    )
    predicted = expr("int(score >= 0.7D) AS predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "witness"
    )


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Score perplexity with a trigram model of trusted documents; reject each language's worst 10%."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    model = kneser_ney.fit_ngram_model(kneser_ney.select_trusted_docs(docs, labels))
    return kneser_ney.classify_by_perplexity(docs, model)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines across documents; return line counts and a hash of the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.apply_bitmaps(docs, line_dedup.keep_bitmaps(docs)).selectExpr(
        "doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's errors, its minimum-cost repair and a hash of the result."""
    return conversation_repair.build_repair_report(
        read_table(spark, folder, "conversations")
    )


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by four-word shingle Jaccard similarity >= 0.8; mark each group's first as kept."""
    groups = minhash_dedup.duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id kept"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vector to one of 40 clusters, with its distance, inertia and centroid hash."""
    embeddings = read_table(spark, folder, "embeddings")
    result = clustering.cluster_embeddings(
        embeddings, dimensions=64, clusters=40, seed=2
    )
    clusters = result.clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "sum(inertia) OVER (PARTITION BY 0) AS inertia",
        "sha2(array_join(centroid, ','), 256) AS centroid_sha256",
    )
    joined_df = result.members.join(broadcast(clusters), "cluster")
    return joined_df.select("vec_id", "cluster", "distance", *clusters.columns[1:])


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the id, which other tools can reproduce. Null ids never match."""
    return expr(f"crc32(binary(string(doc_id))) % {of} <=> {fold}")
