"""Quality classification by perplexity under an n-gram model of trusted text, per language.

The model is interpolated modified Kneser-Ney (Chen and Goodman, 1998). Tokens are words, with A-Z
lowercased, plus one end-of-text token per text; a null or empty text has only that token.

Only counts are stored, bucketed by context, and each task computes its bucket's probabilities on
demand. For scoring, a token is shuffled to the bucket of its context, and then to the bucket of its
own word unless every task already has the statistics needed for that word. Each pass scores one
chunk of the texts against one model shard, so only a fraction of the tokens is on disk at a time.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from carekin.llm.kernels import backoff, ngrams, packets
from carekin.llm.steps import (
    select_most_frequent,
    per_text,
    self_contained,
    split_by_bloom_filter,
    sum_over_partitions,
    workspace,
)
from carekin.operators.frames import estimate_size_bytes, parallelism, union_all
from carekin.operators.joins import salted_summary_join, deal
from carekin.sources.scratch import materialize, new_scratch_path

ORDER = 3
KEEP_SHARE = 0.9
# Number of words given a two-byte code and looked up within tasks. The choice never affects scores.
FREQUENT_KEYS = packets.OVERFLOW_MARKER - ngrams.FIRST_WORD
# Approximate number of training tokens whose counts one task holds.
BUCKET_TOKENS = 500_000
# Upper limits on model shards and on scoring passes (one per text chunk and shard).
SHARDS = 4
PASSES = 16
PART_BYTES = 16 << 20
BINS_PER_DECADE = 10_000
# Limit rows per file: Spark reads thousands of rows per batch, and each bucket is about 3 MB.
_BUCKETS_PER_FILE = 4


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. ``grams`` (one per shard) and ``endings`` persist one packet per bucket."""

    layout: ngrams.ShardLayout
    encoder: ngrams.Encoder
    grams: list[DataFrame]
    endings: DataFrame
    smoothing: backoff.SmoothingStats

    @property
    def order(self) -> int:
        return self.layout.order


def select_trusted_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the training set: ``(doc_id, text)`` of every document labelled ``quality = 1``."""
    positive_labels = labels.filter("quality = 1")
    candidates, _ = split_by_bloom_filter(
        docs.select("doc_id", "text"), positive_labels, "xxhash64(string(doc_id))"
    )
    return candidates.join(positive_labels, "doc_id", "left_semi")


def fit_ngram_model(trusted_docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Train on the distinct texts of ``trusted_docs``. If it is empty, every perplexity is 1."""
    if not 1 <= order <= backoff.MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {backoff.MAX_ORDER}")
    spark = trusted_docs.sparkSession
    texts = trusted_docs.selectExpr("coalesce(text, '') AS text")
    model_dir = new_scratch_path(spark)
    with workspace(spark):
        encoder = ngrams.Encoder(_get_frequent_word_hashes(texts))
        rows = _encode_docs(texts.distinct(), encoder)
        layout = _layout(rows, order)
        grams = [
            _write_ngram_counts(
                _emit_ngram_packets(rows, layout, shard, ngrams.GRAMS),
                layout,
                f"{model_dir}/{shard}",
            )
            for shard in range(layout.shards)
        ]
        emit_endings = partial(ngrams.send_endings, layout=layout)
        endings = union_all(grams).mapInArrow(emit_endings, packets.SCHEMA)
        endings = _write_ngram_counts(endings, layout, f"{model_dir}/endings")
        stats_size = math.prod(backoff.COUNT_STATS_SHAPE)
        count_stats = sum_over_partitions(
            union_all([*grams, endings]), backoff.tally, stats_size, np.int64
        )
        top_endings = (
            endings.mapInArrow(backoff.busiest_endings, packets.SCHEMA)
            .toArrow()
            .to_batches()
        )
    return NgramModel(
        layout,
        encoder,
        grams,
        endings,
        backoff.SmoothingStats(count_stats, top_endings),
    )


@self_contained
def classify_by_perplexity(
    docs: DataFrame, model: NgramModel, keep_share: float = KEEP_SHARE
) -> DataFrame:
    """Return ``perplexities`` with the per-language ``threshold`` and a ``kept`` flag added.

    The threshold is the ``keep_share`` quantile over all rows of the language, rounded up to a
    log-scale bin edge (``BINS_PER_DECADE`` bins per decade), so tied rows get the same result. A
    null language forms its own group.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("the share to keep must be above 0 and at most 1")
    rows = perplexities(docs, model).selectExpr(
        "*",
        "xxhash64(lang, lang IS NULL) AS language",
        f"ceil(-score / n_tokens * {BINS_PER_DECADE}) AS bin",
    )
    language_window = Window.partitionBy("language")
    count_columns = {
        "below": F.sum("count").over(language_window.orderBy("bin")),
        "count": F.sum("count").over(language_window),
    }
    histogram = rows.groupBy("language", "bin").count().withColumns(count_columns)
    thresholds = histogram.filter(col("below") / col("count") >= keep_share).groupBy(
        "language", "count"
    )
    thresholds = materialize(thresholds.agg(F.min("bin").alias("last_bin")))
    return salted_summary_join(rows, thresholds, "language").selectExpr(
        *("doc_id", "lang", "n_tokens", "score", "perplexity"),
        f"pow(10, last_bin / {BINS_PER_DECADE}) AS threshold",
        "bin <= last_bin AS kept",
    )


@self_contained
def perplexities(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``(doc_id, lang, n_tokens, score, perplexity)``; the score is a log10 probability."""
    num_chunks = min(
        estimate_size_bytes(docs) // PART_BYTES + 1, PASSES // model.layout.shards
    )
    chunks = (
        docs.filter(f"pmod(xxhash64(doc_id), {num_chunks}) = {i}")
        for i in range(num_chunks)
    )
    rows = union_all(
        _score_docs(chunk.select("doc_id", "lang", "text"), model) for chunk in chunks
    )
    return rows.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


@self_contained
def _score_docs(docs: DataFrame, model: NgramModel) -> DataFrame:
    rows = _encode_docs(docs, model.encoder)
    layout = model.layout
    shard_scores = []
    score_contexts = partial(
        backoff.through_contexts, layout=layout, smoothing=model.smoothing
    )
    score_endings = partial(backoff.through_endings, smoothing=model.smoothing)
    total_score = F.sum("score").alias("score")
    for shard, grams in enumerate(model.grams):
        context_packets = _shuffle_by_bucket(
            grams.union(_emit_ngram_packets(rows, layout, shard, ngrams.TOKENS)), layout
        )
        ending_packets = model.endings.union(
            context_packets.mapInArrow(score_contexts, packets.SCHEMA)
        )
        partial_scores = _shuffle_by_bucket(ending_packets, layout).mapInArrow(
            score_endings, "row BIGINT, score DOUBLE"
        )
        shard_scores.append(materialize(partial_scores.groupBy("row").agg(total_score)))
    scores = union_all(shard_scores).groupBy("row").agg(total_score)
    return rows.join(scores, "row").select("doc_id", "lang", "n_tokens", "score")


def _get_frequent_word_hashes(texts: DataFrame) -> np.ndarray:
    """Return the hashes of at most ``FREQUENT_KEYS`` words, most frequent first."""
    counts = texts.mapInArrow(ngrams.recurring_words, "word BIGINT, uses BIGINT")
    counts = materialize(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    top_words = select_most_frequent(counts, "uses", FREQUENT_KEYS).toArrow()
    return top_words.sort_by([("uses", "descending"), ("word", "ascending")])[
        "word"
    ].to_numpy()


def _encode_docs(docs: DataFrame, encoder: ngrams.Encoder) -> DataFrame:
    """Replace the text with encoded tokens, add a unique ``row`` id, and materialize the result."""
    tokens = per_text(encoder, "n_tokens BIGINT, ranks BINARY, hashes BINARY")
    rows = docs.withColumn("tokens", tokens).selectExpr(
        *docs.drop("text").columns, "tokens.*", "monotonically_increasing_id() AS row"
    )
    return materialize(rows, compression="zstd")


def _layout(rows: DataFrame, order: int) -> ngrams.ShardLayout:
    (num_tokens,) = rows.selectExpr("nvl(sum(n_tokens), 1)").first()
    num_buckets = math.ceil(num_tokens / BUCKET_TOKENS)
    num_shards = min(math.ceil(num_buckets / SHARDS), SHARDS)
    buckets_per_shard = max(
        math.ceil(num_buckets / num_shards), parallelism(rows.sparkSession)
    )
    return ngrams.ShardLayout(order, num_shards, buckets_per_shard)


def _emit_ngram_packets(
    rows: DataFrame, layout: ngrams.ShardLayout, shard: int, kind: int
) -> DataFrame:
    emit_ngrams = partial(ngrams.send_ngrams, layout=layout, shard=shard, kind=kind)
    return rows.select("row", "ranks", "hashes").mapInArrow(emit_ngrams, packets.SCHEMA)


def _shuffle_by_bucket(packets_df: DataFrame, layout: ngrams.ShardLayout) -> DataFrame:
    return deal(packets_df, "bucket", layout.width).sortWithinPartitions(
        "bucket", "kind"
    )


def _write_ngram_counts(
    packets_df: DataFrame, layout: ngrams.ShardLayout, path: str
) -> DataFrame:
    counts = _shuffle_by_bucket(packets_df, layout).mapInArrow(
        ngrams.count_buckets, packets.SCHEMA
    )
    counts.write.option("maxRecordsPerFile", _BUCKETS_PER_FILE).parquet(path)
    return packets_df.sparkSession.read.schema(counts.schema).parquet(path)
