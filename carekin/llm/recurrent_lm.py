"""Score documents with a recurrent language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus an end token; a null or empty text has only
the end token. Tokens map to output **units**, which a gated recurrent network (GRU) predicts from
all preceding tokens in the text. A token's probability is its unit's probability times the token's
share of that unit's training count. With 64 classes there are 4,096 units, and the 3,840 most
frequent tokens each have a dedicated one. Out-of-vocabulary tokens are given a count of one.

The vocabulary is stored as a table, so its size is unbounded. Only the most frequent tokens are
sent to the tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, struct

from carekin.llm.kernels.arrays import unpack_binary
from carekin.llm.kernels.gru import CHANGE_UNIT, SIDE, UNIT, Gru
from carekin.llm.kernels.lexicon import END_TOKEN, STEMS, Lexicon, count_tokens
from carekin.llm.steps import (
    select_most_frequent,
    per_text,
    self_contained,
    sum_over_partitions,
)
from carekin.operators.frames import get_shuffle_partitions
from carekin.operators.joins import lookup_join
from carekin.sources.scratch import materialize

# Number of frequent tokens (8 MB) looked up map-side, which keeps hot keys out of the join.
FREQUENT_TOKENS = 1 << 19
ROUNDS = 6
SHARD_UNITS = 1 << 20
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class Vocabulary:
    """Token counts from the training data.

    ``counts`` has columns ``(token, stem, count)``. ``different`` is the number of distinct tokens
    (its row count) and ``total`` is the sum of their counts.
    """

    counts: DataFrame
    lexicon: Lexicon
    total: int
    different: int


@self_contained
def score_corpus(
    docs: DataFrame, held_out: Column, classes: int = SIDE, rounds: int = ROUNDS
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then ``score`` all rows.

    The softmax has ``classes`` classes with ``classes`` units each.
    """
    docs = docs.select("doc_id", held_out.eqNullSafe(True).alias("held_out"), "text")
    vocabulary = count_vocabulary(docs.filter("NOT held_out"), classes)
    encoded = encode(docs, vocabulary, "held_out")
    return score(
        encoded,
        vocabulary,
        train(encoded.filter("NOT doc.held_out"), vocabulary, rounds),
    )


def count_vocabulary(docs: DataFrame, classes: int = SIDE) -> Vocabulary:
    """Build the vocabulary by counting tokens in all rows, including duplicates."""
    if not 2 <= classes <= 256:
        raise ValueError(f"the softmax takes 2 to 256 classes, not {classes}")
    counts = docs.select("text").mapInArrow(
        count_tokens, "token BIGINT, stem INT, count BIGINT"
    )
    counts = materialize(
        counts.groupBy("token", "stem").agg(F.sum("count").alias("count"))
    )
    stem_stats = counts.groupBy("stem").agg(F.sum("count"), count("*")).toArrow()
    stem_ids, stem_totals, n_distinct = (
        column.to_numpy() for column in stem_stats.columns
    )
    is_end = col("token") == END_TOKEN
    top_words = select_most_frequent(
        counts.filter(~is_end), "count", FREQUENT_TOKENS
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("token", "ascending")])
    top_columns = pa.concat_tables([counts.filter(is_end).toArrow(), top_words]).columns
    lexicon = Lexicon(
        *map(np.asarray, top_columns),
        np.bincount(stem_ids, stem_totals, STEMS),
        classes**2,
    )
    return Vocabulary(counts, lexicon, int(stem_totals.sum()), int(n_distinct.sum()))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *passthrough_cols: str
) -> DataFrame:
    """Encode texts as unit ids (two bytes per token) and materialize them for ``train`` and ``score``."""
    encoded_col = per_text(
        vocabulary.lexicon.encode,
        "units BINARY, known BIGINT, smoothed DOUBLE, within_units DOUBLE, rare ARRAY<BIGINT>",
    )
    df = docs.select(
        struct("doc_id", *passthrough_cols).alias("doc"), encoded_col.alias("encoded")
    )
    return materialize(
        df.selectExpr("doc", "encoded.*", "monotonically_increasing_id() AS row")
    )


def train(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Gru:
    """Train for one epoch. Each round trains its shards in parallel and averages their updates.

    A row's round, shard and position are derived from its id and text, so the weights don't depend
    on the input partitioning. The learning rate decays linearly. Empty input leaves the model
    untrained.
    """
    model = Gru.untrained(vocabulary.lexicon.unit_counts)
    hashed_df = encoded.selectExpr("units", "xxhash64(doc.doc_id, units) AS draw")
    for round_index in range(rounds):
        num_shards = max(math.ceil(vocabulary.total / (rounds * SHARD_UNITS)), 1)
        df = hashed_df.filter(f"pmod(draw, {rounds}) = {round_index}")
        df = df.selectExpr("*", f"int(pmod(draw DIV {rounds}, {num_shards})) AS shard")
        df = df.repartitionById(
            min(num_shards, get_shuffle_partitions(df.sparkSession)), "shard"
        )
        learning_rate = LEARNING_RATE * (1 - round_index / rounds)
        model = _train_round(
            model, df.sortWithinPartitions("shard", "draw"), learning_rate
        )
    return model


def score(encoded: DataFrame, vocabulary: Vocabulary, model: Gru) -> DataFrame:
    """Return each row's ``n_tokens``, ``n_known``, ``train_tokens``, scores and ``perplexity``.

    ``n_known`` counts the in-vocabulary tokens. ``score`` is the log10 probability of the whole
    text, and ``base_score`` is the same under a unigram baseline with add-one smoothing.
    """

    def log_likelihood(units: pa.Array) -> pa.Array:
        return pa.array(
            model.log_likelihoods(*unpack_binary(units, UNIT)) / math.log(10)
        )

    rare_df = encoded.selectExpr("row", "explode(rare) AS token")
    rare_df = lookup_join(rare_df, vocabulary.counts.drop("stem"), "token").groupBy(
        "row"
    )
    rare_df = rare_df.agg(
        expr("count(*) AS rare_known"),
        expr("sum(log10(count + 1)) AS rare_smoothed"),
        expr("sum(log10(count)) AS rare_within_units"),
    )
    unit_log_prob = arrow_udf(log_likelihood, "DOUBLE")("units")
    df = encoded.withColumns(
        {"n_tokens": expr("length(units) DIV 2"), "units": unit_log_prob}
    )
    df = materialize(df.drop("rare")).join(rare_df, "row", "left")
    smoothed_total = vocabulary.total + vocabulary.different + 1
    scored_df = df.selectExpr(
        "doc.*",
        "n_tokens",
        "known + coalesce(rare_known, 0) AS n_known",
        f"{vocabulary.total}L AS train_tokens",
        f"smoothed + nvl(rare_smoothed, 0) - n_tokens * log10({smoothed_total}L) AS base_score",
        "units + within_units + coalesce(rare_within_units, 0) AS score",
    )
    return scored_df.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _train_round(model: Gru, shards: DataFrame, rate: float) -> Gru:
    compute_updates = partial(model.changes, rate=rate, shard_units=SHARD_UNITS)
    update_sum = sum_over_partitions(
        shards, compute_updates, len(model.weights) + 1, np.int64
    )
    mean_update = update_sum[:-1] / max(update_sum[-1], 1) * CHANGE_UNIT
    return Gru((model.weights + mean_update).astype(np.float32), model.side)
