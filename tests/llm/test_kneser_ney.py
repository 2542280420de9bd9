from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from carekin.llm import kneser_ney, queries
from carekin.llm.corpus import read_table
from carekin.sources.scratch import new_scratch_path, scratch_scope
from tests import brute_force
from tests.comparison import assert_rows_equal, table_to_rows
from tests.llm.corpora import make_docs_df, ascii_lower, read, dirty_rows, words_of


class ReferenceModel:
    """Textbook recursive implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in set(texts) for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            self.discounts[n] = [
                0,
                *(
                    c - (c + 1) * y * count_freqs[c + 1] / count_freqs[c]
                    for c in (1, 2, 3)
                ),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [" start"] * (self.order - 1) + words_of(ascii_lower(text)) + [" end"]
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def discount(self, context: tuple, count: int) -> float:
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram: tuple) -> float:
        context = ngram[:-1]
        backoff_prob = (
            self.probability(ngram[1:])
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.totals:
            return backoff_prob
        (total, discount_mass), count = self.totals[context], self.followers[
            context
        ].get(ngram[-1], 0)
        return (
            count - self.discount(context, count) + discount_mass * backoff_prob
        ) / total

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("order", [2, 4])
def test_sharded_model_matches_reference_scores(spark, sample, monkeypatch, order):
    overrides = {"BUCKET_TOKENS": 8_000, "PART_BYTES": 1, "SHARDS": 2, "PASSES": 4}
    for name, value in overrides.items():
        monkeypatch.setattr(kneser_ney, name, value)
    rows = [row[:2] for row in table_to_rows(read(sample, "documents"))]
    train_rows = [(doc_id, text) for doc_id, text in rows[:150] if "!!" not in text]
    reference = ReferenceModel([text for _, text in train_rows], order)
    model = kneser_ney.fit_ngram_model(make_docs_df(spark, train_rows * 2), order)
    assert len(model.grams) == 2

    eval_rows = rows[130:] + rows[140:160] + dirty_rows()
    result_df = kneser_ney.perplexities(make_docs_df(spark, eval_rows), model)[
        "doc_id", "score"
    ]
    assert_rows_equal(
        result_df, [(doc_id, reference.score(text)) for doc_id, text in eval_rows]
    )


def test_stored_model_size_per_token_is_bounded(spark, sample):
    n_tokens = sum(
        len(words_of(row[1])) + 1 for row in table_to_rows(read(sample, "documents"))
    )
    with scratch_scope(spark):
        scratch_dir = Path(new_scratch_path(spark).removeprefix("file:")).parent
        kneser_ney.fit_ngram_model(read_table(spark, sample, "documents"))
        stored_bytes = sum(
            path.stat().st_size for path in scratch_dir.rglob("*.parquet")
        )
    assert n_tokens < stored_bytes < 14 * n_tokens


def test_job_matches_reference_model_trained_on_high_quality_docs(spark, sample):
    texts = dict(row[:2] for row in table_to_rows(read(sample, "documents")))
    trusted_texts = {
        texts[doc_id]
        for doc_id, quality, _ in table_to_rows(read(sample, "labels"))
        if quality
    }
    reference = ReferenceModel(list(trusted_texts), 3)
    result_df = queries.perplexity_verdicts(spark, sample)
    assert_rows_equal(
        result_df["doc_id", "score"],
        [(doc_id, reference.score(text)) for doc_id, text in texts.items()],
    )


def test_trains_on_each_trusted_document_once(spark):
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "concat('word', id) AS text"
    )
    labels_df = docs_df.selectExpr(
        "doc_id", "if(doc_id % 3 > 0, 1, nullif(doc_id % 2, 1)) AS quality"
    )
    trusted_df = kneser_ney.select_trusted_docs(docs_df, labels_df.union(labels_df))
    assert_rows_equal(
        trusted_df.select("doc_id"),
        [(doc_id,) for doc_id in range(9_000) if doc_id % 3],
    )
    model = kneser_ney.fit_ngram_model(trusted_df, order=1)
    result_df = kneser_ney.perplexities(trusted_df.withColumn("lang", lit("en")), model)
    assert result_df.selectExpr("max(score) - min(score)").first()[0] == pytest.approx(
        0
    )


def test_dropping_top_perplexity_decile_per_language_filters_low_quality_docs(
    spark, larger_sample
):
    docs_df, labels_df = (
        read_table(spark, larger_sample, table) for table in ("documents", "labels")
    )
    trusted_df = kneser_ney.select_trusted_docs(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    model = kneser_ney.fit_ngram_model(trusted_df)
    result_df = kneser_ney.classify_by_perplexity(docs_df, model)
    for rows in brute_force.group_by_first_column(
        table_to_rows(result_df.select("lang", "perplexity", "kept"))
    ).values():
        quantile = rows[math.ceil(0.9 * len(rows)) - 1][0]
        unambiguous_rows = [
            (value, kept) for value, kept in rows if not 1 < value / quantile < 1.001
        ]
        assert all(kept == (value <= quantile) for value, kept in unambiguous_rows)
    held_out_df = result_df.join(
        labels_df.filter("doc_id % 2 = 1 OR quality = 0"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.5


def test_tiny_and_empty_training_sets_ties_and_null_languages(spark):
    rows = [
        (None, "z z"),
        (None, "z z"),
        (0, "a b"),
        (2, "a b"),
        (4, "a b"),
        (6, "z z"),
    ]
    tiny_model = kneser_ney.fit_ngram_model(
        make_docs_df(spark, [(1, "a b"), (2, None)]), order=2
    )
    result_df = kneser_ney.classify_by_perplexity(
        make_docs_df(spark, rows), tiny_model, keep_share=0.5
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept"),
        [(doc_id, doc_id != 6) for doc_id, _ in rows],
    )
    assert_rows_equal(
        kneser_ney.classify_by_perplexity(make_docs_df(spark, []), tiny_model), []
    )

    empty_model = kneser_ney.fit_ngram_model(make_docs_df(spark, []), order=2)
    result_df = kneser_ney.classify_by_perplexity(
        make_docs_df(spark, rows), empty_model
    )
    assert_rows_equal(result_df.select("perplexity", "kept"), [(1.0, True)] * len(rows))
