from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from carekin.llm import queries, recurrent_lm
from carekin.llm.kernels import gru
from carekin.llm.kernels.arrays import sizes_to_bounds
from tests.comparison import assert_rows_equal, table_to_rows
from tests.llm.corpora import make_docs_df, ascii_lower, read, dirty_rows, words_of

VOCAB_SIZE = gru.SIDE**2


@pytest.fixture
def network() -> gru.Gru:
    n_weights = len(gru.Gru.untrained(np.ones(VOCAB_SIZE)).weights)
    return gru.Gru(np.random.default_rng(0).normal(0, 0.4, n_weights), gru.SIDE)


def random_sequences(lengths: list[int]) -> list[np.ndarray]:
    rng = np.random.default_rng(1)
    return [
        np.append(rng.integers(1, VOCAB_SIZE, n), gru.END).astype(gru.UNIT)
        for n in lengths
    ]


def reference_log_likelihood(network: gru.Gru, units: np.ndarray) -> float:
    def log_softmax(layer: int) -> np.ndarray:
        logits = network.outputs[layer] @ state + network.biases[layer, :, 0]
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(gru.HIDDEN), 0.0
    for prev_unit, unit in zip([gru.END, *units], units):
        input_proj = network.inputs[:, prev_unit]
        hidden_proj = state @ network.recurrent
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        total += (
            log_softmax(-1)[unit // gru.SIDE]
            + log_softmax(unit // gru.SIDE)[unit % gru.SIDE]
        )
    return total


@pytest.mark.parametrize("lanes", [1, 3, 512])
def test_hidden_state_persists_across_windows_and_resets_between_sequences(
    network, monkeypatch, lanes
):
    monkeypatch.setattr(gru, "MAX_LANES", lanes)
    sequences = random_sequences([0, 5, 700, 0, 16, 15, 90, 1])
    actual = network.log_likelihoods(
        np.concatenate(sequences), sizes_to_bounds(list(map(len, sequences)))
    )
    assert np.allclose(
        actual, [reference_log_likelihood(network, seq) for seq in sequences]
    )


def test_large_logits_do_not_overflow(network):
    (seq,) = random_sequences([40])
    expected = reference_log_likelihood(network, seq)
    network.biases += 1_000
    assert network.log_likelihoods(seq, sizes_to_bounds([len(seq)])) == pytest.approx(
        [expected]
    )


def test_gradient_matches_finite_differences(network):
    sequences = random_sequences([4, 6, 11])
    (gradient,) = network.gradients(np.concatenate(sequences), lanes=2)

    def loss(weights: np.ndarray) -> float:
        return (
            -sum(
                reference_log_likelihood(gru.Gru(weights, gru.SIDE), seq)
                for seq in sequences
            )
            / 24
        )

    for step in np.random.default_rng(2).normal(0, 1e-6, (8, len(gradient))):
        loss_delta = loss(network.weights + step) - loss(network.weights - step)
        assert loss_delta / 2 == pytest.approx(gradient @ step, rel=1e-5, abs=1e-14)


def test_scores_match_reference_regardless_of_partitioning(spark, sample, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "SHARD_UNITS", 1_500)
    rows = [row[:2] for row in table_to_rows(read(sample, "documents"))[:40]]
    docs_df = make_docs_df(spark, rows).coalesce(1)
    vocabulary = recurrent_lm.count_vocabulary(docs_df)
    encoded_df = recurrent_lm.encode(docs_df, vocabulary)
    network = recurrent_lm.train(encoded_df, vocabulary, rounds=2)

    units = {
        doc_id: np.frombuffer(buffer, gru.UNIT)
        for doc_id, buffer in table_to_rows(encoded_df["doc.*", "units"])
    }
    tokens = {doc_id: [*words_of(ascii_lower(text)), ""] for doc_id, text in rows}
    counts = Counter(token for doc_tokens in tokens.values() for token in doc_tokens)
    repartitioned_df = make_docs_df(spark, rows[::-1]).repartition(5)
    for row in recurrent_lm.score_corpus(
        repartitioned_df, lit(False), rounds=2
    ).collect():
        doc_units = units[row.doc_id]
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        emission_probs = token_counts / vocabulary.lexicon.unit_counts[doc_units]
        expected = (
            reference_log_likelihood(network, doc_units) / math.log(10)
            + np.log10(emission_probs).sum()
        )
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_outperforms_unigram_baseline_on_held_out_docs(spark, larger_sample):
    held_out_df = queries.language_model_scores(spark, larger_sample).filter("held_out")
    gain_per_token, win_rate = held_out_df.selectExpr(
        "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
    ).first()
    assert gain_per_token > 0.1 and win_rate > 0.9


def test_learns_word_order_without_training_on_held_out_docs(spark):
    ordered_words = [f"w{i % 20}" for i in range(200)]
    shuffled_words = random.Random(0).sample(ordered_words, 200)
    rows = [
        (doc_id, " ".join(ordered_words if doc_id < 301 else shuffled_words))
        for doc_id in range(900)
    ]
    result_df = recurrent_lm.score_corpus(
        make_docs_df(spark, rows), col("doc_id") >= 300
    )
    perplexity = dict(result_df.select("doc_id", "perplexity").collect())
    assert perplexity[300] < 2 and perplexity[301] > 20


def test_handles_dirty_rows_empty_training_set_and_empty_table(spark):
    rows = dirty_rows()
    result_df = recurrent_lm.score_corpus(
        make_docs_df(spark, rows), col("doc_id") == 8_000
    )
    doc_stats = [
        (doc_id, doc_id == 8_000, len(words_of(text)) + 1) for doc_id, text in rows
    ]
    expected = [(*stats, 1 if stats[1] else stats[2]) for stats in doc_stats]
    assert_rows_equal(
        result_df.select("doc_id", "held_out", "n_tokens", "n_known"), expected
    )
    assert all(-math.inf < row.score < 0 for row in result_df.collect())

    untrained = recurrent_lm.score_corpus(
        make_docs_df(spark, [(1, "a b")]), lit(True)
    ).first()
    assert (untrained.train_tokens, untrained.n_known, untrained.base_score) == (
        0,
        0,
        0,
    )
    assert untrained.perplexity == pytest.approx(VOCAB_SIZE, rel=1e-5)
    assert_rows_equal(
        recurrent_lm.score_corpus(make_docs_df(spark, []), lit(False)), []
    )
