from __future__ import annotations

import random
from collections import defaultdict

import pytest

from carekin.llm import queries
from carekin.llm.token_counts import (
    WORD_TOKENIZER,
    TokenLedger,
    count_tokens,
    count_words,
)
from carekin.sources import keyed_table
from carekin.sources.outputs import Output
from tests.comparison import assert_rows_equal
from tests.llm.corpora import make_docs_df, dirty_rows, words_of


def make_counts_df(spark, rows: list[tuple]):
    schema = "doc_id INT, source STRING, lang STRING, tokenizer STRING, n_tokens INT, n_bytes INT"
    return spark.createDataFrame(rows, schema)


def recounted(rows) -> list[tuple]:
    groups = defaultdict(list)
    for _, *group_key, n_tokens, n_bytes in rows:
        groups[tuple(group_key)].append((1, n_tokens, n_bytes))
    return [
        (*group_key, *map(sum, zip(*counts))) for group_key, counts in groups.items()
    ]


def test_commit_is_idempotent_across_retries(spark, tmp_path, monkeypatch):
    def fail_write(*_, **__):
        raise InterruptedError

    ledger = TokenLedger(spark, tmp_path)
    first_df, second_df = (
        make_counts_df(spark, [(1, "web", lang, "v1", 3, 9)]) for lang in ("und", "en")
    )
    assert_rows_equal(ledger.totals(), [])
    assert ledger.commit("first", first_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table.KeyedTable, "write_changes", fail_write)
        ledger.commit("second", second_df)
    assert_rows_equal(ledger.totals(), [("web", "und", "v1", 1, 3, 9)])

    assert ledger.commit("second", second_df)
    assert not ledger.commit("first", first_df) and not ledger.commit(
        "second", second_df
    )
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 1, 3, 9)])
    delta_df = ledger.output.current().read("delta")
    assert_rows_equal(
        delta_df, [("web", "und", "v1", -1, -3, -9), ("web", "en", "v1", 1, 3, 9)]
    )


def test_commit_handles_nulls_conflicting_counts_and_empty_batch(spark):
    ledger = TokenLedger(spark)
    assert ledger.commit("empty")
    rows = [(None, None, None, None, 2, None)] * 2
    rows += [(1, "a", "x", "v", 4, 1), (1, "b", "x", "v", 5, 1)]
    ledger.commit("odd", make_counts_df(spark, rows))
    assert_rows_equal(
        ledger.totals(), [(None, None, "", 2, 4, 0), ("b", "x", "v", 1, 5, 1)]
    )


def test_token_totals_reflect_inserts_updates_and_deletes(spark, tmp_path):
    def compute_word_totals(snapshot_name: str, rows: list[tuple]):
        make_docs_df(spark, rows).write.parquet(
            f"{tmp_path}/{snapshot_name}/documents.parquet", "ignore"
        )
        totals_df = queries.token_totals(
            spark, tmp_path / snapshot_name, tmp_path / "ledger"
        )
        return totals_df.filter(f"tokenizer = '{WORD_TOKENIZER}'").select(
            "lang", "n_docs", "n_tokens"
        )

    initial_rows = [(0, "a b"), (0, "a b"), (1, None), (2, "c")]
    assert_rows_equal(
        compute_word_totals("first", initial_rows), [("lang0", 2, 3), ("lang1", 1, 0)]
    )
    for _ in range(2):
        assert_rows_equal(
            compute_word_totals("second", [(1, "now three words"), (3, "")]),
            [("lang1", 2, 3)],
        )
    assert_rows_equal(compute_word_totals("emptied", []), [])
    assert len(list(Output(spark, tmp_path / "ledger").history())) == 3


def test_word_and_token_counts_handle_dirty_rows(spark, tokenizer):
    rows = dirty_rows()
    expected = [
        (id, WORD_TOKENIZER, len(words_of(text)), len((text or "").encode()))
        for id, text in rows
    ]
    counts_df = count_words(make_docs_df(spark, rows))
    assert_rows_equal(
        counts_df.select("doc_id", "tokenizer", "n_tokens", "n_bytes"), expected
    )
    counts_df = count_tokens(
        make_docs_df(spark, [(1, "the end"), (2, None)]), tokenizer, "bpe"
    )
    assert_rows_equal(
        counts_df.select("doc_id", "tokenizer", "n_tokens"),
        [(1, "bpe", 2), (2, "bpe", 0)],
    )
