from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from carekin.llm import decontamination, queries, steps
from carekin.llm.kernels.tiling import greedy_string_tiling, find_matched_runs
from tests.comparison import assert_rows_equal, assert_tables_equal, table_to_rows
from tests.llm.corpora import (
    Rows,
    make_docs_df,
    to_arrow_table,
    random_text,
    read,
    dirty_rows,
)


def reference_tiles(item: list, document: list, min_length: int) -> list[tuple]:
    item = list(item)
    document = list(document)
    tiles = []
    for length in range(len(item), min_length - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(document) - length + 1):
                span = item[i : i + length]
                if None not in span and span == document[j : j + length]:
                    item[i : i + length] = document[j : j + length] = [None] * length
                    tiles.append((i, j, length))
    return tiles


def make_benchmark_df(spark, items: Rows):
    return spark.createDataFrame(to_arrow_table(items, "item_id"))


tokens = st.lists(st.integers(-1, 1), max_size=25)


@settings(deadline=None, database=None, max_examples=300)
@given(tokens, tokens, st.integers(1, 4))
def test_greedy_tiling_matches_reference(item, document, min_length):
    actual = greedy_string_tiling(item, document, range(len(document)), min_length)
    assert actual == reference_tiles(item, document, min_length)


@settings(deadline=None, database=None, max_examples=300)
@given(tokens, st.lists(st.integers(-1, 2), max_size=80), st.integers(1, 4))
def test_matched_runs_yield_same_tiles_as_full_document(item, document, min_length):
    starts = product(range(len(item) - min_length + 1), range(len(document)))
    seeds = [
        (i, j)
        for i, j in starts
        if item[i : i + min_length] == document[j : j + min_length]
    ]
    runs = (
        find_matched_runs(np.array(item), *np.array(seeds).T, min_length)
        if seeds
        else ([], [])
    )
    assert greedy_string_tiling(item, *runs, min_length) == reference_tiles(
        item, document, min_length
    )


def test_finds_all_leaks_in_document_with_many_templated_items(spark):
    template = "answer the following question in one word"
    items = [
        (item_id, f"{template} {random_text(item_id, 33)}") for item_id in range(1_000)
    ]
    docs_df = make_docs_df(spark, [(1, "\n".join(text for _, text in items))])
    leaks_df = decontamination.find_leaks(docs_df, make_benchmark_df(spark, items))
    expected = [(item_id, 0, 40 * item_id, 40) for item_id, _ in items]
    assert_rows_equal(leaks_df.selectExpr("item_id", "inline(tiles)"), expected)


def test_tiles_do_not_span_position_gaps():
    assert greedy_string_tiling([1, 2, 3, 4], [1, 2, 3, 4], [0, 1, 7, 8], 2) == [
        (0, 0, 2),
        (2, 7, 2),
    ]


def test_job_flags_only_documents_quoting_benchmark_items(spark, larger_sample):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for _, text in table_to_rows(read(larger_sample, "benchmark"))
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text, *_ in table_to_rows(read(larger_sample, "documents"))
    }
    full_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    affixes = [affix for item in items for affix in (item[:30], item[-30:])]
    partial_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(affix in text for affix in affixes)
    }
    actual = queries.benchmark_contamination(spark, larger_sample).collect()
    assert len(actual) == len(texts) and len(full_match_ids) > 10
    assert (
        full_match_ids
        <= {row.doc_id for row in actual if row.contaminated}
        <= partial_match_ids
    )


def test_detects_reordered_case_changed_and_partial_matches(spark):
    item = random_text("item", 40).split()
    shuffled = [
        f"{' '.join(item[i : i + 5])} {random_text(i, 3)}" for i in range(35, -1, -5)
    ]
    rows = [
        (1, " ".join(shuffled)),
        (
            2,
            f"{random_text('long', 50_000)} {', '.join(item).replace('é', 'É').replace('a', 'A')}",
        ),
        (3, " ".join(item[:20])),
        (4, " ".join(item[:19])),
        (5, " ".join(item[:8] * 9)),
        (None, " ".join(item)),
        (None, " ".join(item)),
    ]
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (6, " ".join(item)),
        (8, None),
        (9, "one"),
    ]
    docs_df = make_docs_df(spark, rows + dirty_rows())
    benchmark_df = make_benchmark_df(spark, items)
    leaks = [
        (doc_id, True, 2, 0.5 if doc_id == 3 else 1.0, 6)
        for doc_id in (1, 2, 3, None, None)
    ]
    clean_rows = rows[3:5] + dirty_rows()
    expected = leaks + [(doc_id, False, 0, 0.0, None) for doc_id, _ in clean_rows]
    assert_rows_equal(
        decontamination.flag_contamination(docs_df, benchmark_df), expected
    )
    assert_tables_equal(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        make_docs_df(spark, clean_rows),
    )


def test_empty_tables(spark):
    docs = [(1, random_text(1, 20))]
    items = [(1, random_text(1, 20))]
    for doc_rows, benchmark_rows in [(docs, []), ([], items)]:
        input_dfs = make_docs_df(spark, doc_rows), make_benchmark_df(
            spark, benchmark_rows
        )
        result_df = decontamination.drop_contaminated(*input_dfs)
        assert_tables_equal(result_df, make_docs_df(spark, doc_rows))
