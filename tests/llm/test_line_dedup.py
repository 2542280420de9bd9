from __future__ import annotations

import re
from collections import defaultdict

from carekin.llm import line_dedup, queries, queries_sql
from tests.comparison import assert_tables_equal
from tests.llm.corpora import (
    Rows,
    make_docs_df,
    ascii_lower,
    random_text,
    read,
    run_sql,
    dirty_rows,
)

FOOTER = "All rights reserved, for ever."


def reference_line_dedup(rows: Rows) -> Rows:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    def should_keep(line: str, doc_id: int | None) -> bool:
        doc_ids = [other_id for other_id, _ in docs_by_line[normalize(line)]]
        max_id = max(
            (other_id for other_id in doc_ids if other_id is not None), default=None
        )
        return len(normalize(line)) < 20 or len(doc_ids) < 3 or doc_id == max_id

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id, text))
    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(line, doc_id)
            ),
        )
        for doc_id, text in rows
    ]


def test_job_matches_reference_sql(spark, corpus):
    expected = run_sql(
        queries_sql.SHARED_LINE_REMOVAL, documents=read(corpus, "documents")
    )
    assert_tables_equal(queries.shared_line_removal(spark, corpus), expected)


def test_thresholds_case_folding_and_dirty_rows(spark):
    shared_lines = ["é" * 19, "é" * 20, "\U0001f9a0" * 19, f" {FOOTER}", ""]
    rows = [
        (
            doc_id,
            "\n".join([*shared_lines, "ÉÈ"[doc_id % 2] * 25, "éè"[doc_id % 2] * 25]),
        )
        for doc_id in range(4)
    ]
    rows += [(doc_id, f"{FOOTER}\n{i}") for i, doc_id in enumerate([None, 10, 11, 11])]
    rows += [
        (None, f"only without an id, thrice\n{i}") for i in range(3)
    ] + dirty_rows()
    for doc_id in (5, 6, 7):
        rows.append(
            (
                doc_id,
                "\n".join(
                    random_text(i * (doc_id if i % 3 else 1), 5) for i in range(200)
                ),
            )
        )
    result_df = line_dedup.drop_shared_lines(make_docs_df(spark, rows))
    assert_tables_equal(result_df, make_docs_df(spark, reference_line_dedup(rows)))


def test_bitmaps_omit_blocks_without_dropped_lines(spark):
    long_text = "\n".join(FOOTER if i in (63, 640) else "" for i in range(100_000))
    docs_df = make_docs_df(spark, [(1, long_text), (2, FOOTER), (3, FOOTER)])
    bitmaps_df = line_dedup.keep_bitmaps(docs_df)
    actual = {row.doc_id: (row.n_dropped, row.keep) for row in bitmaps_df.collect()}
    assert actual == {1: (2, {0: 2**63 - 1, 10: ~1}), 2: (1, {0: ~1})}
    plan = (
        line_dedup.apply_bitmaps(docs_df, bitmaps_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|InArrow|NestedLoop", plan)


def test_empty_table(spark):
    assert_tables_equal(
        line_dedup.drop_shared_lines(make_docs_df(spark, [])), make_docs_df(spark, [])
    )
