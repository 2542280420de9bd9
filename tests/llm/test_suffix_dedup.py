from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from carekin.llm import queries, queries_sql, suffix_dedup
from carekin.llm.kernels import suffixes
from carekin.sources.scratch import materialize
from tests.comparison import assert_rows_equal, assert_tables_equal
from tests.llm.corpora import Rows, make_docs_df, random_text, read, run_sql, words_of

COUNT_COLUMNS = ["doc_id", "n_words", "repeated_words", "removed_words"]


def outcomes(rows: Rows, length: int) -> list[tuple]:
    ngram_index = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words = words_of(row[1])
        for start in range(len(words) - length + 1):
            ngram_index[hash(tuple(words[start : start + length]))].append((row, start))
    for occurrences in ngram_index.values():
        for rank, (row, start) in enumerate(
            occurrences if len(occurrences) > 1 else []
        ):
            repeated[row].update(range(start, start + length))
            removed[row].update(range(start, start + length * (rank > 0)))

    def deduplicate_text(row: tuple) -> str:
        positions = iter(range(10**9))
        word_pattern = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
        return re.sub(
            word_pattern,
            lambda m: "" if next(positions) in removed[row] else m[0],
            row[1] or "",
        )

    return [
        (
            row[0],
            len(words_of(row[1])),
            len(repeated[row]),
            len(removed[row]),
            deduplicate_text(row),
        )
        for row in rows
    ]


def overlapping_excerpts() -> Rows:
    """Embed random excerpts of one passage in filler text, so the best match is not adjacent."""
    rng = random.Random(0)
    passage = random_text("passage", 260).split()
    starts = [rng.randrange(200) for _ in range(60)]
    excerpts = [
        " ".join(passage[start : start + rng.randint(45, 64)]) for start in starts
    ]
    return [
        (i, f"{random_text(i, i % 40)}\n{excerpt} {random_text(-i, i % 7)}")
        for i, excerpt in enumerate(excerpts)
    ]


def test_job_matches_reference_sql(spark, corpus):
    expected = run_sql(
        queries_sql.REPEATED_WORD_COUNTS, documents=read(corpus, "documents")
    )
    assert_tables_equal(
        queries.repeated_passages(spark, corpus).select(*COUNT_COLUMNS), expected
    )


def test_materialized_rows_scale_linearly_for_frequent_passages(spark, monkeypatch):
    def materialize_and_count(df):
        row_counts[-1] += (materialized_df := materialize(df)).count()
        return materialized_df

    def make_text(doc_id: int) -> str:
        """Build a text whose shared line is a repeat only if both adjacent words also match."""
        line = f"a{rng.randrange(60)} {random_text('line', 48)} b{rng.randrange(n_docs // 50)}"
        return f"{random_text(doc_id, 5)} {random_text('passage', 70)} {random_text(-doc_id, 5)} {line}"

    monkeypatch.setattr(suffix_dedup, "materialize", materialize_and_count)
    # Shrink the ranges so that each passage seed spans several of them at both corpus sizes.
    monkeypatch.setattr(suffixes, "RANGE_ROWS", 200)
    rng, row_counts = random.Random(0), []
    for n_docs in (600, 3_000):
        row_counts.append(0)
        rows = [(doc_id, make_text(doc_id)) for doc_id in range(n_docs)]
        result_df = suffix_dedup.report_repeats(make_docs_df(spark, rows))
    assert_rows_equal(result_df.select(*COUNT_COLUMNS, "kept_text"), outcomes(rows, 50))
    assert 4 < row_counts[1] / row_counts[0] < 6


@pytest.mark.parametrize("length", [1, 13])
def test_matches_reference_on_two_word_vocabulary(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(40)
    ]
    result_df = suffix_dedup.report_repeats(make_docs_df(spark, rows), length)
    assert_rows_equal(
        result_df.select(*COUNT_COLUMNS, "kept_text"), outcomes(rows, length)
    )


def test_keeps_first_occurrence_and_ignores_repeats_below_min_length(spark):
    at_min_length = random_text("fifty", 50)
    too_short = random_text("fewer", 49)
    rows = [
        (2, f"late {at_min_length}\nend {too_short}"),
        (1, f"{too_short} early {at_min_length}"),
        (3, None),
    ]
    result_df = suffix_dedup.drop_repeats(make_docs_df(spark, rows))
    assert_tables_equal(
        result_df, make_docs_df(spark, [(2, f"late end {too_short}"), *rows[1:]])
    )


def test_empty_table(spark):
    assert_tables_equal(
        suffix_dedup.drop_repeats(make_docs_df(spark, [])), make_docs_df(spark, [])
    )
