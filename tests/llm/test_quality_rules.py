from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from carekin.llm import quality_rules, queries, queries_sql
from carekin.llm.corpus import read_table
from carekin.llm.kernels.crf import Crf
from carekin.llm.kernels.lines import Lines
from tests.comparison import assert_rows_equal, assert_tables_equal, table_to_rows
from tests.llm.corpora import (
    make_docs_df,
    make_labels_df,
    random_text,
    read,
    run_sql,
    dirty_rows,
    words_of,
)


def test_counts_match_reference_sql(spark, corpus):
    expected = run_sql(queries_sql.QUALITY_COUNTS, documents=read(corpus, "documents"))
    result_df = queries.quality_verdicts(spark, corpus)
    assert_tables_equal(result_df.select(*expected.column_names), expected)
    assert result_df.filter("kept AND base_failed").isEmpty()


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = Crf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(7, 3))
    paths = np.array(list(product([0, 1], repeat=7)))
    scores = paths @ features @ model.weights
    scores += [
        sum(model.transitions[transition] for transition in pairwise(path))
        for path in paths
    ]
    assert (
        model.viterbi(features, np.array([0, 0, 7])) == paths[scores.argmax()]
    ).all()

    path_probs = np.exp(scores) / np.exp(scores).sum()
    label_marginals, transition_counts = model.marginals(features[:, None])
    assert np.allclose(label_marginals[:, 0], path_probs @ paths)
    assert np.isclose(
        transition_counts[0, 1], path_probs @ (np.diff(paths) == 1).sum(axis=1)
    )


def test_viterbi_breaks_ties_in_favor_of_content():
    assert (
        Crf(np.zeros(1), np.zeros((2, 2)))
        .viterbi(np.ones((5, 1)), np.array([0, 1, 5]))
        .all()
    )


def test_quality_assessment_matches_brute_force_labeling(spark, sample):
    model = quality_rules.DEFAULT_LINE_MODEL
    expected = []
    rows = [
        row[:2]
        for row in table_to_rows(read(sample, "documents"))
        if row[1].count("\n") < 10
    ]
    for doc_id, text in rows:
        char_counts = [
            len("".join(words)) for words in map(words_of, text.split("\n")) if words
        ]
        paths = np.array(list(product([1, 0], repeat=len(char_counts))))
        scores = paths @ Lines(pa.array([text])).features() @ model.weights
        scores += model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        expected.append(
            (doc_id, float(paths[scores.argmax()] @ char_counts / sum(char_counts)))
        )
    result_df = quality_rules.assess_quality(make_docs_df(spark, rows))
    assert_rows_equal(result_df.select("doc_id", "content_share"), expected)
    assert result_df.filter(
        "kept != (content_share >= 0.5 AND NOT base_failed)"
    ).isEmpty()


@pytest.mark.parametrize("lines", [1, 5, 17])
def test_training_includes_last_line_of_partial_sequence(lines):
    features = np.eye(lines)
    labels = np.zeros(lines, int)
    model = Crf(np.zeros(lines), np.zeros((2, 2))).fitted(
        features, labels, 16, penalty=1.0
    )
    assert model.weights[-1] < -0.05


def test_line_labels_alone_classify_held_out_document_quality(spark, larger_sample):
    docs_df, labels_df = (
        read_table(spark, larger_sample, table) for table in ("documents", "labels")
    )
    model = quality_rules.fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = quality_rules.assess_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    predictions_df = held_out_df.filter("n_words >= 10").selectExpr(
        "quality", "int(content_share >= 0.5) AS kept"
    )
    keep_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_training_overrides_default_rules(spark):
    rows = [
        (
            doc_id,
            (
                random_text(doc_id, 80, 10).upper()
                if doc_id % 2
                else random_text(doc_id, 80, 10)
            ),
        )
        for doc_id in range(60)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(40)]
    labels_df = make_labels_df(spark, "quality", [*label_rows, (None, 1), (41, None)])
    docs_df = make_docs_df(spark, rows)
    result_df = quality_rules.drop_low_quality(
        docs_df, quality_rules.fit_line_model(docs_df, labels_df)
    )
    assert_tables_equal(result_df, make_docs_df(spark, rows[1::2]))


def test_ambiguous_line_inherits_label_from_neighbors(spark):
    menus = "Home | About | Shop |", "<< 1 | 2 | 3 >>"
    within_menus = "\n".join([menus[0], "Overview", "", menus[1], random_text(1, 40)])
    within_prose = "\n".join([random_text(2, 20), "Overview", random_text(3, 20)])
    mostly_menus = "\n".join([*menus, "Fine words."])
    docs_df = make_docs_df(
        spark, list(enumerate([within_menus, within_prose, mostly_menus]))
    )
    result_df = quality_rules.assess_quality(docs_df).select(
        "doc_id", "kept", "boilerplate_lines"
    )
    assert_rows_equal(
        result_df, [(0, True, [0, 1, 3]), (1, True, []), (2, False, [0, 1])]
    )


def test_handles_dirty_rows_without_labels(spark):
    docs_df = make_docs_df(spark, dirty_rows())
    model = quality_rules.fit_line_model(docs_df, make_labels_df(spark, "quality", []))
    assert (model.weights == quality_rules.DEFAULT_LINE_MODEL.weights).all()
    prose_rows = [
        (doc_id, text) for doc_id, text in dirty_rows() if text and text.endswith(".")
    ]
    assert_tables_equal(
        quality_rules.drop_low_quality(docs_df, model), make_docs_df(spark, prose_rows)
    )


def test_empty_table(spark):
    assert_rows_equal(quality_rules.assess_quality(make_docs_df(spark, [])), [])
