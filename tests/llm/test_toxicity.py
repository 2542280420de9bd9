"""Tests for toxicity scoring. All insults and sentences are synthetic test data."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from carekin.llm import queries, toxicity
from carekin.llm.kernels import subsequences
from tests import brute_force
from tests.comparison import assert_rows_equal, table_to_rows
from tests.llm.corpora import (
    make_docs_df,
    make_labels_df,
    random_text,
    read,
    dirty_rows,
)

INSULTS = ["numbskull", "blockhead", "halfwit"]


def reference_kernel(a: bytes, b: bytes) -> float:
    def extract_features(word: bytes) -> Counter:
        weights = Counter()
        for (i, x), (_, y), (k, z) in combinations(enumerate(b"\0" + word + b"\0"), 3):
            weights[x, y, z] += subsequences.DECAY ** (k - i - 2)
        return weights

    def dot(left: Counter, right: Counter) -> float:
        return sum(weight * right[key] for key, weight in left.items())

    a, b = extract_features(a), extract_features(b)
    return dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5


words = st.lists(
    st.text("abcé", min_size=1, max_size=10).map(str.encode), min_size=1, max_size=5
)


@settings(deadline=None, database=None)
@given(words, words)
def test_subsequence_kernel_matches_brute_force(landmarks, query_words):
    actual = subsequences.Landmarks(np.array(landmarks)).kernel(np.array(query_words))
    assert np.allclose(
        actual,
        [[reference_kernel(a, b) for b in landmarks] for a in query_words],
        atol=1e-5,
    )


def test_spell_strips_filler_characters_and_splits_long_words():
    texts = [
        "You H.a-l*f1wit!",
        "so h a l f w i t",
        None,
        "42 ...",
        "a" * 20 + "b" * 11,
    ]
    long_word_windows = [b"a" * 20, b"a" * 10 + b"b" * 10, b"b" * 11]
    expected = [[b"you", b"halfwit"], [b"so", b"halfwit"], [], [], long_word_windows]
    assert subsequences.spell(pa.array(texts)).to_pylist() == expected


def test_scores_match_reference_decision_function(spark):
    landmarks = {b"halfwit": 1.5, b"abc": 1.25, b"def": 1.25, b"half": -0.5}
    classifier = subsequences.WordClassifier(
        np.array([*landmarks]), np.array([*landmarks.values()])
    )
    model = toxicity.ToxicityModel(classifier, (-1.0, 3.0, 0.5, 2.0))
    texts = [
        "a halfwxit wrote half",
        "def or abc",
        "abc or def",
        "all is well",
        "halfwit",
    ]
    actual = sorted(
        table_to_rows(
            toxicity.score_toxicity(make_docs_df(spark, list(enumerate(texts))), model)
        )
    )

    def margin(word: str) -> float:
        return (
            sum(
                weight * reference_kernel(word.encode(), w)
                for w, weight in landmarks.items()
            )
            - 1
        )

    for doc_words, (_, score, top_word) in zip(map(str.split, texts), actual):
        *_, second_margin, top_margin = np.clip(
            sorted([-1, *map(margin, doc_words)]), -1, 1
        )
        density = np.mean([margin(word) > 0 for word in doc_words])
        log_odds = np.dot(
            model.calibration,
            [1, top_margin, second_margin, min((100 * density) ** 0.5, 1.5)],
        )
        assert np.isclose(score, 1 / (1 + np.exp(-log_odds)), atol=1e-5)
        assert top_word == max(doc_words, key=margin)


def test_detects_obfuscated_insults_at_any_position(spark):
    sentences = [(random_text(n, 10), False) for n in range(600)] + [
        (None, True),
        ("unsure", None),
    ]
    sentences += [
        (f"{random_text(n, 4)} {INSULTS[n % 3]} {random_text(-n, 4)}", True)
        for n in range(60)
    ]
    labelled_df = spark.createDataFrame(sentences, "text STRING, toxic BOOLEAN")
    model = toxicity.fit_on_sentences(labelled_df)
    obfuscated = [
        "NUMBSKULL",
        "numbskxull",
        "numskull",
        "bl*ck.head",
        "blockheaad",
        "h a l f w i t",
    ]
    toxic_rows = [
        (n, f"{random_text(('new', n), 30)} {word}")
        for n, word in enumerate(obfuscated)
    ]
    toxic_rows.append((99, f"{random_text('long', 40_000)} halfwit"))
    scores_df = toxicity.score_toxicity(
        make_docs_df(spark, toxic_rows + dirty_rows()), model
    )
    expected = [(id, True) for id, _ in toxic_rows] + [
        (id, False) for id, _ in dirty_rows()
    ]
    assert_rows_equal(scores_df.selectExpr("doc_id", "score >= 0.7"), expected)
    assert_rows_equal(
        scores_df.filter("doc_id IN (99, 9000)").select("witness"),
        [("halfwit",), (None,)],
    )


def test_auc_and_accuracy_on_held_out_documents(spark, larger_sample):
    rows_by_id = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, larger_sample).collect()
    }
    assert len(rows_by_id) == read(larger_sample, "documents").num_rows
    for id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(b"%d" % id) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    # Exclude garbled documents: they keep their label even if they no longer contain an insult.
    labels = table_to_rows(read(larger_sample, "labels"))
    test_set = [
        (toxic, rows_by_id[id])
        for id, quality, toxic in labels
        if rows_by_id[id].held_out and quality
    ]
    assert (
        brute_force.auc(*zip(*((toxic, row.score) for toxic, row in test_set))) >= 0.98
    )
    assert np.mean([toxic == row.predicted for toxic, row in test_set]) >= 0.97


def test_fit_and_score_handle_empty_tables(spark):
    model = toxicity.fit_on_documents(
        make_docs_df(spark, []), make_labels_df(spark, "toxic", [])
    )
    assert_rows_equal(toxicity.score_toxicity(make_docs_df(spark, []), model), [])
