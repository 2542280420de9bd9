from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from carekin.llm import linking, minhash_dedup, queries, queries_sql
from carekin.llm.kernels import minima
from carekin.sources.scratch import materialize
from tests.comparison import assert_rows_equal, assert_tables_equal
from tests.llm.corpora import make_docs_df, apply_edits, random_text, read, run_sql

COMPONENT_COLUMNS = ["doc_id", "n_shingles", "component_id", "component_size"]


def test_job_matches_reference_sql(spark, corpus):
    expected = run_sql(
        queries_sql.MINHASH_COMPONENTS, documents=read(corpus, "documents")
    )
    assert_tables_equal(queries.minhash_components(spark, corpus), expected)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared", [0, 20, 40])
def test_estimates_and_band_collisions_track_jaccard_similarity(bits, shared):
    scheme = minima.MinHashScheme(1, Fraction(4, 5), bits, 1e-6)
    similarity = shared / 50
    word_lists = [[f"{pair_id}-{i}" for i in range(50)] for pair_id in range(2_000)]
    spans = slice(25 + shared // 2), slice(25 - shared // 2, None)
    sides = [
        scheme.profiles(pa.array(" ".join(words[span]) for words in word_lists))
        for span in spans
    ]
    estimates = scheme.estimate(
        *(scheme.unpack(side.field("signature")) for side in sides)
    )
    match_prob = similarity + (1 - similarity) / 2**bits
    expected_std = (match_prob * (1 - match_prob) / minima.NUM_HASHES) ** 0.5 / (
        1 - 2.0**-bits
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() == pytest.approx(expected_std, rel=0.1)

    band_matches = np.equal(
        *(np.array(side.field("bands").to_pylist()) for side in sides)
    )
    assert band_matches.mean() == pytest.approx(
        similarity**scheme.band_length, abs=0.005
    )
    assert (band_matches.any(axis=1) & (estimates >= scheme.least_estimate)).all() == (
        similarity == 0.8
    )


def test_large_clusters_above_or_below_threshold_do_not_materialize_all_pairs(
    spark, monkeypatch
):
    row_counts = []

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    for module in (minhash_dedup, linking):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    above_threshold = [
        (doc_id, apply_edits(random_text("linked", 150), 1, doc_id))
        for doc_id in range(1_500)
    ]
    below_threshold = [
        (doc_id, f"{random_text('apart', 104)} {random_text(doc_id, 13)}")
        for doc_id in range(2_000, 3_000)
    ]
    result_df = minhash_dedup.duplicate_groups(
        make_docs_df(spark, above_threshold + below_threshold)
    )
    expected = [(doc_id, 0) for doc_id, _ in above_threshold] + [
        (doc_id, doc_id) for doc_id, _ in below_threshold
    ]
    assert_rows_equal(result_df.select("doc_id", "component_id"), expected)
    assert max(row_counts) < 50 * len(expected)


def test_deduplicates_at_threshold_keeping_min_id_and_all_columns(spark):
    rows = [
        (2, "a b c d"),
        (2, "a b c d"),
        (3, "A b c d e"),
        (4, "a b c"),
        (5, None),
        (5, None),
    ]
    result_df = minhash_dedup.drop_duplicates(
        make_docs_df(spark, rows), shingle_words=1
    )
    assert_tables_equal(result_df, make_docs_df(spark, [rows[0], *rows[3:5]]))


def test_empty_table_and_invalid_threshold(spark):
    assert_rows_equal(minhash_dedup.duplicate_groups(make_docs_df(spark, [])), [])
    with pytest.raises(ValueError, match="so low a threshold"):
        minhash_dedup.duplicate_groups(make_docs_df(spark, []), threshold=0.01)
