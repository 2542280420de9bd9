from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from carekin.llm import jaccard_join, linking, queries, queries_sql
from carekin.llm.kernels import shingles, signature_tree
from tests import brute_force
from tests.comparison import assert_rows_equal, assert_tables_equal, table_to_rows
from tests.llm.corpora import (
    Rows,
    make_docs_df,
    apply_edits,
    ascii_lower,
    random_text,
    read,
    run_sql,
    words_of,
)


def shingle_set(text: str | None, n: int) -> set:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[i : i + n])
        for i in range(max(len(words) - n + 1, min(len(words), 1)))
    }


def similar_pairs(sets: list[set], threshold: Fraction) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    }


def reference_groups(rows: Rows, n: int, threshold: str) -> list[tuple]:
    sets = [shingle_set(text, n) for _, text in rows]
    result = []
    for group in brute_force.connected_components(
        range(len(rows)), similar_pairs(sets, Fraction(threshold))
    ):
        min_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        result += [(rows[i][0], len(sets[i]), min_id, len(group)) for i in group]
    return result


def near_duplicate_rows() -> Rows:
    """Build exact and near duplicates straddling any threshold, a chain and a shared passage."""
    texts = [
        apply_edits(random_text(n % 6, 20 + 25 * (n % 6)), n % 5, n) for n in range(120)
    ]
    chain = random_text("chain", 200).split()
    texts += [" ".join(chain[i : i + 80]) for i in range(0, 120, 4)]
    texts += [
        f"{random_text('passage', 60)} {random_text(('own', n), n)}" for n in range(30)
    ]
    texts += [random_text(0, 20).upper(), random_text(0, 20).replace(" ", "\n\t")]
    return list(zip(random.Random(0).sample(range(1_000), len(texts)), texts))


def test_job_matches_reference_sql(spark, corpus):
    expected = run_sql(
        queries_sql.NEAR_DUPLICATE_COMPONENTS, documents=read(corpus, "documents")
    )
    assert_tables_equal(queries.near_duplicate_components(spark, corpus), expected)


def test_similar_pairs_use_min_doc_id_per_shingle_set(spark):
    rows = sorted(near_duplicate_rows())
    min_ids = {
        frozenset(shingle_set(text, 2)): doc_id for doc_id, text in reversed(rows)
    }
    sets = sorted(min_ids, key=min_ids.get)
    expected = [
        (min_ids[sets[a]], min_ids[sets[b]], brute_force.jaccard(sets[a], sets[b]))
        for a, b in similar_pairs(sets, Fraction(1, 2))
    ]
    exact_pairs = [
        (min_ids[frozenset(shingle_set(text, 2))], doc_id, 1.0) for doc_id, text in rows
    ]
    expected += [pair for pair in exact_pairs if pair[0] != pair[1]]
    assert_rows_equal(
        jaccard_join.similar_pairs(make_docs_df(spark, rows + rows[:9]), 2, 0.5),
        expected,
    )


def test_threshold_is_inclusive(spark):
    at_threshold = random_text("on", 23).split()
    below_threshold = random_text("under", 24).split()
    rows = list(
        enumerate(
            map(
                " ".join,
                [
                    at_threshold,
                    at_threshold[:20],
                    below_threshold,
                    below_threshold[:20],
                ],
            )
        )
    )
    result_df = jaccard_join.near_duplicate_groups(make_docs_df(spark, rows), 4, 0.85)
    assert_rows_equal(
        result_df.select("n_shingles", "component_id"),
        [(20, 0), (17, 0), (21, 2), (17, 3)],
    )


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_materialize = jaccard_join.materialize

    def materialize_and_count(df):
        materialized_df = original_materialize(df)
        if materialized_df.columns[:2] == ["a", "b"]:
            pair_counts.append(materialized_df.count())
        return materialized_df

    for module in (jaccard_join, linking):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    base_text = random_text("base", 150)
    rows = [(doc_id, apply_edits(base_text, 1, doc_id)) for doc_id in range(3_000)]
    result_df = jaccard_join.near_duplicate_groups(make_docs_df(spark, rows))
    assert_rows_equal(
        result_df.select("component_id", "component_size").distinct(), [(0, 3_000)]
    )
    assert 3_000 <= sum(pair_counts) < 30 * 3_000


def test_keeps_one_document_per_group(spark):
    text = random_text("kept", 100)
    rows = [(3, text), (3, text), (None, text), (7, apply_edits(text, 1, 0))]
    rows += [(1, None), (2, ""), (2, "")]
    rows += [(None, random_text("nameless", 9)), (4, random_text("alone", 30))]
    result_df = jaccard_join.drop_near_duplicates(make_docs_df(spark, rows))
    assert_tables_equal(
        result_df, make_docs_df(spark, [rows[0], *rows[4:6], *rows[7:]])
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "1"])
@pytest.mark.parametrize("sides", [1, 2])
def test_candidate_pairs_have_full_recall_and_few_false_positives(threshold, sides):
    texts = [text for _, text in near_duplicate_rows()] + [
        random_text("huge", 9_000),
        random_text("huge", 8_000),
    ]
    sets = [shingle_set(text, 3) for text in texts]
    indices = range(len(texts))
    table = pa.table(
        {
            "tile": [0] * len(texts),
            "side": [n % sides + sides - 1 for n in indices],
            "member": indices,
            "label": indices,
            "size": list(map(len, sets)),
            "position": [0] * len(texts),
            "signature": shingles.signed_sets(pa.array(texts), 3).field("signature"),
        }
    ).sort_by([("side", "ascending"), ("size", "ascending")])
    batches = signature_tree.candidate_pairs(table.to_batches(50), Fraction(threshold))
    candidates = [
        tuple(sorted(pair)) for pair in table_to_rows(pa.Table.from_batches(batches))
    ]
    expected = similar_pairs(sets, Fraction(threshold))
    expected = {(a, b) for a, b in expected if sides == 1 or (a + b) % 2}
    assert expected <= set(candidates) and len(set(candidates)) == len(
        candidates
    ) < 1.2 * len(expected)


def test_empty_table_and_invalid_threshold(spark):
    assert_tables_equal(
        jaccard_join.drop_near_duplicates(make_docs_df(spark, [])),
        make_docs_df(spark, []),
    )
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join.near_duplicate_groups(make_docs_df(spark, []), threshold=0)
