"""Streaming recovery tests. Each stream receives half its files, fails between writing a batch and
committing it, then restarts with the rest. The result must match the batch query over all rows.
"""

from __future__ import annotations

from contextlib import contextmanager
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from carekin.functions.features import FeatureKeys
from carekin.operators import folded_graph
from carekin.operators.patients import DOMAINS
from carekin.sources.outputs import Output
from carekin.streaming import (
    neighbours,
    neighbours_sql,
    predictions,
    records,
    records_sql,
)
from carekin.streaming.arrivals import Arrivals
from tests import brute_force, odd_tables
from tests.comparison import (
    assert_rows_equal,
    assert_tables_equal,
    table_to_rows,
    run_sql,
)
from tests.odd_tables import row

CLINICAL_TABLES = [domain.table for domain in DOMAINS]


@pytest.fixture
def interrupted(tmp_path, monkeypatch):
    original_publish = Output.publish

    @contextmanager
    def publish_then_fail(self, label=None):
        with original_publish(self, label) as version:
            yield version
        if label == "batch0":
            raise InterruptedError("stopped on purpose")

    def run_with_restart(job, *args, tables: dict):
        def write_and_process(part: int):
            for table, rows in tables.items():
                (tmp_path / table).mkdir(exist_ok=True)
                pq.write_table(
                    odd_tables.to_arrow_table(table, rows[part::2]),
                    tmp_path / table / f"{part}.parquet",
                )
            return job(
                *args, Arrivals(str(tmp_path), files_per_batch=1), tmp_path / "out"
            )

        monkeypatch.setattr(Output, "publish", publish_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            write_and_process(0)
        return write_and_process(1)

    return run_with_restart


def edge_case_rows(*tables: str) -> dict:
    return odd_tables.shuffle_rows(
        {table: odd_tables.build()[table] for table in tables}
    )


def test_observations_are_ingested_exactly_once_with_all_columns(
    spark, odd, interrupted
):
    actual = interrupted(
        records.ingest_observations, spark, odd, tables=edge_case_rows("observation")
    )
    assert_tables_equal(actual, run_sql(odd, records_sql.STORED_OBSERVATIONS))


def test_profiles_match_batch_query(spark, odd, interrupted):
    actual = interrupted(
        records.track_profiles, spark, odd, tables=edge_case_rows(*CLINICAL_TABLES)
    )
    assert_tables_equal(actual, run_sql(odd, records_sql.PATIENT_PROFILES))


def test_watched_neighbours_match_batch_query(spark, odd, interrupted):
    actual = interrupted(
        neighbours.watch_neighbours, spark, odd, tables=edge_case_rows(*CLINICAL_TABLES)
    )
    assert_tables_equal(actual, run_sql(odd, neighbours_sql.WATCHED_NEIGHBOURS))


def test_streamed_concept_id_does_not_collide_with_age_feature_key(spark, tmp_path):
    (age_key,) = spark.range(1).select(FeatureKeys().key("'age'", "70")).first()
    person_rows = [
        row("person", 1, 1, 1990),
        row("person", 2, 1, 1950),
        row("person", 3, 1, 1950),
    ]
    source = odd_tables.write(tmp_path / "in", {"person": person_rows})
    for table in CLINICAL_TABLES:
        (tmp_path / table).mkdir()
        rows = [row(table, id, id, age_key) for id in (1, 3)]
        pq.write_table(
            odd_tables.to_arrow_table(table, rows), tmp_path / table / "first.parquet"
        )
    watched = spark.range(1, 2).toDF("person_id")
    actual = neighbours.watch_neighbours(
        spark, source, Arrivals(str(tmp_path)), watched=watched
    )
    assert_rows_equal(actual, [(1, 1, 3, 3 / 5), (1, 2, 2, 2 / 5)])


def test_new_neighbour_is_added_without_full_search(spark, tmp_path, monkeypatch):
    tables = {
        "person": [row("person", id, 1, 1950) for id in (1, 2)]
        + [row("person", 3, 9, 1950)]
    }
    tables["person"] += [row("person", id, 8, 1990) for id in range(100, 200)]
    source = odd_tables.write(tmp_path / "in", tables)
    watched = spark.range(1, 2).toDF("person_id")

    def write_and_process(filename: str, person_id: int, concepts: list[int]):
        for table in CLINICAL_TABLES:
            (tmp_path / table).mkdir(exist_ok=True)
            rows = [row(table, 0, person_id, concept) for concept in concepts]
            pq.write_table(
                odd_tables.to_arrow_table(table, rows), tmp_path / table / filename
            )
        arrivals = Arrivals(str(tmp_path))
        return neighbours.watch_neighbours(
            spark, source, arrivals, tmp_path / "out", watched, k=1
        )

    assert_rows_equal(
        write_and_process("first.parquet", 1, [5, 6, 7]), [(1, 1, 2, 3 / 6)]
    )
    with monkeypatch.context() as patch:
        patch.delattr(neighbours, "_search_everyone")
        assert_rows_equal(
            write_and_process("second.parquet", 3, [5, 6]), [(1, 1, 3, 4 / 7)]
        )

    # When a neighbour's score drops, the runner-up replaces it without writing a table of all patients.
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path, *options):
        original_parquet(writer, path, *options)
        row_counts.append(pq.read_table(path).num_rows)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert_rows_equal(
        write_and_process("third.parquet", 3, [20, 21, 22]), [(1, 1, 2, 3 / 6)]
    )
    assert 0 < max(row_counts) < 20


def test_requests_are_processed_exactly_once(spark, odd, interrupted):
    actual = interrupted(
        neighbours.answer_requests, spark, odd, tables=edge_case_rows("lookup_request")
    )
    assert_tables_equal(actual, run_sql(odd, neighbours_sql.REQUEST_VOTES))


def test_folded_graph_is_built_once_across_request_batches(
    spark, odd, tmp_path, monkeypatch
):
    requests = odd_tables.build()["lookup_request"]
    (input_dir := tmp_path / "lookup_request").mkdir()
    for n in range(2):
        pq.write_table(
            odd_tables.to_arrow_table(input_dir.name, requests[n::2]),
            input_dir / f"{n}.parquet",
        )
    monkeypatch.setattr(
        folded_graph,
        "write_fold",
        write_fold_spy := Mock(wraps=folded_graph.write_fold),
    )
    actual = neighbours.answer_requests(
        spark, odd, Arrivals(str(tmp_path), files_per_batch=1)
    )
    assert_tables_equal(actual, run_sql(odd, neighbours_sql.REQUEST_VOTES))
    assert write_fold_spy.call_count == 1


def test_small_request_batches_reuse_records_and_skip_graph_folding(
    spark, odd, tmp_path, monkeypatch
):
    requests = odd_tables.build()["lookup_request"]
    (input_dir := tmp_path / "lookup_request").mkdir()
    for n in range(2):
        pq.write_table(
            odd_tables.to_arrow_table(input_dir.name, requests[n::2]),
            input_dir / f"{n}.parquet",
        )
    monkeypatch.setattr(folded_graph, "FEW_FEATURES", 0)
    monkeypatch.delattr(folded_graph, "write_fold")
    monkeypatch.setattr(
        folded_graph, "_records", records_spy := Mock(wraps=folded_graph._records)
    )
    actual = neighbours.answer_requests(
        spark, odd, Arrivals(str(tmp_path), files_per_batch=1)
    )
    assert_tables_equal(actual, run_sql(odd, neighbours_sql.REQUEST_VOTES))
    assert records_spy.call_count == 1


def test_death_votes_match_batch_query(spark, odd, interrupted):
    actual = interrupted(
        neighbours.track_death_votes, spark, odd, tables=edge_case_rows("death")
    )
    assert_tables_equal(actual, run_sql(odd, neighbours_sql.DEATH_VOTES))


def test_auc_is_within_tolerance_for_clustered_and_tied_scores(spark, interrupted):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 6000)
    base_scores = rng.random(6000) + 0.3 * labels
    scores_by_run = {
        "bunched": 0.5 + 1e-9 * base_scores,
        "tied": np.floor(base_scores * 3) / 4,
    }
    lines = [
        row("prediction_line", "aborted", n, text)
        for n, text in enumerate(["(1,NaN)", "(0,0.5)", "x"])
    ]
    for run, scores in scores_by_run.items():
        lines += [
            {"run_name": run, "line_no": n, "line_text": f"({labels[n]},{scores[n]})"}
            for n in range(6000)
        ]
    actual = brute_force.group_by_first_column(
        table_to_rows(
            interrupted(predictions.track_auc, spark, tables={"prediction_line": lines})
        )
    )
    assert actual["aborted"] == [(0, 1, 2, None)]
    for run, scores in scores_by_run.items():
        expected_auc = pytest.approx(brute_force.auc(labels, scores), abs=0.002)
        assert actual[run] == [(labels.sum(), 6000 - labels.sum(), 0, expected_auc)]
