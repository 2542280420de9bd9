from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from carekin.llm import byte_bpe
from carekin.sources.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    make_docs_df,
    to_arrow_table,
    apply_edits,
    random_text,
    dirty_rows,
    words_of,
)

FOOTER = "This made-up footer is on many pages."
BENCHMARK_ITEM = random_text("item", 30)
ROWS = [
    (1, random_text("clean", 100, 20)),
    (2, "buy now " * 40),
    *(
        (doc_id, f"{random_text(('page', doc_id), 50)}\n{FOOTER}")
        for doc_id in (3, 4, 5)
    ),
    (6, random_text("original", 200)),
    (7, apply_edits(random_text("original", 200), 2, 0)),
    (8, f"{random_text('before', 50)} {BENCHMARK_ITEM} {random_text('after', 50)}"),
    # If the quality filter did not drop this row first, line dedup would keep the footer here.
    (9, FOOTER),
]


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        to_arrow_table([(1, BENCHMARK_ITEM)], "item_id"), tmp_path / "benchmark.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": [1, 2], "quality": [1, 0]}), tmp_path / "labels.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder, tokenizer):
    pq.write_table(to_arrow_table(ROWS), f"{folder}/documents.parquet")
    result_df = byte_bpe.decode(corpus_pipeline.run(spark, folder), tokenizer)
    expected = [
        ROWS[0],
        *((doc_id, random_text(("page", doc_id), 50)) for doc_id in (3, 4)),
        *ROWS[4:6],
    ]
    assert_rows_equal(
        result_df.filter("round_trip").selectExpr("doc_id", "string(decoded)"), expected
    )


def test_stages_handle_dirty_rows_and_preserve_schema(spark, folder):
    rows = ROWS + dirty_rows()
    docs_df = materialize(
        make_docs_df(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    prose_rows = [
        row for row in rows if (row[1] or "").endswith(".") and row != ROWS[-1]
    ]
    expected_by_stage = {
        "quality_rules": prose_rows,
        "line_dedup": [row for row in rows if words_of(row[1])],
        "near_duplicates": set(rows) - {ROWS[6], (9_006, "One")},
        "decontamination": [row for row in rows if row != ROWS[7]],
    }
    for name, stage in filters:
        result_df = materialize(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes, name
        assert_rows_equal(
            result_df.select("doc_id"),
            [(doc_id,) for doc_id, _ in expected_by_stage[name]],
        )
        assert result_df.filter("NOT n_chars <=> length(text)").isEmpty(), name
        assert_rows_equal(
            result_df.filter("doc_id = 1").select("doc_id", "text"), ROWS[:1]
        )
    assert encode(spark, docs_df, folder).filter("round_trip").count() == len(rows)


def test_empty_corpus(spark, folder):
    pq.write_table(to_arrow_table([]), f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "round_trip"]
        and result_df.isEmpty()
    )


def test_encoding_stage_uses_one_python_worker_per_task(spark, capsys):
    docs_df = spark.createDataFrame(
        [(1, "two words"), (2, None)], "doc_id BIGINT, text STRING"
    )
    (encoded_df := corpus_pipeline.encode_texts(spark, docs_df, "")).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    actual = encoded_df.selectExpr("doc_id", "n_tokens > 0", "round_trip").collect()
    assert sorted(actual) == [(1, True, True), (2, False, True)]
