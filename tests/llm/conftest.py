from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carekin.llm.byte_bpe import Tokenizer
from tests.llm.corpora import to_arrow_table, edge_case_rows, read


@pytest.fixture(scope="session")
def corpus(sample, tmp_path_factory) -> str:
    """Path to the sample corpus plus edge-case rows, excluding the text too long for SQL."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = to_arrow_table(
        [(id, text) for id, text in edge_case_rows() if len(text or "") < 100_000]
    )
    documents = pa.concat_tables(
        [read(sample, "documents"), edge_cases], promote_options="default"
    )
    pq.write_table(documents, corpus_dir / "documents.parquet", row_group_size=50)
    for table in ("labels", "benchmark"):
        pq.write_table(read(sample, table), corpus_dir / f"{table}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()
