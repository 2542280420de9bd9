"""Synthetic test corpora: random text and edge-case rows."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "doc",
        "text_hash",
        "id_hash",
        "found",
        "row",
        "count",
        "size",
        "key",
        "keep",
        "kept",
    ),
    *(
        "lines",
        "seed",
        "cell",
        "bits",
        "score",
        "label",
        "held_out",
        "n_tokens",
        "odd.name",
    ),
]


def random_text(seed: object, num_words: int, line: int = 0) -> str:
    """Generate sentences of random words unique to ``seed``, with ``line`` words per line if set."""
    rng = random.Random(repr(seed))
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=6))
        for _ in range(num_words)
    ]
    return "".join(
        word + "." * (n % 5 == 0) + ("\n" if line and n % line == 0 else " ")
        for n, word in enumerate(words, 1)
    ).rstrip()


def apply_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(repr(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def edge_case_rows() -> Rows:
    """Return edge-case rows with unique ids, so that SQL queries can distinguish them."""
    texts = [
        *(
            None,
            "",
            " ",
            "\n",
            "\n\n \t\r\v\f\n",
            "one",
            "One",
            "two words",
            "É é İ K ß",
        ),
        *("no break here\x85or\x1chere", "nul\0byte \0", "\U0001f9a0 中文 " * 12),
        *(
            "x" * 70_000,
            "again " * 3_000,
            "dos line\r\n" * 30,
            "<|endoftext|> <unk> ▁ it's 12",
        ),
        random_text("long", 90_000, line=9),
    ]
    boundary_id_rows = [
        (-(2**63), random_text("least", 60)),
        (2**63 - 1, random_text("most", 60)),
    ]
    return [*enumerate(texts, 9_000), *boundary_id_rows]


def dirty_rows() -> Rows:
    """Return ``edge_case_rows`` plus null ids, duplicate rows and one id with two texts."""
    duplicate = (8_000, random_text("twice", 70, 10))
    null_id_row = (None, random_text("nameless", 70, 10))
    other_rows = [
        (None, None),
        (None, random_text("other", 70)),
        (8_001, random_text(1, 70)),
        (8_001, random_text(2, 70)),
    ]
    return [
        *edge_case_rows(),
        duplicate,
        duplicate,
        duplicate,
        null_id_row,
        null_id_row,
        (8_002, ""),
        (8_002, ""),
        *other_rows,
    ]


def to_arrow_table(rows: Rows, id_column: str = "doc_id") -> pa.Table:
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    return pa.table([[row[0] for row in rows], [row[1] for row in rows]], schema=schema)


def make_docs_df(spark, rows: Rows) -> DataFrame:
    """Build a documents DataFrame with nullable ``lang``, ``source`` and conflicting columns."""
    table = to_arrow_table(rows)
    for name in ["lang", "source", *CONFLICTING_COLUMNS]:
        values = [None if id is None else f"{name}{id % 2}" for id, _ in rows]
        table = table.append_column(name, pa.array(values, pa.string()))
    return spark.createDataFrame(table)


def make_labels_df(spark, column: str, labels: Iterable[tuple]) -> DataFrame:
    rows = [dict(zip(("doc_id", column), label)) for label in labels]
    schema = pa.schema({"doc_id": pa.int64(), column: pa.int32()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def read(folder: str, table: str) -> pa.Table:
    return pq.read_table(Path(folder, f"{table}.parquet"))


def run_sql(statement: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()
