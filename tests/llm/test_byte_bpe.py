from __future__ import annotations

import base64
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carekin.llm import byte_bpe, queries
from carekin.llm.kernels.pieces import Decoder, Encoder
from tests.comparison import assert_rows_equal, assert_tables_equal, table_to_rows
from tests.llm.corpora import make_docs_df, read, dirty_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]):
    pattern = byte_bpe.PATTERN
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], byte_bpe.MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.fixture(scope="module")
def check(tokenizer, expected_ids):
    encode = Encoder(tokenizer.model, tokenizer.pattern)
    decode = Decoder(tokenizer.model)

    def assert_round_trip(texts: list[str]) -> None:
        ids = encode(pa.array(texts, pa.string()))
        assert ids.to_pylist() == list(map(expected_ids, texts))
        assert decode(ids).to_pylist() == [text.encode() for text in texts]

    return assert_round_trip


def test_job_matches_tiktoken_and_round_trips(spark, corpus, expected_ids):
    expected = [
        (
            id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        for id, text, *_ in table_to_rows(read(corpus, "documents"))
        for ids in [expected_ids(text)]
    ]
    assert_rows_equal(queries.token_round_trip(spark, corpus), expected)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n\t\x1c\x85'stre1a.▁"), min_size=1))
def test_round_trips_arbitrary_text(check, texts):
    check(texts)


def test_round_trips_wide_unicode_range_and_long_runs(check):
    code_points = [*range(0xD800), *range(0xE000, 0x40000, 3)]
    check(
        ["".join(f"{chr(cp)}'s" for cp in code_points), "a" * 10_001, " " * 5_000 + "x"]
    )


def test_token_unreachable_by_merges_is_encoded_as_single_token():
    ranks = SINGLE_BYTES | {b"aa": 256, b"abc": 257}
    tokenizer = byte_bpe.Tokenizer.from_ranks(ranks)
    texts = ["abc", "abcd", "aaa"]
    actual = Encoder(tokenizer.model, tokenizer.pattern)(pa.array(texts))
    assert actual.to_pylist() == list(map(make_reference_encoder(ranks), texts))


def test_round_trips_dirty_rows_and_empty_table(spark, tokenizer):
    for rows in (dirty_rows(), []):
        expected = make_docs_df(spark, [(id, text or "") for id, text in rows])
        encoded = byte_bpe.encode(make_docs_df(spark, rows), tokenizer)
        decoded = byte_bpe.decode(encoded, tokenizer, "text")
        actual = decoded.withColumn("text", decoded["text"].cast("string")).toArrow()
        assert_tables_equal(actual.select(expected.columns), expected)


def test_rejects_incomplete_vocabularies():
    with pytest.raises(ValueError, match="without gaps"):
        byte_bpe.Tokenizer.from_ranks(SINGLE_BYTES | {b"ab": 300})
    with pytest.raises(ValueError, match="256 single bytes"):
        byte_bpe.Tokenizer.from_ranks({b"a": 0})
