"""Byte-level BPE encoding and decoding that matches tiktoken's token ids for the same rank file.

The ranks are serialised as a SentencePiece BPE model with one piece per token. Each piece is scored
by its negated rank, so the lowest-ranked merge scores highest. Each task pre-tokenizes its texts
and runs SentencePiece on the distinct pre-tokens. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType, StructField, StructType

from carekin.llm.kernels.pieces import Decoder, Encoder, bytes_to_chars
from carekin.llm.kernels.words import iter_slices

# Pre-tokenization regex used by the GPT-2 family of vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Field numbers and enum values from SentencePiece's protobuf model schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class Tokenizer:
    """A serialised SentencePiece model, with ranks as token ids, and its pre-tokenization regex."""

    model: bytes
    pattern: str = PATTERN

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int], pattern: str = PATTERN) -> Tokenizer:
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("ranks must run from 0 without gaps or repeats")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        pieces = [
            {_PIECE: bytes_to_chars(token).encode(), _SCORE: -float(ranks[token])}
            for token in sorted(ranks, key=ranks.get)
        ]
        pieces.append({_PIECE: b"<unk>", _PIECE_TYPE: _UNKNOWN})
        normalizer_spec = {
            _NAME: b"identity",
            _ADD_PREFIX: 0,
            _TRIM_SPACES: 0,
            _ESCAPE_SPACES: 0,
        }
        model = b"".join(_encode_field(_PIECES, piece) for piece in pieces)
        model += _encode_field(_TRAINER, {_MODEL_TYPE: _BPE}) + _encode_field(
            _NORMALIZER, normalizer_spec
        )
        return cls(model, pattern)

    @classmethod
    def load(
        cls,
        name: str = MULTILINGUAL_RANKS,
        folder: str | None = None,
        pattern: str = PATTERN,
    ) -> Tokenizer:
        """Load a file of ``<base64 token> <rank>`` lines, by default from ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR to it")
        lines = map(bytes.split, Path(folder, name).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(docs: DataFrame, tokenizer: Tokenizer, output: str = "ids") -> DataFrame:
    """Replace ``text`` with its token ids, packed as little-endian uint32 values.

    Null or empty text produces no ids, and invalid UTF-8 is read as U+FFFD. Special tokens are not
    recognised and are encoded as ordinary text. An existing ``output`` column is overwritten.
    """
    docs = docs.withColumn("text", expr("make_valid_utf8(coalesce(text, ''))"))
    return _convert_column(
        docs, "text", output, partial(Encoder, tokenizer.model, tokenizer.pattern)
    )


def decode(
    encoded: DataFrame, tokenizer: Tokenizer, output: str = "decoded"
) -> DataFrame:
    """Replace ``ids`` with the decoded bytes. Null decodes as empty; an unknown id raises an error.

    The result is binary because a slice of a document's ids may end mid-character.
    """
    encoded = encoded.withColumn("ids", expr("coalesce(ids, X'')"))
    return _convert_column(encoded, "ids", output, partial(Decoder, tokenizer.model))


def _convert_column(
    df: DataFrame, column: str, output: str, start: Callable[[], Callable]
) -> DataFrame:
    """Replace ``column`` with ``output``, using a converter created by ``start`` once per task."""
    passthrough_df = df.drop(column, output)
    schema = StructType(
        [*passthrough_df.schema.fields, StructField(output, BinaryType())]
    )

    def convert_batches(batches):
        converter = None
        for batch in batches:
            converter = converter or start()
            for row_slice in iter_slices(batch.columns[-1]):
                *passthrough, values = batch[row_slice].columns
                yield pa.record_batch(
                    [*passthrough, converter(values)], names=schema.names
                )

    renamed_df = df.select(passthrough_df["*"], column).toDF(
        *(f"c{i}" for i in range(len(schema)))
    )
    return renamed_df.mapInArrow(convert_batches, schema)


def _encode_field(field_number: int, value: int | float | bytes | dict) -> bytes:
    """Encode one field in the protobuf wire format. A dict is encoded as a nested message."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, dict):
        value = b"".join(_encode_field(*item) for item in value.items())
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
