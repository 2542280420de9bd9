"""Byte-level BPE using a SentencePiece model that represents each byte as one character."""

from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from carekin.llm.kernels.arrays import pack_binary, unpack_binary

# Byte b maps to the character U+0100 + b, a range that SentencePiece never treats specially.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"
MAX_CACHE_SIZE = 400_000


def bytes_to_chars(data):
    return data.decode("latin-1").translate(_BYTE_TO_CHAR)


def to_bytes(chars):
    return chars.translate(_CHAR_TO_BYTE).encode("latin-1")


def _get_token_bytes(processor):
    """Return the bytes for each token ID, except the final unknown token, which never occurs."""
    return [
        to_bytes(piece)
        for piece in processor.id_to_piece(list(range(processor.unk_id())))
    ]


class Encoder:
    """Encodes texts as token IDs, packed as unsigned 32-bit integers."""

    def __init__(self, model, pattern):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.pattern = regex.compile(pattern)
        self.careful_pattern = Split(Regex(pattern), "removed", invert=True)
        # A pre-token in the vocabulary maps directly to its ID, even if no merges produce it.
        self.whole = {
            token.decode(errors="surrogateescape"): array("I", [rank]).tobytes()
            for rank, token in enumerate(_get_token_bytes(self.processor))
        }
        self.known = dict(self.whole)

    def __call__(self, texts):
        has_unassigned = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        pre_tokens = list(map(self._pre_tokens, texts.to_pylist(), has_unassigned))
        if len(self.known) > MAX_CACHE_SIZE:
            self.known = dict(self.whole)
        uncached = list(set(chain.from_iterable(pre_tokens)).difference(self.known))
        ids = self.processor.encode(
            [bytes_to_chars(word.encode()) for word in uncached], num_threads=1
        )
        self.known.update(
            zip(uncached, (array("I", word_ids).tobytes() for word_ids in ids))
        )
        return pa.array(
            [b"".join(map(self.known.get, words)) for words in pre_tokens], pa.binary()
        )

    def _pre_tokens(self, text, has_unassigned):
        """Pre-tokenize a text. Regex engines classify the newest Unicode characters differently, so
        texts with any use the slower engine, whose tables match the common tokenizer libraries.
        """
        if has_unassigned:
            return [word for word, _ in self.careful_pattern.pre_tokenize_str(text)]
        return self.pattern.findall(text, concurrent=False)


class Decoder:
    """Decodes packed token IDs back to bytes."""

    def __init__(self, model):
        self.tokens = pa.array(
            _get_token_bytes(SentencePieceProcessor(model_proto=model)), pa.binary()
        )

    def __call__(self, encoded):
        ids, bounds = unpack_binary(encoded, "<u4")
        data, offsets = unpack_binary(self.tokens.take(ids), np.uint8)
        return pack_binary(data, offsets[bounds])
