"""Byte-level BPE encoding and decoding, backed by SentencePiece.

SentencePiece merges the adjacent pair whose result has the highest score, while byte-level BPE
merges the one with the lowest rank. A SentencePiece model whose pieces are the tokens, mapped to
one character per byte and scored by negative rank, therefore gives the same ids without training.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.columns import ColumnOrName, to_column
from lotwatch.llm.arrays import RaggedArray, sizes_to_offsets
from lotwatch.llm.frames import make_text_udf
from lotwatch.llm.texts import TextBatch
from lotwatch.llm.vocabulary import (
    SPLIT_PATTERN,
    TOKEN_ID_DTYPE,
    encode_by_distinct_words,
    from_letters,
    read_ranks,
    to_letters,
)

# Field numbers and enum values from SentencePiece's protobuf schema, one message per line.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2

# The format requires an unknown piece and forbids an empty one. No byte maps to a space character,
# so input text can never match these placeholders.
_UNKNOWN_PIECE = "<unknown token>"
_EMPTY_PIECE = "<empty token>"
#: Encoding batch size. Larger batches deduplicate more words but use more memory.
_ENCODE_BYTES = 2 << 20


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize tokens as a SentencePiece BPE model (``.model`` format) with ids equal to ranks."""

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        fields = {
            _PIECE_TEXT: text.encode(),
            _PIECE_SCORE: score,
            _PIECE_TYPE: piece_type,
        }
        return _encode_message({_PIECES: _encode_message(fields)})

    pieces = [
        encode_piece(to_letters(token) or _EMPTY_PIECE, -float(rank), _NORMAL)
        for rank, token in enumerate(tokens)
    ]
    disabled_options = dict.fromkeys(
        [_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES], 0
    )
    normalizer_spec = _encode_message({_NAME: b"identity", **disabled_options})
    specs = {
        _TRAINER: _encode_message({_MODEL_TYPE: _BPE}),
        _NORMALIZER: normalizer_spec,
    }
    return b"".join(
        [*pieces, encode_piece(_UNKNOWN_PIECE, 0.0, _UNKNOWN), _encode_message(specs)]
    )


class ByteBpe:
    """Column functions that encode and decode with one vocabulary, row by row, without a shuffle.

    Special token strings are encoded as ordinary text. Letter and digit classification follows
    the Unicode version of the ``regex`` module.
    """

    def __init__(self, tokens: Sequence[bytes]):
        self.model = serialize_model(tokens)

    @classmethod
    def from_ranks(cls, path: str | Path) -> ByteBpe:
        """Load a ``.tiktoken`` file. The model is shipped with tasks, so executors need no file."""
        return cls(read_ranks(path))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as packed ``TOKEN_ID_DTYPE`` ids. Null or empty text yields none."""
        encode_udf = make_text_udf(_Codec(self.model).encode, "binary", _ENCODE_BYTES)
        return encode_udf(to_column(text).cast("string"))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode packed ids to bytes. Null yields empty bytes; out-of-vocabulary ids raise."""
        return make_text_udf(_Codec(self.model).decode, "binary")(ids)


def token_count(ids: ColumnOrName) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


class _Codec:
    """Executor-side encoder and decoder that loads its model lazily."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _pieces(self) -> list[str]:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return [piece.replace(_EMPTY_PIECE, "") for piece in pieces]

    @cached_property
    def _ids_of_piece(self) -> dict[str, list[int]]:
        return {piece: [rank] for rank, piece in enumerate(self._pieces)}

    @cached_property
    def _bytes_of_id(self) -> pa.Array:
        return pa.array(map(from_letters, self._pieces), pa.large_binary())

    def encode(self, texts: TextBatch) -> pa.Array:
        return encode_by_distinct_words(texts, self._encode_words).to_binary()

    def decode(self, packed: TextBatch) -> pa.Array:
        tokens = RaggedArray.from_binary(
            self._bytes_of_id.take(np.frombuffer(packed.data, TOKEN_ID_DTYPE))
        )
        offsets = tokens.offsets[packed.offsets // TOKEN_ID_DTYPE.itemsize]
        return RaggedArray(tokens.values, offsets).to_binary()

    def _encode_words(self, words: list[bytes]) -> RaggedArray:
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall
        splits, word_offsets = [], [0]
        for word in words:
            splits += pre_tokenize(word.decode(errors="replace"))
            word_offsets.append(len(splits))
        pre_tokens = pa.array(splits, pa.binary()).dictionary_encode()
        merged = self._merge(pre_tokens.dictionary.to_numpy(zero_copy_only=False))
        ids = merged.take(pre_tokens.indices.to_numpy())
        return RaggedArray(ids.values, ids.offsets[word_offsets])

    def _merge(self, pre_tokens: Sequence[bytes]) -> RaggedArray:
        strings = list(map(to_letters, pre_tokens))
        merged = self._processor.encode(strings, num_threads=1) if strings else []
        # A pre-token in the vocabulary maps to a single id, even if no merge sequence produces it.
        ids = list(map(self._ids_of_piece.get, strings, merged))
        offsets = sizes_to_offsets(list(map(len, ids)))
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), offsets
        )


def _encode_message(fields: dict[int, bytes | float | int]) -> bytes:
    """Encode fields, keyed by field number, in the protobuf wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
