"""Byte-level BPE vocabulary loading and shared encoding helpers.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value, the format that
training data loaders memory-map.
"""

from __future__ import annotations

import base64
import codecs
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np

from lotwatch.llm.arrays import RaggedArray
from lotwatch.llm.texts import TextBatch, byte_class

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization regex for these vocabularies. Merges never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BREAKS = byte_class(" \n")
_WHITESPACE_END_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}
_NOT_WHITESPACE_END = bytes(value not in _WHITESPACE_END_BYTES for value in range(256))


def _byte_alphabet() -> str:
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return "".join(
        ch if ch.isprintable() and ch != " " else next(substitutes) for ch in chars
    )


#: One visible character per byte value: its Latin-1 character, or a substitute from U+0100 upward.
BYTE_ALPHABET = _byte_alphabet()
_CHAR_TO_BYTE = {ord(ch): value for value, ch in enumerate(BYTE_ALPHABET)}


def to_letters(data: bytes) -> str:
    """Map each byte to its character in ``BYTE_ALPHABET``."""
    return codecs.charmap_decode(data, "strict", BYTE_ALPHABET)[0]


def from_letters(letters: str) -> bytes:
    """Map ``BYTE_ALPHABET`` characters back to bytes; the inverse of ``to_letters``."""
    return letters.translate(_CHAR_TO_BYTE).encode("latin-1")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return a file's path in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def read_ranks(path: str | Path) -> list[bytes]:
    """Read the tokens of a ``.tiktoken`` file, ordered by rank."""
    pairs = (
        line.partition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return _sort_by_rank(
        {int(rank): base64.b64decode(token) for token, _, rank in pairs}
    )


def read_tokenizer_json(path: str | Path) -> tuple[list[bytes], dict[str, int]]:
    """Read regular tokens (by id) and special tokens from a ``tokenizers`` byte-level BPE file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if config["normalizer"] or not is_plain:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    regular = {
        rank: from_letters(token)
        for token, rank in model["vocab"].items()
        if token not in special
    }
    return _sort_by_rank(regular), special


def encode_by_distinct_words(
    texts: TextBatch, encode: Callable[[list[bytes]], RaggedArray]
) -> RaggedArray:
    """Return the token ids of each text, encoding each distinct word only once.

    A word here includes its leading whitespace. ``SPLIT_PATTERN`` always splits where whitespace
    follows non-whitespace, so a word encodes the same in isolation as it does in context.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = texts.flags(_NOT_WHITESPACE_END)[:-1] & texts.flags(_BREAKS)[1:]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = (
        RaggedArray(np.frombuffer(texts.data, np.uint8), boundaries)
        .to_binary()
        .dictionary_encode()
    )
    encoded = encode(words.dictionary.to_numpy(zero_copy_only=False).tolist())
    ids = RaggedArray.from_binary(
        encoded.to_binary().take(words.indices), TOKEN_ID_DTYPE
    )
    return RaggedArray(
        ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
    )


def _sort_by_rank(tokens: dict[int, bytes]) -> list[bytes]:
    if set(tokens) != set(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    if not {bytes([value]) for value in range(256)} <= set(tokens.values()):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    return [tokens[rank] for rank in range(len(tokens))]
