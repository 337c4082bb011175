"""Pack documents into training sequences so that related texts share a context window.

The first pass computes corpus-wide BM25 statistics and a routing key for each document: a MinHash
signature of its terms. Documents with more terms in common tend to share a longer key prefix.
Documents are range-partitioned by that key into equal-sized shards. Each shard indexes its
documents and greedily fills each window with the nearest unused neighbours of its seed document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.llm.arrays import RaggedArray, mix64, sizes_to_offsets
from lotwatch.llm.bm25 import TERM_BITS, ShardIndex, hash_terms, compute_idf
from lotwatch.llm.frames import limit_arrow_batch_size, stage, make_text_udf
from lotwatch.llm.texts import TextBatch, iter_chunks
from lotwatch.llm.vocabulary import (
    SPLIT_PATTERN,
    TOKEN_ID_DTYPE,
    encode_by_distinct_words,
    read_tokenizer_json,
)

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)

#: Routing key layout: bits per MinHash value, and number of MinHash values.
_HASH_BITS, _MIN_HASHES = 7, 9
#: Per-row overhead added to the text size, so that empty texts also count towards shard size.
_ROW_BYTES = 256
_SEQUENCE_BITS = 32
_ENCODE_BYTES = 3 << 20
_PIECES_PER_BATCH = 256

# Corpus statistics are stored in one fixed-size vector: the document frequency of each term,
# followed by the total document count and the total term count.
_DOC_FREQUENCY_SLICE = slice(0, 1 << TERM_BITS)
_DOCUMENTS, _TERMS, _COUNTERS = range(
    _DOC_FREQUENCY_SLICE.stop, _DOC_FREQUENCY_SLICE.stop + 3
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    separator_id: int,
    window: int = 2048,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens and return ``PIECE_SCHEMA`` rows.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with
    ``separator_id``, giving ``doc_tokens`` tokens. A piece stores ``length`` of these tokens from
    position ``start`` in the binary ``ids`` column, and begins at ``offset`` in its sequence. Every
    token belongs to exactly one piece. A document that overflows a window is split and seeds the
    next window, so only the last sequence of a shard can be incomplete.

    Null or empty text produces only the separator. All rows are packed, including duplicates and
    rows with a null id. Ties are broken by the smaller ``doc_id``. Other columns are ignored, and
    the result does not depend on how the input is partitioned.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    tokenizer = _Tokenizer(*read_tokenizer_json(tokenizer_path))
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    limit_arrow_batch_size(texts.sparkSession)
    corpus_stats, key_sizes = _compute_corpus_statistics(texts)
    idf = compute_idf(corpus_stats[_DOC_FREQUENCY_SLICE], corpus_stats[_DOCUMENTS])
    idf = texts.sparkSession.sparkContext.broadcast(idf)
    avg_doc_length = max(corpus_stats[_TERMS], 1) / max(corpus_stats[_DOCUMENTS], 1)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        column = shard["text"].combine_chunks()
        token_ids = tokenizer.encode(column, separator_id)
        terms = RaggedArray.joined(
            [hash_terms(TextBatch(column[rows])) for rows in iter_chunks(column)]
        )
        index = ShardIndex.build(*terms.counted(), idf.value, avg_doc_length)
        pieces = np.array(list(fill_windows(index, token_ids.sizes, window)))
        # Workers are reused and would otherwise retain their largest shard's memory indefinitely.
        pa.default_memory_pool().release_unused()
        return _to_arrow_table(
            pieces, shard["doc_id"], token_ids, key[0].as_py() << _SEQUENCE_BITS, window
        )

    sharded = _with_shards(texts, key_sizes, shard_bytes)
    return sharded.groupBy("shard").applyInArrow(pack_shard, PIECE_SCHEMA)


def fill_windows(
    index: ShardIndex, token_counts: np.ndarray, window: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``(doc_idx, start, length)`` for each piece of a shard, in packing order.

    The first document in a window is its seed, followed by its highest-scoring unused neighbours.
    """
    used = np.zeros(len(token_counts), bool)
    doc_idx = 0
    seed_idx = 0
    scores = None
    remaining = window
    while not used[doc_idx]:
        used[doc_idx] = True
        start, num_tokens = 0, int(token_counts[doc_idx])
        while start < num_tokens:
            if remaining == window:
                seed_idx, scores = doc_idx, None
            length = min(num_tokens - start, remaining)
            yield doc_idx, start, length
            start = start + length
            remaining = (remaining - length) or window
        if scores is None:
            scores = np.where(used, -1.0, index.scores(seed_idx))
        scores[doc_idx] = -1.0
        doc_idx = int(scores.argmax())


def _compute_corpus_statistics(texts: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """Return the corpus statistics vector and the total ``size`` in bytes per ``route`` key.

    Each task pre-aggregates its counters before the shuffle. Routing keys share the ``counter``
    column, encoded as negative values by bitwise complement.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stats = np.zeros(_COUNTERS, np.int64)
        for column in (batch["text"] for batch in batches):
            for chunk in (TextBatch(column[rows]) for rows in iter_chunks(column)):
                terms = hash_terms(chunk)
                sizes = np.diff(chunk.offsets) + _ROW_BYTES
                np.add.at(stats[_DOC_FREQUENCY_SLICE], terms.distinct().values, 1)
                stats[[_DOCUMENTS, _TERMS]] += len(terms), len(terms.values)
                yield pa.record_batch(
                    {"counter": ~_compute_routing_keys(terms), "amount": sizes}
                )
        nonzero = np.flatnonzero(stats)
        yield from pa.table({"counter": nonzero, "amount": stats[nonzero]}).to_batches(
            1 << 16
        )

    counts = texts.select("text").mapInArrow(
        aggregate_partition, "counter long, amount long"
    )
    counts = stage(
        counts.groupBy("counter").agg(F.sum("amount").alias("size")), "census"
    )
    counter_ids, totals = counts.filter("counter >= 0").toArrow().columns
    stats = np.zeros(_COUNTERS, np.int64)
    stats[counter_ids.to_numpy()] = totals.to_numpy()
    return stats, counts.filter("counter < 0").selectExpr("~counter AS route", "size")


def _compute_routing_keys(terms: RaggedArray) -> np.ndarray:
    keys = np.zeros(len(terms), np.uint64)
    has_terms = terms.sizes > 0
    values = terms.values.view(np.uint32)
    starts = terms.offsets[:-1][has_terms]
    for multiplier in mix64(np.arange(_MIN_HASHES)).astype(np.uint32) | 1:
        min_hashes = np.minimum.reduceat(values * multiplier, starts)
        keys[has_terms] = (
            keys[has_terms] << _HASH_BITS | mix64(min_hashes) >> 64 - _HASH_BITS
        )
    return keys.view(np.int64)


def _find_shard_boundaries(key_sizes: DataFrame, shard_bytes: int) -> list[np.ndarray]:
    """Return the sorted routing keys in which a shard starts, with their byte offsets and sizes."""
    partitioned = key_sizes.repartitionByRange("route").withColumn(
        "part", F.spark_partition_id()
    )
    partitioned = stage(partitioned, "routes")
    sizes = sorted(partitioned.groupBy("part").sum("size").collect())
    offsets = zip(
        (part for part, _ in sizes),
        sizes_to_offsets([size for _, size in sizes]).tolist(),
    )
    offsets = F.from_json(F.lit(json.dumps(dict(offsets))), "map<string, long>")
    local_offset = F.sum("size").over(
        Window.partitionBy("part").orderBy("route")
    ) - F.col("size")
    with_offsets = partitioned.withColumn(
        "first", offsets[F.col("part").cast("string")] + local_offset
    )
    boundaries = with_offsets.filter(
        F.pmod(-F.col("first"), F.lit(shard_bytes)) < F.col("size")
    )
    table = boundaries.select("route", "first", "size").toArrow().sort_by("route")
    return [column.to_numpy() for column in table.columns]


def _with_shards(texts: DataFrame, key_sizes: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a ``shard`` column. Only routing keys that span multiple shards are salted."""
    boundary_keys, offsets, sizes = _find_shard_boundaries(key_sizes, shard_bytes)

    def assign_shards(batch: TextBatch, salts: pa.Array) -> np.ndarray:
        keys = _compute_routing_keys(hash_terms(batch))
        idx = np.searchsorted(boundary_keys, keys, "right") - 1
        relative_offsets = np.where(
            boundary_keys[idx] == keys, salts.to_numpy() % sizes[idx], sizes[idx]
        )
        return (offsets[idx] + relative_offsets) // shard_bytes

    shard = make_text_udf(assign_shards, "long")("text", F.xxhash64("doc_id", "text"))
    return texts.select(shard.alias("shard"), "doc_id", "text")


def _to_arrow_table(
    pieces: np.ndarray,
    doc_ids: pa.ChunkedArray,
    token_ids: RaggedArray,
    first_sequence_id: int,
    window: int,
) -> pa.Table:
    row, start, length = pieces.T
    stream = RaggedArray(
        np.concatenate([token_ids[i] for i in row[start == 0]]),
        sizes_to_offsets(length),
    )
    sequence_idx, offset = np.divmod(stream.offsets[:-1], window)
    columns = {
        "doc_id": doc_ids.take(row),
        "start": start,
        "length": length,
        "ids": stream.to_binary(),
        "doc_tokens": token_ids.sizes[row],
        "sequence_id": first_sequence_id + sequence_idx,
        "offset": offset,
    }
    return pa.Table.from_batches(pa.table(columns).to_batches(_PIECES_PER_BATCH))


class _Tokenizer:
    """Encode text with a ``tokenizers`` vocabulary via tiktoken, which is several times faster."""

    #: Word delimiter that allows encoding many words in one call. It cannot occur inside a word,
    #: because words never contain a space after a letter.
    _DIVIDER = "<word end>"
    #: Equivalent pattern that matches whitespace in chunks to avoid stack overflow on long runs.
    _PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"(?:\s{64})*\s{1,64}(?!\S)")

    def __init__(self, tokens: list[bytes], special_tokens: dict[str, int]):
        self._tokens = tokens
        self._divider_id = max([len(tokens), *special_tokens.values()]) + 1
        self._special = {**special_tokens, self._DIVIDER: self._divider_id}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {token: rank for rank, token in enumerate(self._tokens)}
        return tiktoken.Encoding(
            "packing",
            pat_str=self._PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    def encode(self, column: pa.Array, separator_id: int) -> RaggedArray:
        chunks = (
            TextBatch(column[rows]) for rows in iter_chunks(column, _ENCODE_BYTES)
        )
        token_ids = RaggedArray.joined(
            [encode_by_distinct_words(chunk, self._encode_words) for chunk in chunks]
        )
        with_separators = np.insert(
            token_ids.values, token_ids.offsets[1:], separator_id
        )
        return RaggedArray(with_separators, sizes_to_offsets(token_ids.sizes + 1))

    def _encode_words(self, words: list[bytes]) -> RaggedArray:
        joined = (
            self._DIVIDER.encode().join([b"", *words, b""]).decode(errors="replace")
        )
        token_ids = self._encoding.encode_to_numpy(joined, allowed_special="all")
        is_divider = token_ids == self._divider_id
        offsets = np.flatnonzero(is_divider) - np.arange(len(words) + 1)
        return RaggedArray(
            token_ids[~is_divider].astype(TOKEN_ID_DTYPE, copy=False), offsets
        )
