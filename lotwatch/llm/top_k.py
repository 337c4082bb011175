"""Exact top-k inner product search using the no-random-access (NRA) algorithm.

Candidates are partitioned into shards and queries into blocks, and each block-shard pair is
searched in a task of bounded size. The task builds one list of the shard's components per
dimension, sorted by descending magnitude, and scans the lists for all queries together. Scanned
entries give each candidate a partial score, and the next entry of each list bounds the remainder.
A query terminates once no other candidate can enter its top ``k``, and exact scores are computed
only for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.columns import ColumnOrName, to_column
from lotwatch.llm.frames import stage

#: Fraction of each list scanned at each point where the score bounds are checked.
_SCAN_DEPTHS = (1 / 2, 3 / 4, 7 / 8, 15 / 16, 1)
_QUERY_BATCH_SIZE = 64
#: Two vectors with squared norms below this limit have an inner product that fits in 64 bits.
_MAX_SQUARED_NORM = 9.2e18


def quantize(embedding: ColumnOrName, scale: int) -> Column:
    """Quantize each component ``x`` of an embedding to ``floor(scale * x)``.

    Returns null if the vector is null, contains a null or non-finite component, or has a norm
    large enough that its scores could overflow 64 bits.
    """
    scaled = F.transform(to_column(embedding), lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    floored = F.transform(scaled, lambda x: F.floor(x))
    return F.when(squared_norm < _MAX_SQUARED_NORM, floored)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller ``vec_id``. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are
    zero-padded. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_blocks = _partition_vectors(queries, "block", block_rows)
    candidates, num_shards = _partition_vectors(candidates, "shard", block_rows)
    replicated_queries = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    replicated_candidates = candidates.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k + exclude_own_id)

    matches = (
        replicated_queries.groupBy("block", "shard")
        .cogroup(replicated_candidates.groupBy("block", "shard"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    if exclude_own_id:
        matches = matches.filter(F.col("query_id") != F.col("vec_id"))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class ScanState:
    """Snapshot of the sorted-list scan at one depth, indexed by candidate and dimension.

    ``known`` holds the components scanned so far, and ``doubt`` bounds the magnitude of the rest.
    """

    known: np.ndarray
    doubt: np.ndarray


def scan_sorted_lists(vectors: np.ndarray) -> Iterator[ScanState]:
    """Scan each dimension by descending magnitude, yielding the state at each scan depth."""
    count = len(vectors)
    dimensions = np.arange(vectors.shape[1])
    order = np.argsort(-abs(vectors), axis=0)
    entries = vectors[order, dimensions]
    known = np.zeros_like(vectors)
    unread = np.ones_like(vectors)
    position = 0
    for depth in sorted({int(np.ceil(fraction * count)) for fraction in _SCAN_DEPTHS}):
        known[order[position:depth], dimensions] = entries[position:depth]
        unread[order[position:depth], dimensions] = 0
        position = depth
        yield ScanState(known.copy(), unread * abs(entries[min(depth, count - 1)]))


def contenders(queries: np.ndarray, states: list[ScanState], k: int) -> np.ndarray:
    """Return a query-by-candidate mask of the top ``k``, including ties at rank ``k``."""
    candidate_mask = np.ones((len(queries), len(states[0].known)), bool)
    for state in states:
        pending = np.flatnonzero(np.count_nonzero(candidate_mask, axis=1) > k)
        if not pending.size:
            break
        is_active = candidate_mask[pending].any(axis=0)
        partial_scores = queries[pending] @ state.known[is_active].T
        error_bounds = abs(queries[pending]) @ state.doubt[is_active].T
        kth_lower_bound = np.partition(partial_scores - error_bounds, -k, axis=1)[
            :, -k, None
        ]
        can_qualify = np.zeros((len(pending), len(is_active)), bool)
        can_qualify[:, is_active] = partial_scores + error_bounds >= kth_lower_bound
        candidate_mask[pending] = can_qualify
    return candidate_mask


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        query_ids = block["vec_id"].to_numpy()
        ids = shard["vec_id"].to_numpy()
        queries, vectors = _as_matrices(block["vector"], shard["vector"])
        states = list(scan_sorted_lists(vectors))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            candidate_mask = contenders(
                queries[start : start + _QUERY_BATCH_SIZE], states, k
            )
            for query, rows in enumerate(map(np.flatnonzero, candidate_mask), start):
                scores = (vectors[rows] @ queries[query]).astype(np.int64)
                best = np.lexsort((ids[rows], -scores))[:k]
                matches.append(
                    [
                        np.full(len(best), query_ids[query]),
                        ids[rows[best]],
                        scores[best],
                    ]
                )
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _as_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded matrices of equal width, in the fastest dtype that keeps bounds exact."""
    sizes = [pc.list_value_length(vectors).to_numpy() for vectors in columns]
    width = max(1, *(int(size.max()) for size in sizes))
    matrices = [np.zeros((len(size), width), np.int64) for size in sizes]
    for matrix, size, vectors in zip(matrices, sizes, columns):
        matrix[np.arange(width) < size[:, None]] = pc.list_flatten(vectors).to_numpy()
    score_bound = np.prod(
        [abs(matrix).max(axis=0).astype(float) for matrix in matrices], axis=0
    ).sum()
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _partition_vectors(
    df: DataFrame, part_col: str, size: int
) -> tuple[DataFrame, int]:
    """Deduplicate valid vectors and hash them by id into partitions of about ``size`` rows.

    Returns the vectors with ``part_col`` added, and the number of partitions.
    """
    valid_df = (
        df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    valid_df = stage(valid_df, "vectors")
    num_parts = valid_df.count() // size + 1
    return (
        valid_df.withColumn(
            part_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_parts)).cast("int")
        ),
        num_parts,
    )
