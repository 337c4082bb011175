"""Find earlier documents that may share a passage around a span, without materialising all pairs.

A span's holders are the documents that contain it. Texts with the same header and footer all share
spans regardless of their body, so the holders' outlines are compared in tiles of bounded size, and
each task emits only the pairs that may align.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.arrays import RaggedArray, concat_ranges
from lotwatch.llm.frames import stage
from lotwatch.llm.outlines import TOLERANCE, BitParallelPatterns
from lotwatch.skew import broadcast_if_small

#: Approximate number of rows per side of a tile, and per group of tiles.
_TILE_ROWS, _GROUP_ROWS = 4096, 50_000
#: Number of query spans per batch, and the maximum number of holders compared per span and step.
_STEP_SPANS, _STEP_HOLDERS = 1024, 64
_ANCHOR = ("doc_id", "source_id", "start", "shift", "reach")


def shared_spans(aligned_df: DataFrame, outlines_df: DataFrame) -> DataFrame:
    """Return the holders of each span still pending removal from a text other than its first holder.

    Adds the span's ``outline`` in that text, its ``first_id`` and its ``holders`` count.
    """
    join_keys = ["doc_id", "text_hash"]
    spans_df = aligned_df.select(*join_keys, F.inline("spans"))
    span_stats_df = spans_df.groupBy("span").agg(
        F.min("doc_id").alias("first_id"),
        F.max(F.when(F.col("is_left"), F.col("doc_id"))).alias("last_id"),
        F.count("*").alias("holders"),
    )
    pending_df = stage(span_stats_df.filter("first_id < last_id"), "wanted-spans")
    shared_df = (
        spans_df.join(broadcast_if_small(pending_df), "span")
        .filter("doc_id <= last_id")
        .join(outlines_df.dropDuplicates(join_keys), join_keys)
        .withColumn(
            "outline", F.expr("substring(outline, int(start + 1), int(`end` - start))")
        )
    )
    return stage(shared_df.drop("last_id"), "shared-spans")


def find_span_anchors(
    query_df: DataFrame, holders_df: DataFrame, min_identity: float
) -> DataFrame:
    """Return an anchor for each pair of a ``query_df`` span and an earlier holder that may align."""
    num_blocks = F.ceil(F.count("*") / _TILE_ROWS)
    skewed = [
        df.filter(F.col("holders") > _TILE_ROWS).groupBy("span")
        for df in (query_df, holders_df)
    ]
    grid_df = (
        skewed[0]
        .agg(num_blocks.alias("across"))
        .join(skewed[1].agg(num_blocks.alias("down")), "span")
    )

    def assign_tiles(
        rows: DataFrame, salt_col: str, replica_col: str, is_query: bool
    ) -> DataFrame:
        rows = rows.join(F.broadcast(grid_df), "span", "left").fillna(
            1, [salt_col, replica_col]
        )
        return rows.select(
            *("span", "doc_id", "start", "credit", "outline"),
            F.lit(is_query).alias("is_left"),
            F.pmod(F.xxhash64("doc_id", "start"), salt_col).alias(salt_col),
            F.explode(F.expr(f"sequence(0L, {replica_col} - 1)")).alias(replica_col),
        )

    def compute_group_anchors(rows: pa.Table) -> pa.Table:
        return _compute_anchors(rows, min_identity)

    parallelism = query_df.sparkSession.sparkContext.defaultParallelism
    num_groups = max(
        (query_df.count() + holders_df.count()) // _GROUP_ROWS, parallelism
    )
    return (
        assign_tiles(query_df, "across", "down", True)
        .unionByName(assign_tiles(holders_df, "down", "across", False))
        .withColumn("tile", F.xxhash64("span", "across", "down"))
        .drop("span", "across", "down")
        .withColumn("group", F.pmod("tile", F.lit(num_groups)))
        .repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(
            compute_group_anchors, ", ".join(f"{name} long" for name in _ANCHOR)
        )
    )


def _compute_anchors(rows: pa.Table, min_identity: float) -> pa.Table:
    column_names = ("tile", "doc_id", "start", "credit", "is_left")
    tile, ids, start, credit, is_query = (
        rows[name].to_numpy() for name in column_names
    )
    outlines = RaggedArray.from_binary(rows["outline"].combine_chunks())
    # Sort so that, within a tile, the holders preceding a query span are from earlier documents.
    order = np.lexsort([start, ~is_query, ids, tile])
    query_mask = is_query[order]
    spans, holders, stop = (
        order[query_mask],
        order[~query_mask],
        np.cumsum(~query_mask)[query_mask],
    )
    first = np.searchsorted(tile[holders], tile[spans])
    spans, first, stop = (column[first < stop] for column in (spans, first, stop))
    pairs = [np.zeros((2, 0), np.int64)]
    for offset in range(0, len(spans), _STEP_SPANS):
        query, low, high = (
            column[offset : offset + _STEP_SPANS] for column in (spans, first, stop)
        )
        patterns = BitParallelPatterns(outlines.take(query))
        step = 4
        while (counts := np.minimum(high - low, step)).any():
            row = np.arange(len(query)).repeat(counts)
            source = holders[concat_ranges(low, counts)]
            scores = patterns.best_scores(row, outlines, source, min_identity)
            low, step = low + counts, _STEP_HOLDERS
            matches = np.flatnonzero(scores + credit[query[row]] > -TOLERANCE)
            pairs.append(np.stack([query[row[matches]], source[matches]]))
    query, source = np.concatenate(pairs, axis=1)
    columns = (
        ids[query],
        ids[source],
        start[query],
        start[source] - start[query],
        np.ones_like(query),
    )
    return pa.table(dict(zip(_ANCHOR, columns)))
