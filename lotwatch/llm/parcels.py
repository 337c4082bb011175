"""Shuffle integer tables as compressed blocks to avoid Spark's per-row overhead.

A table is an array of 64-bit integers with shape ``(num_columns, num_rows)``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotwatch.llm.arrays import mix64, sizes_to_offsets

SHUFFLE_BLOCK_SCHEMA = "bucket long, size long, data binary"


def to_shuffle_blocks(table: np.ndarray, num_buckets: int) -> dict[str, pa.Array]:
    """Hash-partition a table by its first column into ``SHUFFLE_BLOCK_SCHEMA`` blocks."""
    bucket_ids = (mix64(table[0]) % num_buckets).astype(
        np.min_scalar_type(-num_buckets)
    )
    table = table.take(np.argsort(bucket_ids, kind="stable"), axis=1)
    sizes = np.bincount(bucket_ids)
    offsets = sizes_to_offsets(sizes)
    nonempty = np.flatnonzero(sizes)
    codec = pa.Codec("zstd", 1)
    # Split values into byte planes, which are highly repetitive and compress better.
    planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    blocks = (planes[..., offsets[i] : offsets[i + 1]].copy().ravel() for i in nonempty)
    data = pa.array(
        [codec.compress(block, asbytes=True) for block in blocks], pa.binary()
    )
    return {
        "bucket": pa.array(nonempty),
        "size": pa.array(sizes[nonempty]),
        "data": data,
    }


def map_buckets(
    blocks: DataFrame,
    num_buckets: int,
    num_columns: int,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Reassemble each bucket's table from its blocks, apply ``func`` and return the output rows."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        offsets = sizes_to_offsets(bucket["size"].to_numpy()).tolist()
        codec = pa.Codec("zstd")
        table = np.empty((num_columns, offsets[-1]), np.int64)
        planes = np.empty((num_columns, 8, offsets[-1]), np.uint8)
        for start, end, data in zip(offsets, offsets[1:], bucket["data"]):
            block = codec.decompress(data.as_buffer(), num_columns * 8 * (end - start))
            planes[..., start:end] = np.frombuffer(block, np.uint8).reshape(
                num_columns, 8, -1
            )
        for byte_idx in range(8):
            table.view(np.uint8)[:, byte_idx::8] = planes[:, byte_idx]
        del planes
        return func(table)

    return (
        blocks.repartition(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )
