"""Detect hot keys: keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.sources.tables import estimate_input_bytes

#: Keys below this row count are never split, because the overhead outweighs the benefit.
MIN_HOT_ROWS = "spark.lotwatch.minHotRows"
#: Keys above this row count are always split. Between the two thresholds, a key is split if it
#: exceeds the average number of rows per core.
MAX_GROUP_ROWS = "spark.lotwatch.maxGroupRows"
#: Inputs up to this size are read by a single task anyway and are small enough to broadcast.
SMALL_INPUT_BYTES = "spark.lotwatch.smallInputBytes"
DEFAULTS = {MIN_HOT_ROWS: 50_000, MAX_GROUP_ROWS: 2_000_000, SMALL_INPUT_BYTES: 4 << 20}

#: Maximum number of hot keys to collect and broadcast. Above this, all keys are split.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_OF_LEAST_HOT_KEY = 25
_SLICES_OF_LEAST_HOT_KEY = 16


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching hot-key rows, with their target slice size and partition count.

    ``few`` is true if a table with one row per hot key is small enough to broadcast.
    """

    matches: Column
    slice_rows: int
    partitions: int
    few: bool = True


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated input size of ``rows`` is too small for skew to matter."""
    return estimate_input_bytes(rows) <= _get_int_setting(rows, SMALL_INPUT_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if its stored size is small, to avoid shuffling the other side of a join."""
    return F.broadcast(df) if is_small(df) else df


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys from a small sample of the key columns. Return None if there are none."""
    if is_small(rows):
        return None
    min_rows = _get_int_setting(rows, MIN_HOT_ROWS)
    max_rows = _get_int_setting(rows, MAX_GROUP_ROWS)
    sample_fraction = min(1.0, _SAMPLED_ROWS_OF_LEAST_HOT_KEY / min_rows)
    key_hash = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
    top_keys_df = (
        rows.select(*keys)
        .sample(sample_fraction, seed=0)
        .selectExpr(f"{key_hash} AS key_hash")
        .rollup("key_hash")
        .agg((F.count("*") / sample_fraction).alias("rows"))
        .filter(F.col("rows") > min_rows)
        .orderBy(F.desc("rows"))
        .limit(MAX_HOT_KEYS + 2)
    )
    estimated_counts = dict(top_keys_df.collect())
    total_rows = estimated_counts.pop(None, 0)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cores = min(rows.sparkSession.sparkContext.defaultParallelism, partitions)
    threshold = min(max(total_rows / cores, min_rows), max_rows)
    hot_counts = {
        f"{key}L": count for key, count in estimated_counts.items() if count > threshold
    }
    if not hot_counts:
        return None
    slice_rows = max(int(threshold / _SLICES_OF_LEAST_HOT_KEY), 2)
    if len(hot_counts) > MAX_HOT_KEYS:
        return HotKeys(F.lit(True), slice_rows, partitions, few=False)
    return HotKeys(
        matches=F.expr(f"{key_hash} IN ({', '.join(hot_counts)})"),
        slice_rows=slice_rows,
        partitions=min(
            max(int(sum(hot_counts.values()) / slice_rows), cores), partitions
        ),
    )


def _get_int_setting(rows: DataFrame, name: str) -> int:
    return int(rows.sparkSession.conf.get(name, str(DEFAULTS[name])))
