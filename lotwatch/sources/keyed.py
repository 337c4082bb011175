"""A merge-on-read ledger table with one current row per key, supporting partial reads and upserts.

Rows are bucketed by key hash. An upsert appends the changed rows, and reads return the latest
version of each key. Each upsert also compacts recent folders in a few buckets that have accumulated
many, so no batch rewrites the whole table and older rows are rewritten progressively less often.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.skew import narrowed
from lotwatch.skew.groups import MAX_BROADCAST_KEYS
from lotwatch.skew.hot_keys import is_small
from lotwatch.sources import files
from lotwatch.sources.ledger import Ledger, Transaction
from lotwatch.sources.scratch import stage

#: Bucket count for new tables. Existing tables keep the count they were created with.
STATE_BUCKETS = "spark.lotwatch.stateBuckets"
#: A bucket becomes eligible for compaction once it has this many folders.
MAX_BUCKET_FOLDERS = 6

_DEFAULT_BUCKETS = 4


@dataclass(frozen=True)
class KeyedTable:
    """A table looked up by ``keys``, with ``subkeys`` distinguishing rows that share a key.

    The stored schema must have a ``version`` column. Upserting a row that fails the ``live``
    predicate writes a tombstone, which deletes the row.
    """

    ledger: Ledger
    name: str
    keys: Sequence[str] = ("url",)
    subkeys: Sequence[str] = ()
    live: str = "true"

    def read(self, shared: Sequence[str] = ()) -> DataFrame:
        """Read all current rows. For a large table with few updates, shuffle only updated keys.

        If the result has multiple consumers, list the columns they need in ``shared``; others may
        be omitted. The updated keys are then resolved once, avoiding an extra scan per consumer.
        """
        ledger, name = self.ledger, self.name
        rows = ledger.read(name)
        if is_small(rows):
            return self._current(self._newest(rows))
        buckets = [
            ledger.folders(name, [bucket]) for bucket in ledger.folders_by_bucket(name)
        ]
        base_df = ledger.read_folders(name, [folders[0] for folders in buckets])
        updates_df = ledger.read_folders(
            name, [folder for folders in buckets for folder in folders[1:]]
        )
        update_count = updates_df.count()
        if update_count > MAX_BROADCAST_KEYS:
            return self._current(self._newest(rows))
        updated_keys_df = F.broadcast(
            updates_df.select(F.xxhash64(*self.keys).alias("_updated"))
        )
        is_updated = F.xxhash64(*self.keys) == F.col("_updated")
        latest_df = self._newest(
            base_df.join(updated_keys_df, is_updated, "semi").union(updates_df)
        )
        unchanged_df = base_df.join(updated_keys_df, is_updated, "anti")
        if shared and update_count:
            resolved_df = stage(
                self._current(latest_df).select(*shared), "updated-rows"
            )
            return resolved_df.union(self._current(unchanged_df).select(*shared))
        return self._current(latest_df.unionByName(unchanged_df))

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``keys_df``. The result may include other keys.

        Only matching buckets are scanned, and other keys are filtered out before the shuffle
        when worthwhile.
        """
        if not self.ledger.folder_count(self.name):
            return self.read()
        hashes_df = keys_df.select(
            F.xxhash64(*self.keys).alias("_key"), self._bucket().alias("bucket")
        )
        key_counts = dict(hashes_df.distinct().groupBy("bucket").count().collect())
        stored_df = self.ledger.read(self.name, key_counts).withColumn(
            "_key", F.xxhash64(*self.keys)
        )
        stored_df = narrowed(
            stored_df, "_key", hashes_df, sum(key_counts.values())
        ).drop("_key")
        return self._current(self._newest(stored_df))

    def upsert(self, transaction: Transaction, rows: DataFrame) -> None:
        """Insert or update ``rows``, which must contain at most one row per key."""
        candidates = self.ledger.folders_by_bucket(self.name).most_common(
            math.ceil(self._bucket_count() / MAX_BUCKET_FOLDERS)
        )
        to_compact = {
            bucket: self._worth_folding(bucket)
            for bucket, count in candidates
            if count >= MAX_BUCKET_FOLDERS
        }
        replaced_folders = [
            folder for folders in to_compact.values() for folder in folders
        ]
        rows = rows.withColumn("version", F.lit(transaction.version))
        if replaced_folders:
            # Tombstones can be dropped only from buckets with no older folders remaining.
            fully_compacted = [
                bucket
                for bucket in to_compact
                if to_compact[bucket] == self.ledger.folders(self.name, [bucket])
            ]
            rows = self._newest(
                self.ledger.read_folders(self.name, replaced_folders).unionByName(rows)
            )
            rows = rows.filter(
                F.expr(self.live) | ~self._bucket().isin(fully_compacted)
            )
        self._write(transaction, rows, replaced_folders)

    def overwrite(self, transaction: Transaction, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, deduplicated by key."""
        rows = self._newest(rows.withColumn("version", F.lit(transaction.version)))
        self._write(transaction, rows, self.ledger.folders(self.name))

    def _worth_folding(self, bucket: int) -> list[str]:
        """Select folders to compact, skipping old ones over twice the size of all newer data."""
        ledger = self.ledger
        folders = self.ledger.folders(self.name, [bucket])
        sizes = [
            files.size(ledger.spark, files.join(ledger.root, folder))
            for folder in folders
        ]
        while len(sizes) > 1 and sizes[0] > 2 * sum(sizes[1:]):
            del folders[0], sizes[0]
        return folders

    def _write(
        self, transaction: Transaction, rows: DataFrame, replacing: Sequence[str]
    ) -> None:
        transaction.append_by_bucket(self.name, rows, self._bucket(), replacing)
        transaction.note(f"{self.name}.buckets", self._bucket_count())

    def _bucket_count(self) -> int:
        configured_count = int(
            self.ledger.spark.conf.get(STATE_BUCKETS, str(_DEFAULT_BUCKETS))
        )
        return self.ledger.note(f"{self.name}.buckets", configured_count)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self._bucket_count()))

    def _current(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter(self.live).drop("version")

    def _newest(self, rows: DataFrame) -> DataFrame:
        key_cols = [*self.keys, *self.subkeys]
        agg_exprs = [
            F.max_by(name, "version").alias(name)
            for name in rows.drop(*key_cols).columns
        ]
        return rows.groupBy(*key_cols).agg(*agg_exprs)
