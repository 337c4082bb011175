"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder. A transaction commits by publishing the next manifest version,
a small JSON file that lists the subfolders of each table, and readers read only those. Partial
writes from a failed job are therefore never visible, and no data is overwritten or deleted.
A ledger supports one writer at a time; a concurrent writer fails at commit.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwatch.session import run_concurrently
from lotwatch.sources import files
from lotwatch.sources.tables import (
    empty_table,
    estimate_input_bytes,
    read_parquet,
    write_table,
)

_DATA_FOLDER_PATTERN = re.compile(r"\d{10}-[0-9a-f]{32}")
_BUCKET_MARKER = "/bucket="
#: Target compacted file size. The task writing a file reads several times this from the shuffle.
_COMPACT_FILE_BYTES = 64 << 20


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the ledger after this one opened it."""


@dataclass
class Manifest:
    """One ledger version: table schemas and folders, committed batches and job metadata."""

    version: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    adopted: dict[str, list[str]] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class Ledger:
    """A snapshot of the tables under ``root`` at open time, plus this instance's own commits.

    Writers declare their tables in ``schemas``. The manifest stores them, so readers can omit it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, StructType] | None = None,
    ):
        self.spark = spark
        self.root = str(root)
        self.manifest = self._load()
        self.schemas = {
            name: StructType.fromJson(s) for name, s in self.manifest.schemas.items()
        }
        for name, declared in (schemas or {}).items():
            if (
                self.schemas.setdefault(name, declared.toNullable())
                != declared.toNullable()
            ):
                raise ValueError(
                    f"table {name} in {self.root} was created with another schema"
                )

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether anything has been committed under ``root``."""
        return files.exists(spark, _manifest_path(root, 1))

    def read(self, table: str, buckets: Container[int] | None = None) -> DataFrame:
        """Read a table's committed rows, optionally only ``buckets``. Empty if never written."""
        return self.read_folders(table, self.folders(table, buckets))

    def folders(self, table: str, buckets: Container[int] | None = None) -> list[str]:
        """List a table's folders, oldest first, optionally filtered to ``buckets``."""
        folders = self.manifest.folders.get(table, [])
        return [
            folder
            for folder in folders
            if buckets is None or _parse_bucket(folder) in buckets
        ]

    def read_folders(self, table: str, folders: Sequence[str]) -> DataFrame:
        """Read the given ``folders`` of a table, plus any external data added with ``adopt``."""
        schema = self.schemas[table]
        managed = [files.join(self.root, folder) for folder in folders]
        # Read each external path separately, as it may have its own partition layout.
        path_groups = [
            managed,
            *[[path] for path in self.manifest.adopted.get(table, [])],
        ]
        dfs = [
            read_parquet(self.spark, schema, *paths) for paths in path_groups if paths
        ]
        return reduce(DataFrame.union, dfs) if dfs else empty_table(self.spark, schema)

    def has_batch(self, name: str) -> bool:
        """Return whether a transaction with this batch name has been committed."""
        return name in self.manifest.batches

    def note(self, key: str, default: Any = None) -> Any:
        """Return the committed metadata value for ``key``, or ``default`` if it is absent."""
        return self.manifest.notes.get(key, default)

    def folder_count(self, table: str) -> int:
        """Return the number of committed data folders in a table."""
        return len(self.manifest.folders.get(table, []))

    def folders_by_bucket(self, table: str) -> Counter[int]:
        """Count the folders in each bucket. The result is empty for an unbucketed table."""
        buckets = map(_parse_bucket, self.manifest.folders.get(table, []))
        return Counter(bucket for bucket in buckets if bucket is not None)

    @contextmanager
    def transaction(self, *batch_names: str) -> Iterator[Transaction]:
        """Open a transaction and commit it under ``batch_names`` unless the block raises."""
        draft = copy.deepcopy(self.manifest)
        draft.version += 1
        draft.batches += batch_names
        draft.schemas = {
            name: schema.jsonValue() for name, schema in self.schemas.items()
        }
        yield Transaction(self, draft)
        self._publish(draft)

    def compact(self, *tables: str) -> None:
        """Compact each table's small files into fewer, evenly sized ones in a single commit.

        The old files are retained, so existing readers are unaffected.
        """
        with self.transaction() as transaction:
            for table in tables:
                if self.folders_by_bucket(table):
                    raise ValueError(
                        f"{table} is written by bucket and must keep that layout"
                    )
                df = self.read(table)
                df = transaction.replace(table, df.repartition(_target_file_count(df)))
                # Small-file overhead inflates the size estimate, so more passes may be needed.
                while (
                    len(df.inputFiles())
                    > 1 + 2 * estimate_input_bytes(df) // _COMPACT_FILE_BYTES
                ):
                    transaction.replace(table, df.repartition(_target_file_count(df)))

    def unlisted_folders(self) -> list[str]:
        """List folders orphaned by failed or superseded writes. Safe to delete when no job runs."""
        folders = chain.from_iterable(self.manifest.folders.values())
        referenced = {folder.partition(_BUCKET_MARKER)[0] for folder in folders}
        return [
            files.join(self.root, table, name)
            for table in self.schemas
            for name in files.list_names(self.spark, files.join(self.root, table))
            if _DATA_FOLDER_PATTERN.fullmatch(name)
            and f"{table}/{name}" not in referenced
        ]

    def write_folder(self, table: str, folder: str, rows: DataFrame) -> DataFrame:
        """Write rows with the table's schema. They stay invisible until a manifest lists them."""
        return write_table(rows.to(self.schemas[table]), files.join(self.root, folder))

    def _load(self) -> Manifest:
        # Versions are contiguous, so an exponential search finds the latest without listing a
        # large directory.
        version, step = 0, 1
        while step:
            if files.exists(self.spark, _manifest_path(self.root, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return Manifest()
        manifest_json = files.read_text(self.spark, _manifest_path(self.root, version))
        return Manifest(**json.loads(manifest_json))

    def _publish(self, draft: Manifest) -> None:
        path = _manifest_path(self.root, draft.version)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        files.write_text(self.spark, temp_path, json.dumps(asdict(draft)))
        try:
            files.rename(self.spark, temp_path, path)
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.root} has changed; reopen it and retry"
            ) from None
        self.manifest = draft


class Transaction:
    """The pending writes for the next version of a ledger."""

    def __init__(self, ledger: Ledger, draft: Manifest):
        self._ledger = ledger
        self._draft = draft
        self.version = draft.version

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them read back from storage to avoid recomputation."""
        folder = self._new_folder(table)
        written_df = self._ledger.write_folder(table, folder, rows)
        self._draft.folders.setdefault(table, []).append(folder)
        return written_df

    def append_by_bucket(
        self, table: str, rows: DataFrame, bucket: Column, replacing: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows partitioned by the integer ``bucket``, so reads can prune by bucket.

        The folders in ``replacing`` are removed from the manifest.
        """
        ledger = self._ledger
        folder = self._new_folder(table)
        path = files.join(ledger.root, folder)
        schema = ledger.schemas[table]
        bucketed_df = (
            rows.to(schema).withColumn("bucket", bucket).hint("rebalance", "bucket")
        )
        bucketed_df.write.partitionBy("bucket").parquet(path)
        replaced = set(replacing)
        retained = [f for f in self._draft.folders.get(table, []) if f not in replaced]
        written = [f"{folder}/{name}" for name in files.list_names(ledger.spark, path)]
        self._draft.folders[table] = retained + [
            f for f in written if _BUCKET_MARKER in f
        ]
        return read_parquet(rows.sparkSession, schema, path)

    def append_all(
        self, *also: Callable[[], object], **tables: DataFrame
    ) -> dict[str, DataFrame]:
        """Append to several tables and run the extra writes in ``also`` as concurrent jobs."""
        appends = [partial(self.append, table, df) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self._ledger.spark, *appends, *also)))

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows``, which may be derived from its current contents."""
        self._draft.folders.pop(table, None)
        self._draft.adopted.pop(table, None)
        return self.append(table, rows)

    def adopt(self, table: str, path: str) -> None:
        """Add external Parquet data by reference. It is never modified and must stay in place."""
        self._draft.adopted.setdefault(table, []).append(
            files.qualify_path(self._ledger.spark, path)
        )

    def note(self, key: str, value: Any) -> None:
        """Store a small JSON metadata value, such as a job's progress, in the manifest."""
        self._draft.notes[key] = value

    def _new_folder(self, table: str) -> str:
        return f"{table}/{self.version:010d}-{uuid.uuid4().hex}"


def _parse_bucket(folder: str) -> int | None:
    _, marker, bucket_id = folder.partition(_BUCKET_MARKER)
    return int(bucket_id) if marker else None


def _target_file_count(rows: DataFrame) -> int:
    return max(
        min(
            1 + estimate_input_bytes(rows) // _COMPACT_FILE_BYTES,
            len(rows.inputFiles()),
        ),
        1,
    )


def _manifest_path(root: str, version: int) -> str:
    return files.join(root, "_manifests", f"{version:010d}.json")
