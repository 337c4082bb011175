"""Fault injection to verify on real storage that a job recovers from a partial write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.sources.store import ListingStore


class SimulatedFailure(RuntimeError):
    """Raised by ``FailingStore`` to simulate a write failure."""


class FailingStore(ListingStore):
    """A store that raises before writing table ``fail_at`` and writes other tables normally."""

    def __init__(self, spark: SparkSession, root: str, fail_at: str):
        super().__init__(spark, root)
        self._fail_at = fail_at

    def write_folder(self, table: str, folder: str, rows: DataFrame) -> DataFrame:
        if table == self._fail_at:
            raise SimulatedFailure(f"stopped before writing {folder}")
        return super().write_folder(table, folder, rows)
