"""Setup helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lotwatch.sources.scratch import new_scratch_path
from lotwatch.sources.store import ListingStore
from lotwatch.sources.tables import table_path


def create_scratch_store(spark: SparkSession, data_dir: str) -> ListingStore:
    """Create a scratch store seeded with the cars and prices tables from ``data_dir``."""
    store = ListingStore(spark, new_scratch_path(spark, "store"))
    return store.start_from(
        table_path(data_dir, "cars"), table_path(data_dir, "prices")
    )
