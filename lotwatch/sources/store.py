"""The listing store: deduplicated listings and their price history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotwatch.sources import files, schemas
from lotwatch.sources.ledger import Ledger

STORE_TABLES = {
    "cars": schemas.CARS,
    "prices": schemas.PRICES,
    "listing_summaries": schemas.LISTING_SUMMARIES,
    "taken_pages": schemas.TAKEN_PAGES,
    "rejects": schemas.REJECTS,
    "unlinked_sightings": schemas.SIGHTINGS,
    "runs": schemas.RUNS,
    "outbox": schemas.DIGESTS,
    "price_statistics": schemas.PRICE_STATISTICS,
}
#: Metadata key for the store's totals. Its value is None while ``listing_summaries`` is stale.
TOTALS_METADATA_KEY = "listing_summaries.totals"


class ListingStore(Ledger):
    """A ledger of ``cars``, ``prices`` and the auxiliary tables that jobs maintain.

    Opening a path creates the store if it does not exist and otherwise preserves its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        extra_tables: Mapping[str, StructType] | None = None,
    ):
        super().__init__(spark, root, {**STORE_TABLES, **(extra_tables or {})})
        if not self.manifest.version:
            for table in ("cars", "prices"):
                files.make_folder(spark, files.join(root, table))

    @property
    def cars(self) -> DataFrame:
        """One row per URL, with the attributes from its first sighting."""
        return self.read("cars")

    @property
    def prices(self) -> DataFrame:
        """Each car's initial price and all subsequent price changes."""
        return self.read("prices")

    def append(self, batch_name: str, cars: DataFrame, prices: DataFrame) -> bool:
        """Append to both tables atomically. Skip an already committed batch and return False."""
        if self.has_batch(batch_name):
            return False
        with self.transaction(batch_name) as transaction:
            transaction.append_all(cars=cars, prices=prices)
            transaction.note(TOTALS_METADATA_KEY, None)
        return True

    def start_from(self, cars_path: str, prices_path: str) -> ListingStore:
        """Initialize a new store as a shallow clone of two existing tables.

        Stored rows are immutable, so the clone references the source files without copying them.
        ``compact`` rewrites a table into files owned by the store.
        """
        self.require_new()
        with self.transaction() as transaction:
            transaction.adopt("cars", cars_path)
            transaction.adopt("prices", prices_path)
        return self

    def require_new(self) -> None:
        """Raise ``ValueError`` if the store already has a commit."""
        if self.manifest.version:
            raise ValueError(f"{self.root} already holds a store")
