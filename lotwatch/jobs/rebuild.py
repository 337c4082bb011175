"""Rebuild and backfill jobs that process the full history of sightings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators import history
from lotwatch.sources.ledger import Ledger
from lotwatch.sources.schemas import DATE, DOUBLE, LONG, TEXT, schema
from lotwatch.sources.scratch import stage
from lotwatch.sources.store import ListingStore

LOG_TABLES = {"price_log": schema(seq=LONG, url=TEXT, observed_on=DATE, price=DOUBLE)}

_BUILDERS = {"cars": history.register_listings, "prices": history.price_log}


def build_store(
    sightings: DataFrame, store_root: str, tables: Sequence[str] = ("cars", "prices")
) -> ListingStore:
    """Build a new store, with the same result as replaying all sightings in order."""
    store = ListingStore(sightings.sparkSession, store_root)
    store.require_new()
    with store.transaction() as transaction:
        transaction.append_all(
            **{table: _BUILDERS[table](sightings) for table in tables}
        )
    return store


def backfill_price_log(sightings: DataFrame, root: str) -> DataFrame:
    """Backfill late sightings into the ``price_log`` under ``root`` and return the corrections.

    The log stores only changes, so it lacks the neighboring sightings needed to insert a
    late-arriving row. If no log exists yet, it is first initialized from the on-time sightings.
    """
    ledger = Ledger(sightings.sparkSession, root, LOG_TABLES)
    comparison = stage(history.compare_price_logs(sightings), "compared-logs")
    if not ledger.folder_count("price_log"):
        with ledger.transaction() as transaction:
            transaction.append("price_log", comparison.filter("in_timely_log"))
    corrections = history.compute_log_corrections(comparison)
    log = ledger.read("price_log")
    inserts = corrections.filter(F.col("action") == "insert").select(*log.columns)
    with ledger.transaction() as transaction:
        transaction.replace(
            "price_log", log.join(corrections, "seq", "anti").unionByName(inserts)
        )
    return corrections
