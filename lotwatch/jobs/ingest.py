"""Idempotently ingest one batch of pages, cards or sightings.

A batch is identified by a fingerprint of its distinct rows. Replaying the same rows under any name
is a no-op, and reusing a batch name for different rows is an error.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.jobs.merging import MergedBatch, Merger
from lotwatch.operators import cleaning, history, merge
from lotwatch.operators.pages import MAX_PAGES, extract_cards
from lotwatch.session import run_concurrently
from lotwatch.skew import stage_narrowed
from lotwatch.sources import schemas
from lotwatch.sources.ledger import Ledger
from lotwatch.sources.scratch import stage
from lotwatch.sources.store import ListingStore

log = logging.getLogger(__name__)

CLEANED_TABLES = {"sightings": schemas.SIGHTINGS, "rejects": schemas.REJECTS}


class BatchNameConflictError(ValueError):
    """Raised when a batch name was already committed with different rows."""


def merge_batch(
    sightings: DataFrame, store_root: str, batch: str, keep_unchanged: bool = False
) -> MergedBatch | None:
    """Merge new listings and price changes from ``sightings`` into the store.

    Sightings without a URL are quarantined in ``unlinked_sightings``. Most sightings are unchanged,
    and the result includes those only with ``keep_unchanged``. Returns None if these rows were
    already applied.
    """
    store = ListingStore(sightings.sparkSession, store_root)
    sightings = sightings.select(*schemas.SIGHTINGS.names)
    batch_names, merger = run_concurrently(
        store.spark,
        lambda: _get_batch_names_if_new(store, batch, sightings),
        lambda: Merger(store),
    )
    if not batch_names:
        return None
    merged = merger.compare(
        sightings.select(*merge.COMPARISON_COLUMNS), keep_unchanged=keep_unchanged
    )
    sightings_to_store = _select_sightings_to_store(sightings, merged)
    unlinked = sightings_to_store.filter(F.col("url") == "").distinct()
    with store.transaction(*batch_names) as transaction:
        merger.write(
            transaction,
            merged,
            attributes=sightings_to_store,
            unlinked_sightings=unlinked,
        )
    return _log_merge_result(batch, merged)


def ingest_sites(
    pages: DataFrame,
    profiles: DataFrame,
    sites: Sequence[str],
    store_root: str,
    batch: str,
    max_pages: int = MAX_PAGES,
) -> MergedBatch | None:
    """Parse, clean and merge pages from ``sites``, writing invalid cards to ``rejects``.

    Returns None if the cards from these pages were already applied.
    """
    store = ListingStore(pages.sparkSession, store_root)
    site_pages = pages.filter(F.col("website").isin(list(sites)))
    cleaned, merger = prepare_pages(store, site_pages, profiles, max_pages)
    batch_names = _get_batch_names_if_new(store, batch, cleaned)
    if not batch_names:
        return None
    merged = merger.compare(
        cleaning.select_accepted(cleaned), schemas.PAGE_ORDER, keep_unchanged=True
    )
    with store.transaction(*batch_names) as transaction:
        merger.write(transaction, merged, rejects=cleaning.select_rejected(cleaned))
    return _log_merge_result(batch, merged)


def clean_batch(cards: DataFrame, profiles: DataFrame, root: str, batch: str) -> Ledger:
    """Clean raw cards into ``sightings`` and ``rejects`` under ``root``, once per batch name."""
    ledger = Ledger(cards.sparkSession, root, CLEANED_TABLES)
    if not ledger.has_batch(batch):
        cleaned = cleaning.clean_cards(cards, profiles)
        with ledger.transaction(batch) as transaction:
            transaction.append_all(
                sightings=cleaning.select_accepted(cleaned).distinct(),
                rejects=cleaning.select_rejected(cleaned).distinct(),
            )
    return ledger


def clean_pages(
    pages: DataFrame, profiles: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return cleaned cards, both accepted and rejected, from a batch or stream of pages."""
    cards = extract_cards(pages, profiles, max_pages)
    return cleaning.clean_cards(cards, profiles, schemas.PAGE_ORDER)


def prepare_pages(
    store: ListingStore, pages: DataFrame, profiles: DataFrame, max_pages: int
) -> tuple[DataFrame, Merger]:
    """Stage the cleaned cards and initialize the store's ``Merger`` concurrently."""
    cards = clean_pages(pages, profiles, max_pages)
    jobs = partial(stage, cards, "cleaned-cards"), partial(Merger, store)
    return tuple(run_concurrently(store.spark, *jobs))


def _get_batch_names_if_new(
    store: ListingStore, batch: str, df: DataFrame
) -> list[str]:
    """Return the batch name and content fingerprint, or [] if the content was already applied."""
    hashes = df.select(F.xxhash64(*df.columns).alias("hash")).distinct()
    count, digest = hashes.agg(F.count("*"), F.hex(F.bit_xor("hash"))).first()
    fingerprint = f"{count} rows with digest {digest}"
    if store.has_batch(fingerprint):
        return []
    if store.has_batch(batch):
        raise BatchNameConflictError(
            f"{store.root} has other rows under the batch name {batch!r}"
        )
    return [batch, fingerprint]


def _select_sightings_to_store(sightings: DataFrame, merged: MergedBatch) -> DataFrame:
    """Return a superset of the sightings stored in full: new listings and those without a URL."""
    # Sightings without a URL share the sentinel key 0. One with seq 0 also matches, harmlessly.
    keyed = sightings.withColumn(
        "_key", F.when(F.col("url") == "", 0).otherwise(F.col("seq"))
    )
    new_keys = merged.changes.filter(F.col("status") == history.NEW).selectExpr(
        "seq AS _key"
    )
    filter_keys = new_keys.union(sightings.sparkSession.range(1, numPartitions=1))
    return stage_narrowed(keyed, "_key", filter_keys, merged.new_listings + 1).drop(
        "_key"
    )


def _log_merge_result(batch: str, merged: MergedBatch) -> MergedBatch:
    counts = merged.new_listings, merged.updated_prices
    log.info("batch %s: %d new listings, %d updated prices", batch, *counts)
    return merged
