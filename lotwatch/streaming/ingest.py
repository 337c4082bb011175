"""Streaming jobs that clean incoming crawl data. Each returns an unstarted stream writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lotwatch.jobs.ingest import clean_pages
from lotwatch.jobs.merging import Merger
from lotwatch.operators import cleaning
from lotwatch.operators.pages import MAX_PAGES
from lotwatch.sources.ledger import Ledger, Transaction
from lotwatch.sources.schemas import CARDS, PAGE_SIGHTINGS, REJECTS
from lotwatch.sources.scratch import cached
from lotwatch.sources.store import ListingStore
from lotwatch.streaming.sink import SEEN_SEQS, SequenceOrderValidator, commit_each_batch

PAGE_TABLES = {"sightings": PAGE_SIGHTINGS, "rejects": REJECTS}
CARD_TABLES = {"seen_cards": SEEN_SEQS, "late_cards": CARDS}

_START_PRICE_ID_KEY = "merge_cards.began_after_price_id"


def ingest_pages(
    pages: DataFrame, profiles: DataFrame, root: str, max_pages: int = MAX_PAGES
) -> DataStreamWriter:
    """Extract cards from incoming pages and append them to ``sightings`` or ``rejects``.

    Pages may arrive in any order. They are deduplicated on ``page_seq`` in Spark's state store
    without a watermark, so each is processed once, however late it or a duplicate arrives.
    """
    ledger = Ledger(pages.sparkSession, root, PAGE_TABLES)

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        with cached(batch_df) as cleaned_df:
            transaction.append("sightings", cleaning.select_accepted(cleaned_df))
            transaction.append("rejects", cleaning.select_rejected(cleaned_df))

    return commit_each_batch(
        clean_pages(pages, profiles, max_pages), ledger, "ingest_pages", process_batch
    )


def merge_cards(
    cards: DataFrame, profiles: DataFrame, store_root: str
) -> DataStreamWriter:
    """Clean incoming cards and merge them into the store, with the same result as a single batch.

    Requires input in ``seq`` order. Late cards that are not duplicates go to ``late_cards``.
    """
    store = ListingStore(cards.sparkSession, store_root, CARD_TABLES)
    validator = SequenceOrderValidator(store, "seen_cards", "late_cards")

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        merger = Merger(store)
        start_price_id = store.note(_START_PRICE_ID_KEY, merger.totals.highest_id)
        transaction.note(_START_PRICE_ID_KEY, start_price_id)
        with cached(
            cleaning.clean_cards(validator.admit(batch_df, transaction), profiles)
        ) as cleaned_df:
            merged = merger.compare(
                cleaning.select_accepted(cleaned_df), batch_began_after=start_price_id
            )
            merger.write(
                transaction,
                merged,
                rejects=cleaning.select_rejected(cleaned_df).distinct(),
            )

    return commit_each_batch(cards, store, "merge_cards", process_batch)
