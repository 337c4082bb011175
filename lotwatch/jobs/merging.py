"""Shared merge step for jobs that write sightings to the store.

Alongside cars and prices, the store holds one summary row per listing and its totals as metadata.
Both are committed with each batch, so a merge scans neither the cars table nor the price log.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.operators import history, merge
from lotwatch.sources.keyed import KeyedTable
from lotwatch.sources.ledger import Transaction
from lotwatch.sources.schemas import SEQ_ORDER
from lotwatch.sources.scratch import stage, stage_with_metrics
from lotwatch.sources.store import TOTALS_METADATA_KEY, ListingStore


@dataclass(frozen=True)
class Totals:
    """Store-wide listing counts and the high-water mark for id allocation."""

    highest_id: int
    total_listings: int
    cars_with_price_changes: int


@dataclass(frozen=True)
class MergedBatch:
    """A batch's sightings classified by ``status``, and its ``changes`` with ids assigned."""

    applied: DataFrame
    changes: DataFrame
    new_listings: int
    updated_prices: int
    second_prices: int


class Merger:
    """Merges one batch into the current state of a store.

    If rows were added outside a merge, such as by importing existing tables, the summaries are
    rebuilt once from the full price log and written with the batch.
    """

    def __init__(self, store: ListingStore):
        self._table = KeyedTable(store, "listing_summaries")
        self._derived = None
        totals = store.note(TOTALS_METADATA_KEY)
        if totals is None:
            # Reserve the car_id of an orphaned price, or a new car would inherit that price.
            rebuilt_summaries, totals = stage_with_metrics(
                merge.listing_summaries(store.cars, store.prices),
                "summaries",
                F.greatest(F.max("car_id"), F.max("written_id"), F.lit(0)).alias(
                    "highest_id"
                ),
                F.count("url").alias("total_listings"),
                F.count_if(F.col("price_rows") > 1).alias("cars_with_price_changes"),
            )
            self._derived = rebuilt_summaries.filter(F.isnotnull("url"))
        self.totals = Totals(**totals)

    def summaries(
        self, urls: DataFrame | None = None, shared: Sequence[str] = ()
    ) -> DataFrame:
        """Return all listing summaries, or at least those matching ``urls`` if given.

        Use ``shared`` when the full table has multiple consumers; see ``KeyedTable.read``.
        """
        if self._derived is not None:
            return self._derived
        return self._table.read(shared) if urls is None else self._table.read_for(urls)

    def compare(
        self,
        sightings: DataFrame,
        order_by: Sequence[str] = SEQ_ORDER,
        daily: bool = False,
        batch_began_after: int | None = None,
        keep_unchanged: bool = False,
    ) -> MergedBatch:
        """Classify sightings in ``order_by`` order. With ``daily``, treat each day as a batch.

        Set ``batch_began_after`` when applying a batch in chunks. Prices with a greater id came
        from its earlier chunks and count as the latest regardless of date.
        """
        existing = self.summaries(sightings)
        order_by = ("observed_on", *order_by) if daily else order_by
        if batch_began_after is not None:
            batch_price = F.when(
                F.col("written_id") > batch_began_after, F.col("written_price")
            )
            existing = existing.withColumn(
                "last_price", F.coalesce(batch_price, "last_price")
            )
        applied = merge.classify_batch(
            sightings, existing, order_by, daily, ["car_id", "price_rows"]
        )
        applied = stage(
            applied if keep_unchanged else history.changes(applied), "applied"
        )
        changes, counts = stage_with_metrics(
            merge.assign_row_ids(
                history.changes(applied), order_by, self.totals.highest_id
            ),
            "changes",
            *merge.status_count_aggregates(),
            F.count_if("is_second_price").alias("second_prices"),
        )
        return MergedBatch(applied.drop("car_id", "price_rows"), changes, **counts)

    def write(
        self,
        transaction: Transaction,
        batch: MergedBatch,
        attributes: DataFrame | None = None,
        **other_tables: DataFrame,
    ) -> None:
        """Write a batch's cars, prices and summaries, plus ``other_tables``, in a transaction.

        Pass the full sightings as ``attributes`` if only a subset of columns was compared.
        """
        new_cars = merge.build_new_cars(batch.changes, attributes, batch.new_listings)
        prices = history.to_price_rows(batch.changes, id_column="row_id")

        def write_cars_and_summaries() -> None:
            cars = transaction.append("cars", new_cars)
            changed_urls = batch.changes.select("url").distinct()
            existing = self.summaries(changed_urls)
            outdated = existing.join(changed_urls, "url", "semi")
            if self._derived is None:
                # Materialize once, or the price and car branches would each rescan the table.
                outdated = stage(
                    outdated.drop("written_id", "written_price"), "outdated-summaries"
                )
                self._table.upsert(
                    transaction, merge.update_summaries(outdated, cars, prices)
                )
            else:
                updated = merge.update_summaries(outdated, cars, prices)
                unchanged = existing.join(changed_urls, "url", "anti")
                self._table.overwrite(transaction, updated.unionByName(unchanged))

        transaction.append_all(write_cars_and_summaries, prices=prices, **other_tables)
        totals = Totals(
            self.totals.highest_id + batch.new_listings + batch.updated_prices,
            self.totals.total_listings + batch.new_listings,
            self.totals.cars_with_price_changes + batch.second_prices,
        )
        transaction.note(TOTALS_METADATA_KEY, asdict(totals))
