"""Streaming jobs that track prices. Each returns an unstarted stream writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lotwatch.operators import alerts, tracking
from lotwatch.operators.history import filter_with_url
from lotwatch.sources.keyed import KeyedTable
from lotwatch.sources.ledger import Ledger, Transaction
from lotwatch.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    PRICE_STATISTICS,
    SEGMENT_KEYS,
    TEXT,
    schema,
)
from lotwatch.sources.scratch import cached
from lotwatch.streaming.sink import SEEN_SEQS, SequenceOrderValidator, commit_each_batch

TRACKING_TABLES = {
    "price_events": schema(
        seq=LONG,
        car_id=LONG,
        url=TEXT,
        observed_on=DATE,
        price=DOUBLE,
        previous_price=DOUBLE,
        status=TEXT,
    ),
    "tracked_urls": schema(url=TEXT, car_id=LONG, last_price=DOUBLE, version=LONG),
    "seen_seqs": SEEN_SEQS,
    "late_prices": schema(seq=LONG, url=TEXT, observed_on=DATE, price=DOUBLE),
}
ALERT_TABLES = {
    "price_alerts": schema(
        to_email=TEXT,
        seq=LONG,
        url=TEXT,
        observed_on=DATE,
        price=DOUBLE,
        previous_low=DOUBLE,
    ),
    "lowest_prices": schema(url=TEXT, low=DOUBLE, version=LONG),
}
_SEGMENT_FIELDS = {"make": TEXT, "model": TEXT, "year": LONG}
STATISTICS_TABLES = {
    "asking_prices": schema(
        url=TEXT,
        first_seq=LONG,
        **_SEGMENT_FIELDS,
        last_seq=LONG,
        price=DOUBLE,
        version=LONG,
    ),
    "price_counts": schema(**_SEGMENT_FIELDS, price=DOUBLE, count=LONG, version=LONG),
    "average_prices": StructType([*PRICE_STATISTICS, *schema(version=LONG)]),
}


def track_prices(sightings: DataFrame, root: str) -> DataStreamWriter:
    """Append each new listing and price change to ``price_events``.

    Requires input in ``seq`` order. Late sightings that are not duplicates go to ``late_prices``.
    """
    ledger = Ledger(sightings.sparkSession, root, TRACKING_TABLES)
    state = KeyedTable(ledger, "tracked_urls")
    validator = SequenceOrderValidator(ledger, "seen_seqs", "late_prices")

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        on_time_df = validator.admit(batch_df, transaction)
        events = tracking.price_events(on_time_df, state.read_for(on_time_df))
        state_aggs = F.min("car_id").alias("car_id"), F.max_by("price", "seq").alias(
            "last_price"
        )
        events_by_url = transaction.append("price_events", events).groupBy("url")
        state.upsert(transaction, events_by_url.agg(*state_aggs))

    input_df = filter_with_url(sightings).select(*TRACKING_TABLES["late_prices"].names)
    return commit_each_batch(input_df, ledger, "track_prices", process_batch)


def alert_on_new_lows(
    sightings: DataFrame, subscriptions: DataFrame, root: str
) -> DataStreamWriter:
    """Append to the ``price_alerts`` outbox when a subscribed listing reaches a new lowest price.

    Requires input in ``seq`` order. A duplicate sighting cannot set a new low, so it never alerts.
    """
    ledger = Ledger(sightings.sparkSession, root, ALERT_TABLES)
    state = KeyedTable(ledger, "lowest_prices")

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        with cached(
            tracking.find_record_lows(batch_df, state.read_for(batch_df))
        ) as record_lows:
            price_drops = record_lows.filter(F.isnotnull("previous_low"))
            transaction.append(
                "price_alerts", alerts.join_subscribers(price_drops, subscriptions)
            )
            state.upsert(
                transaction, record_lows.groupBy("url").agg(F.min("price").alias("low"))
            )

    input_df = sightings.select("seq", "url", "observed_on", "price", "make", "model")
    return commit_each_batch(input_df, ledger, "alert_on_new_lows", process_batch)


def maintain_average_prices(sightings: DataFrame, root: str) -> DataStreamWriter:
    """Incrementally update ``average_prices``, tolerating out-of-order and duplicate sightings.

    The state holds each URL's make, model, year and price, and a price histogram per segment. Each
    batch applies count deltas to the histograms and recomputes only the affected segments.
    Use ``read_average_prices`` to read the result.
    """
    ledger = Ledger(sightings.sparkSession, root, STATISTICS_TABLES)
    listings = KeyedTable(ledger, "asking_prices")
    histogram = KeyedTable(
        ledger, "price_counts", SEGMENT_KEYS, ["price"], live="count > 0"
    )

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        with cached(
            tracking.compute_listing_updates(batch_df, listings.read_for(batch_df))
        ) as updates:
            listings.upsert(transaction, updates.select("url", "after.*"))
            deltas = tracking.compute_price_count_deltas(updates)
            with cached(
                tracking.apply_count_deltas(histogram.read_for(deltas), deltas)
            ) as counts:
                histogram.upsert(transaction, counts.filter("changed").drop("changed"))
                _get_average_prices_table(ledger).upsert(
                    transaction, tracking.recompute_changed_statistics(counts)
                )

    input_df = filter_with_url(sightings).select("seq", "url", "price", *SEGMENT_KEYS)
    return commit_each_batch(input_df, ledger, "maintain_average_prices", process_batch)


def read_average_prices(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest statistics committed by ``maintain_average_prices``."""
    return _get_average_prices_table(Ledger(spark, root, STATISTICS_TABLES)).read()


def _get_average_prices_table(ledger: Ledger) -> KeyedTable:
    return KeyedTable(ledger, "average_prices", SEGMENT_KEYS, live="count > 0")
