"""Queries that replay a stored table through a streaming job, restarting it mid-replay.

Each query returns the job's committed output at the end of the replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.operators.pages import spread
from lotwatch.operators.prices import build_log_overview
from lotwatch.plans.inputs import create_scratch_store
from lotwatch.sources.ledger import Ledger
from lotwatch.sources.schemas import CARDS, LISTING_PAGES, OBSERVATIONS, SEGMENT_KEYS
from lotwatch.sources.scratch import new_scratch_path
from lotwatch.sources.store import ListingStore
from lotwatch.sources.tables import read_table, read_tables
from lotwatch.streaming import activity, ingest, prices
from lotwatch.streaming.source import StreamJob, replay


def stream_price_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each new listing and price change in the observation stream."""
    root = new_scratch_path(spark, "tracking")
    _replay_sightings(
        spark, data_dir, "seq", lambda stream: prices.track_prices(stream, root)
    )
    return Ledger(spark, root, prices.TRACKING_TABLES).read("price_events")


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert per subscriber whenever a matching listing reaches a new lowest price."""
    root = new_scratch_path(spark, "alerts")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    _replay_sightings(
        spark,
        data_dir,
        "seq",
        lambda stream: prices.alert_on_new_lows(stream, subscriptions, root),
        also=("make", "model"),
    )
    return Ledger(spark, root, prices.ALERT_TABLES).read("price_alerts")


def stream_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current price statistics, handling late and duplicate observations."""
    root = new_scratch_path(spark, "statistics")
    _replay_sightings(
        spark,
        data_dir,
        "received_at",
        lambda stream: prices.maintain_average_prices(stream, root),
        also=SEGMENT_KEYS,
    )
    return prices.read_average_prices(spark, root)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawl activity per day and site, attributing late observations to their event date."""
    root = new_scratch_path(spark, "activity")
    _replay_sightings(
        spark,
        data_dir,
        "received_at",
        lambda stream: activity.count_daily_activity(stream, root),
        also=("website", "received_at"),
    )
    return Ledger(spark, root, activity.ACTIVITY_TABLES).read("daily_activity")


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listing's observations into open and closed periods on the market."""
    root = new_scratch_path(spark, "spells")
    _replay_sightings(
        spark,
        data_dir,
        "observed_on",
        lambda stream: activity.follow_spells(stream, root),
    )
    return activity.read_spells(spark, root)


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pages as a stream in crawl order and return the cleaned observations."""
    pages, profiles = read_tables(spark, data_dir, "listing_pages", "site_profiles")
    root = new_scratch_path(spark, "cleaned")
    replay(
        spread(pages),
        LISTING_PAGES,
        "page_seq",
        lambda stream: ingest.ingest_pages(stream, profiles, root),
    )
    return Ledger(spark, root, ingest.PAGE_TABLES).read("sightings")


def stream_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of raw cards into the store and return one row per stored car."""
    cards, profiles = read_tables(spark, data_dir, "cards", "site_profiles")
    before = create_scratch_store(spark, data_dir)
    replay(
        cards,
        CARDS,
        "seq",
        lambda stream: ingest.merge_cards(stream, profiles, before.root),
    )
    after = ListingStore(spark, before.root)
    is_new = F.coalesce(
        F.col("id") > before.cars.agg(F.max("id")).scalar(), F.lit(True)
    )
    return build_log_overview(after.cars, after.prices).select(
        "url",
        "website",
        "title",
        "first_seen",
        is_new.alias("added"),
        "price_rows",
        "price",
        "price_date",
    )


def _replay_sightings(
    spark: SparkSession,
    data_dir: str,
    order_by: str,
    job: StreamJob,
    also: tuple[str, ...] = (),
) -> None:
    """Replay observations through ``job``, selecting only the columns it reads.

    Including the wide text columns would triple the amount of data copied.
    """
    columns = dict.fromkeys(("seq", "url", "observed_on", "price", order_by, *also))
    replay(
        read_table(spark, data_dir, "observations").select(*columns),
        OBSERVATIONS,
        order_by,
        job,
    )
