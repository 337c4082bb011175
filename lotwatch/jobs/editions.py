"""Publish dated digests of alerts, deals and trends from a live store. No email is sent."""

from __future__ import annotations

import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.columns import to_epoch_days
from lotwatch.operators import alerts, market, trends
from lotwatch.operators.prices import with_latest_price
from lotwatch.skew import broadcast_if_small, narrowed, stage_narrowed
from lotwatch.sources.ledger import Ledger
from lotwatch.sources.schemas import DATE, DOUBLE, LONG, TEXT, schema
from lotwatch.sources.store import ListingStore

#: ``price_drop`` and ``new_listing`` are append-only outbox tables.
DIGEST_TABLES = {
    "price_drop": schema(
        as_of=DATE, to_email=TEXT, url=TEXT, price=DOUBLE, base_price=DOUBLE
    ),
    "new_listing": schema(as_of=DATE, to_email=TEXT, url=TEXT, price=DOUBLE),
    "deal": schema(as_of=DATE, url=TEXT, make=TEXT, price=DOUBLE, base_price=DOUBLE),
    "trend": schema(as_of=DATE, week_end=DATE, make=TEXT, listings=LONG, price=DOUBLE),
}
#: A price drop can trigger an alert on the day it occurs and for this many days after.
_PRICE_DROP_LOOKBACK_DAYS = 1


def publish_digest(
    store_root: str, subscriptions: DataFrame, as_of: datetime.date, output_root: str
) -> None:
    """Write the digest for ``as_of`` from the current version of the store.

    Price drop and new listing alerts are deduplicated per recipient. Republishing a day is a no-op
    unless the store has changed, in which case it appends new alerts and overwrites that day's
    deals and trends. Other days are never modified.
    """
    store = ListingStore(subscriptions.sparkSession, store_root)
    ledger = Ledger(store.spark, output_root, DIGEST_TABLES)
    batch_name = f"edition of {as_of} from version {store.manifest.version}"
    if ledger.has_batch(batch_name):
        return
    cars = store.cars
    prices = store.prices
    as_of_col = F.lit(as_of).alias("as_of")

    def exclude_published(table: str, df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.join(ledger.read(table), ["to_email", "url", *extra_keys], "anti")

    new_cars = cars.filter(F.col("first_seen") == as_of).select(
        "id", "url", "make", "model"
    )
    new_ids = new_cars.selectExpr("id car_id")
    recent_prices = prices.filter(
        F.col("date").between(
            as_of - datetime.timedelta(_PRICE_DROP_LOOKBACK_DAYS), as_of
        )
    )
    # Alerts cover only new and recently repriced cars, so one scan fetches the prices for both.
    alert_prices = stage_narrowed(
        prices, "car_id", new_ids.union(recent_prices.select("car_id"))
    )
    drops = alerts.price_drop_alerts(
        cars, alert_prices, subscriptions, as_of, _PRICE_DROP_LOOKBACK_DAYS
    )
    drops = drops.withColumnsRenamed(
        {"current_price": "price", "previous_price": "base_price"}
    )
    new_car_prices = broadcast_if_small(narrowed(alert_prices, "car_id", new_ids))
    new_cars = with_latest_price(new_cars, new_car_prices, "left")
    deals = market.find_deals(cars, prices).withColumnRenamed(
        "median_price", "base_price"
    )
    weekly_trend = trends.weekly_market_trend(cars, prices).withColumnRenamed(
        "median_price", "price"
    )
    with ledger.transaction(batch_name) as transaction:

        def overwrite_day(table: str, df: DataFrame) -> None:
            existing_dirs = ledger.folders(table, [to_epoch_days(as_of)])
            transaction.append_by_bucket(
                table, df, F.unix_date("as_of"), replacing=existing_dirs
            )

        transaction.append_all(
            partial(overwrite_day, "deal", deals.select(as_of_col, "*")),
            partial(overwrite_day, "trend", weekly_trend.select(as_of_col, "*")),
            price_drop=exclude_published(
                "price_drop", drops.select(as_of_col, "*"), "price", "base_price"
            ),
            new_listing=exclude_published(
                "new_listing",
                alerts.join_subscribers(new_cars.select(as_of_col, "*"), subscriptions),
            ),
        )


def read_digests(spark: SparkSession, output_root: str) -> DataFrame:
    """Return the union of all digest tables, with the source table name in ``kind``."""
    ledger = Ledger(spark, output_root, DIGEST_TABLES)
    dfs = [
        ledger.read(table).withColumn("kind", F.lit(table)) for table in DIGEST_TABLES
    ]
    digests = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return digests.select(
        "as_of",
        "kind",
        "to_email",
        "url",
        "week_end",
        "make",
        "listings",
        "price",
        "base_price",
    )
