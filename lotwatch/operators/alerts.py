"""Match listings to subscriptions and build outbox rows. This module does not send email.

A subscription filters by make, by make and model, or not at all. A listing can therefore match at
most three filter keys, so matching is an equi-join regardless of the number of subscriptions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_non_empty, all_positive
from lotwatch.functions.text import null_to_empty
from lotwatch.operators import history
from lotwatch.operators.market import price_statistics
from lotwatch.operators.prices import find_repriced_cars, with_latest_price
from lotwatch.skew import broadcast_if_small
from lotwatch.sources.schemas import SEGMENT_KEYS

# Templates for the daily digest email.
DIGEST_SUBJECT = "Daily Car Price Report - %s"
DIGEST_MESSAGE = "<p>The crawl of %s is in: <b>%s new listings added</b>, <b>%s price updates detected</b>.</p>"

_WILDCARD = ""
_FILTER_KEYS = ["wanted_make", "wanted_model"]


def get_recipients(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct non-empty subscriber addresses as ``to_email``."""
    return (
        subscriptions.filter(all_non_empty("email"))
        .select(F.col("email").alias("to_email"))
        .distinct()
    )


def join_subscribers(listings: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each row once per ``to_email`` subscribed to its ``make`` and ``model``."""
    filters = subscriptions.filter(all_non_empty("email")).select(
        F.col("email").alias("to_email"), *_build_filter_columns()
    )
    # Keep only each recipient's broadest filters so that at most one matches any listing. This
    # avoids a shuffle to deduplicate the matches, which can far outnumber the listings.
    wildcard_count = F.when(F.col("wanted_make") == _WILDCARD, 2).when(
        F.col("wanted_model") == _WILDCARD, 1
    )
    max_wildcard_count = F.greatest(
        F.max(F.when(wildcard_count == 2, 2)).over(Window.partitionBy("to_email")),
        F.max(wildcard_count).over(Window.partitionBy("to_email", "wanted_make")),
    )
    broadest_filters = (
        filters.repartition("to_email")
        .distinct()
        .withColumn("covering", max_wildcard_count)
        .filter(wildcard_count.eqNullSafe(F.col("covering")))
        .drop("covering")
    )
    return _join_on_filters(listings, broadest_filters)


def get_subscribed_listings(cars: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the cars matching each subscription's filter."""
    return _join_subscriptions(cars.select("id", "url", *SEGMENT_KEYS), subscriptions)


def segment_average_prices(
    cars: DataFrame, prices: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return latest-price statistics for the segments matching each subscription's filter."""
    return _join_subscriptions(
        price_statistics(with_latest_price(cars, prices)), subscriptions
    )


def price_drop_alerts(
    cars: DataFrame,
    prices: DataFrame,
    subscriptions: DataFrame,
    as_of: datetime.date | None = None,
    days: int | None = 1,
) -> DataFrame:
    """Return recent price drops matching each subscriber's filters, ignoring drops to 0."""
    price_drops = find_repriced_cars(cars, prices, as_of, days).filter(
        all_positive("current_price")
        & (F.col("current_price") < F.col("previous_price"))
    )
    return join_subscribers(price_drops, subscriptions).select(
        "to_email",
        "id",
        "url",
        "title",
        "previous_price",
        "current_price",
        "price_change_percent",
    )


def new_listing_alerts(
    observations: DataFrame, cars: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return the count of matching new listings and the cheapest one per subscriber and day."""
    new_listings = history.new_listings(
        observations, cars, ["seq", "observed_on", "make", "model", "url", "price"]
    )
    by_model = new_listings.groupBy("observed_on", "make", "model").agg(
        F.count("*").alias("listings"),
        F.min(F.when(all_positive("price"), F.struct("price", "seq", "url"))).alias(
            "cheapest"
        ),
    )
    return (
        join_subscribers(by_model, subscriptions)
        .groupBy("to_email", "observed_on")
        .agg(
            F.sum("listings").alias("new_listings"),
            F.min("cheapest")["url"].alias("cheapest_url"),
            F.min("cheapest")["price"].alias("cheapest_price"),
        )
    )


def build_daily_digests(runs: DataFrame, recipients: DataFrame) -> DataFrame:
    """Build one digest email per ``to_email`` and day from the counts in ``runs``."""
    # There is only one run per day, so all runs fit in a single array attached to each recipient.
    all_runs = runs.agg(
        F.collect_list(F.struct("observed_on", "new_listings", "updated_prices"))
    )
    day = F.date_format("observed_on", "yyyy-MM-dd")
    return (
        recipients.withColumn("runs", all_runs.scalar())
        .select("to_email", F.inline("runs"))
        .select(
            "observed_on",
            "to_email",
            "new_listings",
            "updated_prices",
            F.format_string(DIGEST_SUBJECT, day).alias("subject"),
            F.format_string(
                DIGEST_MESSAGE, day, "new_listings", "updated_prices"
            ).alias("message"),
        )
    )


def _build_filter_columns() -> list[Column]:
    """Build the filter keys, defaulting to ``_WILDCARD``. A model without a make is ignored."""
    return [
        null_to_empty("make").alias("wanted_make"),
        F.when(all_non_empty("make"), null_to_empty("model"))
        .otherwise(_WILDCARD)
        .alias("wanted_model"),
    ]


def _join_subscriptions(listings: DataFrame, subscriptions: DataFrame) -> DataFrame:
    filters = subscriptions.select("subscription_id", *_build_filter_columns())
    return _join_on_filters(listings, filters).select(
        "subscription_id", *listings.columns
    )


def _join_on_filters(listings: DataFrame, filters: DataFrame) -> DataFrame:
    make = null_to_empty("make")
    model = null_to_empty("model")
    wildcard = F.lit(_WILDCARD)
    join_keys = [
        F.struct(make_filter.alias("wanted_make"), model_filter.alias("wanted_model"))
        for make_filter, model_filter in [
            (wildcard, wildcard),
            (make, wildcard),
            (make, model),
        ]
    ]
    exploded = listings.select("*", F.inline(F.array_distinct(F.array(*join_keys))))
    return exploded.join(broadcast_if_small(filters), _FILTER_KEYS).drop(*_FILTER_KEYS)
