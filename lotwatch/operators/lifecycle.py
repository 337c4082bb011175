"""Estimate how long listings stay on the market from their sighting dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_positive
from lotwatch.operators.history import filter_with_url
from lotwatch.skew import Groups

#: A listing that has not been sighted for more than this many days is considered delisted.
GONE_AFTER_DAYS = 7
#: Number of days a listing stays active, starting on the day it is sighted.
ACTIVE_DAYS = 7


def listing_lifetimes(
    sightings: DataFrame, cars: DataFrame, gone_after_days: int = GONE_AFTER_DAYS
) -> DataFrame:
    """Return each sighted url's first and last seen dates, sighting counts and delisting status."""

    def aggregate_by_url(df: DataFrame) -> DataFrame:
        daily = aggregate_daily_sightings(df.distinct())
        return daily.groupBy("url").agg(
            *_date_range_aggregates(),
            F.sum("sightings").alias("sightings"),
            F.count("*").alias("days_seen"),
            F.max_by("last_price", "last_seq").alias("last_price"),
        )

    by_url = Groups.of(
        filter_with_url(sightings).select("url", "seq", "observed_on", "price"), "url"
    )
    return _with_lifetime(
        by_url.reduce(aggregate_by_url), sightings, cars, gone_after_days
    ).select(
        "url",
        "known",
        "first_seen",
        "last_seen",
        "sightings",
        "days_seen",
        "days_listed",
        "last_price",
        "gone",
    )


def time_on_market(
    sightings: DataFrame, cars: DataFrame, gone_after_days: int = GONE_AFTER_DAYS
) -> DataFrame:
    """Compute the Kaplan-Meier curve of each make's new listings, censoring those still listed."""
    url_stats = (
        filter_with_url(sightings)
        .groupBy(F.xxhash64("url"), "url")
        .agg(*_date_range_aggregates(), F.min_by("make", "seq").alias("make"))
    )
    durations = (
        _with_lifetime(url_stats, sightings, cars, gone_after_days)
        .filter(~F.col("known"))
        .groupBy("make", "days_listed")
        .agg(F.count("*").alias("listings"), F.count_if("gone").alias("ended"))
    )
    make_window = Window.partitionBy("make")
    survival_rate = (F.col("at_risk") - F.col("ended")) / F.col("at_risk")
    at_risk = F.sum("listings").over(make_window.orderBy(F.desc("days_listed")))
    return (
        durations.withColumn("at_risk", at_risk)
        .withColumn(
            "survival",
            F.product(survival_rate).over(make_window.orderBy("days_listed")),
        )
        .select("make", "days_listed", "at_risk", "ended", "survival")
    )


def active_inventory(sightings: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Count recently sighted urls and average their known prices per crawl day and site.

    A url's last sighting of each day has one validity interval: the days on which it is active
    and no sighting with a greater ``seq`` is. Identical intervals are pre-aggregated, so only the
    aggregates are exploded into one row per day.
    """
    daily = (
        filter_with_url(sightings)
        .groupBy("url", "website", F.unix_date("observed_on").alias("day"))
        .agg(F.max("seq").alias("seq"), F.max_by("price", "seq").alias("price"))
    )
    url_window = Window.partitionBy(F.xxhash64("url"), "url", "website").orderBy("day")

    def get_superseding_day(offset: int) -> Column:
        supersedes = F.lead("seq", offset).over(url_window) > F.col("seq")
        return F.when(supersedes, F.lead("day", offset).over(url_window))

    day = F.col("day")
    offsets = range(1, max(active_days, 2))
    price = F.when(all_positive("price"), F.col("price"))
    intervals = (
        daily.withColumns(
            {
                "first": F.greatest(
                    day, *[get_superseding_day(-n) + active_days for n in offsets]
                ),
                "end": F.least(
                    day + active_days, *[get_superseding_day(n) for n in offsets]
                ),
            }
        )
        .groupBy("website", "day", "first", "end")
        .agg(
            F.count("*").alias("urls"),
            F.count(price).alias("priced"),
            F.sum(price).alias("sum"),
        )
        .withColumn("today", F.explode(F.sequence(day, F.col("end") - 1)))
    )

    def sum_active(name: str) -> Column:
        return F.sum(F.when(F.col("today") >= F.col("first"), F.col(name)))

    observed_on = F.date_from_unix_date("today").alias("observed_on")
    inventory = intervals.groupBy(observed_on, "website").agg(
        sum_active("urls").alias("active_listings"),
        F.sum(F.when(F.col("today") == day, F.col("urls")).otherwise(0)).alias(
            "seen_today"
        ),
        F.try_divide(sum_active("sum"), sum_active("priced")).alias("avg_price"),
    )
    return inventory.join(
        sightings.select("observed_on").distinct(), "observed_on", "semi"
    )


def aggregate_daily_sightings(sightings: DataFrame) -> DataFrame:
    """Aggregate already deduplicated sightings per url and day, with the first and last price."""
    return sightings.groupBy("url", "observed_on").agg(
        F.count("*").alias("sightings"),
        F.min("seq").alias("first_seq"),
        F.min_by("price", "seq").alias("first_price"),
        F.max("seq").alias("last_seq"),
        F.max_by("price", "seq").alias("last_price"),
    )


def extend_spells(
    spells: DataFrame, sightings: DataFrame, gone_after_days: int = GONE_AFTER_DAYS
) -> DataFrame:
    """Merge deduplicated sightings into spells, splitting on gaps over ``gone_after_days``."""
    daily = aggregate_daily_sightings(filter_with_url(sightings)).withColumnRenamed(
        "observed_on", "first_day"
    )
    intervals = daily.withColumn("last_day", F.col("first_day")).unionByName(spells)
    url_window = Window.partitionBy("url").orderBy("first_day", "last_day")
    previous_end = F.max("last_day").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "returned", F.datediff("first_day", previous_end) > gone_after_days
        )
        .withColumn("spell", F.count_if("returned").over(url_window))
        .groupBy("url", "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("sightings").alias("sightings"),
            F.min("first_seq").alias("first_seq"),
            F.min_by("first_price", "first_seq").alias("first_price"),
            F.max("last_seq").alias("last_seq"),
            F.max_by("last_price", "last_seq").alias("last_price"),
        )
        .drop("spell")
    )


def _date_range_aggregates() -> list[Column]:
    return [
        F.min("observed_on").alias("first_sighted"),
        F.max("observed_on").alias("last_seen"),
    ]


def _with_lifetime(
    url_stats: DataFrame, sightings: DataFrame, cars: DataFrame, gone_after_days: int
) -> DataFrame:
    as_of = sightings.agg(F.max("observed_on")).scalar()
    first_seen = F.least("first_sighted", "first_seen")
    return url_stats.join(cars.select("url", "first_seen"), "url", "left").withColumns(
        {
            "known": F.isnotnull("first_seen"),
            "first_seen": first_seen,
            "days_listed": F.datediff("last_seen", first_seen).cast("long") + 1,
            "gone": F.datediff(as_of, "last_seen") > gone_after_days,
        }
    )
