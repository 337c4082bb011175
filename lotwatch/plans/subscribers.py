"""Subscriber queries. Generated emails are written to an outbox table and are not sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.jobs.outbox import append_to_outbox
from lotwatch.operators import alerts, merge
from lotwatch.sources.scratch import new_scratch_path
from lotwatch.sources.tables import read_tables


def filter_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored listings that match each subscription's make and model filter."""
    return alerts.get_subscribed_listings(
        *read_tables(spark, data_dir, "cars", "subscriptions")
    )


def segment_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current price statistics for each subscription's make and model filter."""
    tables = read_tables(spark, data_dir, "cars", "prices", "subscriptions")
    return alerts.segment_average_prices(*tables)


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary email per day and recipient."""
    observations, cars, prices, subscriptions = read_tables(
        spark, data_dir, "observations", "cars", "prices", "subscriptions"
    )
    daily_totals = merge.compute_daily_totals(
        observations, merge.get_stored_state(cars, prices)
    )
    digests = alerts.build_daily_digests(
        daily_totals, alerts.get_recipients(subscriptions)
    )
    return append_to_outbox(
        digests, new_scratch_path(spark, "outbox"), "digests", batch="all days"
    )


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build alerts for recent price drops on the cars matching each subscriber's filters."""
    tables = read_tables(spark, data_dir, "cars", "prices", "subscriptions")
    alerts_df = alerts.price_drop_alerts(*tables)
    return append_to_outbox(
        alerts_df, new_scratch_path(spark, "outbox"), "price_drops", batch="last day"
    )


def new_listing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily alerts with each subscriber's count of matching new listings and the cheapest."""
    tables = read_tables(spark, data_dir, "observations", "cars", "subscriptions")
    alerts_df = alerts.new_listing_alerts(*tables)
    return append_to_outbox(
        alerts_df, new_scratch_path(spark, "outbox"), "new_listings", batch="all days"
    )
