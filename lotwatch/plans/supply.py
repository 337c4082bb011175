"""Supply queries over the observations: inventory, time on market and asking prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import lifecycle, sketches, trends
from lotwatch.sources.tables import read_table, read_tables


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed listing's time on market and whether it has been delisted."""
    return lifecycle.listing_lifetimes(
        *read_tables(spark, data_dir, "observations", "cars")
    )


def active_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily inventory and mean asking price per site over a rolling seven-day window."""
    return lifecycle.active_inventory(read_table(spark, data_dir, "observations"))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a survival curve per make: the share of new listings still active by days listed."""
    return lifecycle.time_on_market(
        *read_tables(spark, data_dir, "observations", "cars")
    )


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index per site that controls for changes in the inventory mix."""
    return trends.matched_price_index(read_table(spark, data_dir, "observations"))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct listing count per site and week, with totals."""
    return sketches.estimate_distinct_listings(
        read_table(spark, data_dir, "observations")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper asking price quantiles per make and week."""
    return sketches.estimate_price_quantiles(
        read_table(spark, data_dir, "observations")
    )


def approx_promoted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that account for at least 0.2% of their site's observations."""
    return sketches.find_promoted_listings(read_table(spark, data_dir, "observations"))
