"""Queries on the stored price log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.operators import prices, quality
from lotwatch.sources.tables import read_table, read_tables


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's prices on its most recent date, flagging the last one with ``is_last``."""
    return prices.get_latest_day_prices(read_table(spark, data_dir, "prices"))


def previous_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's latest price and its price on the previous logged date."""
    return prices.get_previous_prices(read_table(spark, data_dir, "prices"))


def current_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored listing to its latest price."""
    return prices.with_latest_price(*read_tables(spark, data_dir, "cars", "prices"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars repriced in the log's last two days, largest percentage drop first."""
    return prices.get_price_changes(*read_tables(spark, data_dir, "cars", "prices"))


def price_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the price log to validity periods (SCD Type 2) for point-in-time lookups."""
    return prices.build_validity_periods(read_table(spark, data_dir, "prices"))


def listing_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listing's price cuts, increases, overall change and days to first cut."""
    return prices.summarize_price_history(
        *read_tables(spark, data_dir, "cars", "prices")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier prices that are likely parsing errors or placeholders."""
    return quality.price_outliers(*read_tables(spark, data_dir, "cars", "prices"))
