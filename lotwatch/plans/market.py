"""Market analytics queries over the stored listings and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.jobs.daily import REPORT_FILE
from lotwatch.jobs.report import publish_report
from lotwatch.operators import market, report, trends
from lotwatch.sources import files
from lotwatch.sources.scratch import new_scratch_path
from lotwatch.sources.tables import read_table, read_tables


def average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current price statistics by make, model and year."""
    return market.average_prices(*read_tables(spark, data_dir, "cars", "prices"))


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supply and current prices by site, location and make, with all subtotals."""
    return market.market_rollup(*read_tables(spark, data_dir, "cars", "prices"))


def find_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings priced at least 15% below the median for their make, model and year."""
    return market.find_deals(*read_tables(spark, data_dir, "cars", "prices"))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's five closest matches by mileage with the same make, model and year."""
    return market.comparable_listings(*read_tables(spark, data_dir, "cars", "prices"))


def weekly_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per make as of the end of each week."""
    return trends.weekly_market_trend(*read_tables(spark, data_dir, "cars", "prices"))


def total_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all listings ever stored."""
    return report.total_listings(read_table(spark, data_dir, "cars"))


def repriced_listing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings with more than one logged price."""
    return report.repriced_listing_count(read_table(spark, data_dir, "prices"))


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten makes with the most listings."""
    return report.top_makes(read_table(spark, data_dir, "cars"))


def top_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest percentage drops from a listing's previous price to its latest."""
    return report.get_top_price_drops(*read_tables(spark, data_dir, "cars", "prices"))


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the HTML market report and return its metrics."""
    cars, prices = read_tables(spark, data_dir, "cars", "prices")
    return publish_report(
        cars, prices, files.join(new_scratch_path(spark, "report"), REPORT_FILE)
    )
