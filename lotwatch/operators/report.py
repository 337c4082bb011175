"""Metrics for the market report."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import ColumnOrName, percent_change
from lotwatch.operators.prices import get_previous_prices

DEFAULT_TOP_K = 10

TOTAL_LISTINGS = "total_listings"
REPRICED_LISTINGS = "cars_with_price_changes"
TOP_MAKES = "top_makes"
PRICE_DROPS = "recent_price_drops"

#: The listing summary columns that the report requires.
SUMMARY_COLUMNS = ("url", "make", "model", "year", "last_price", "previous_price")


def total_listings(cars: DataFrame, by: str | None = None) -> DataFrame:
    """Return a single row with the ``count`` of all listings ever seen.

    If the plan already counts the same cars ``by`` a column, summing those counts avoids a scan.
    """
    if by is None:
        return cars.agg(F.count("*").alias("count"))
    return cars.groupBy(by).count().agg(F.zeroifnull(F.sum("count")).alias("count"))


def repriced_listing_count(prices: DataFrame) -> DataFrame:
    """Return a single row with the ``count`` of cars that have more than one logged price."""
    repriced = prices.groupBy("car_id").count().filter(F.col("count") > 1)
    return repriced.agg(F.count("*").alias("count"))


def top_makes(cars: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` makes with the most listings."""
    return _rank_top_k(cars.groupBy("make").count(), k, -F.col("count"), "make")


def get_top_price_drops(
    cars: DataFrame, prices: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` largest percentage drops from previous to latest price, of any age."""
    price_pairs = get_previous_prices(prices).withColumnRenamed(
        "latest_price", "last_price"
    )
    return _rank_price_drops(price_pairs.join(cars, F.col("car_id") == F.col("id")), k)


def market_report(
    cars: DataFrame,
    prices: DataFrame,
    generated_at: datetime.datetime,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build all four report sections as one table of at most ``2 * k + 2`` rows."""
    drops = get_top_price_drops(cars, prices, k)
    return _assemble_report(
        cars, repriced_listing_count(prices), drops, generated_at, k
    )


def build_report_from_summaries(
    summaries: DataFrame,
    n_repriced: int,
    generated_at: datetime.datetime,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build the ``market_report`` table from a store's listing summaries and repriced car count."""
    count = summaries.sparkSession.range(
        n_repriced, n_repriced + 1, numPartitions=1
    ).toDF("count")
    return _assemble_report(
        summaries, count, _rank_price_drops(summaries, k), generated_at, k
    )


def _rank_price_drops(listings: DataFrame, k: int) -> DataFrame:
    space = F.lit(" ")
    drops = listings.filter(F.col("last_price") < F.col("previous_price")).select(
        "url",
        F.concat("make", space, "model", space, F.col("year").cast("string")).alias(
            "car"
        ),
        F.col("previous_price").alias("old_price"),
        F.col("last_price").alias("new_price"),
        percent_change("previous_price", "last_price").alias("change_percent"),
    )
    return _rank_top_k(drops, k, "change_percent", "url")


def _assemble_report(
    cars: DataFrame,
    repriced: DataFrame,
    drops: DataFrame,
    generated_at: datetime.datetime,
    k: int,
) -> DataFrame:
    first_position = F.lit(1).cast("long")
    sections = {
        TOTAL_LISTINGS: total_listings(cars, by="make").withColumn(
            "position", first_position
        ),
        REPRICED_LISTINGS: repriced.withColumn("position", first_position),
        TOP_MAKES: top_makes(cars, k).withColumnRenamed("make", "label"),
        PRICE_DROPS: drops.withColumnRenamed("car", "label"),
    }
    report = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [df.withColumn("section", F.lit(name)) for name, df in sections.items()],
    )
    return report.select(
        "section",
        "position",
        "label",
        "url",
        "count",
        "old_price",
        "new_price",
        "change_percent",
        F.lit(f"{generated_at:%Y-%m-%d %H:%M}").alias("generated_on"),
    )


def _rank_top_k(df: DataFrame, k: int, *sort_keys: ColumnOrName) -> DataFrame:
    """Return the first ``k`` rows (ascending, nulls first) with ``position``. Tasks keep ``k``."""
    entry = F.struct(
        F.struct(*sort_keys).alias("rank"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*sort_keys)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("place", "entry"))
        .select((F.col("place") + 1).cast("long").alias("position"), "entry.row.*")
    )
