"""Queries over the price change log.

Each car's rows are ordered by date, then id. Most queries start with an aggregation that is
combined map-side and returns at most one row per car and date, however often a car was repriced.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.columns import percent_change, all_positive
from lotwatch.skew import Groups, lookup, narrowed, nearest


def latest_price(prices: DataFrame) -> DataFrame:
    """Return the latest ``price``, ``price_date`` and ``price_id`` for each ``car_id``."""
    return (
        prices.groupBy("car_id")
        .agg(F.max(_dated_price_struct()).alias("row"))
        .selectExpr(
            "car_id", "row.price", "row.date AS price_date", "row.id AS price_id"
        )
    )


def with_latest_price(
    cars: DataFrame, prices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each car's latest ``price`` and its ``price_date``."""
    latest = latest_price(prices).select(
        F.col("car_id").alias("id"), "price", "price_date"
    )
    return cars.join(latest, "id", how)


def with_first_price(
    cars: DataFrame, prices: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each car's ``first_price``."""
    first = prices.groupBy("car_id").agg(
        F.min(_dated_price_struct())["price"].alias("first_price")
    )
    return cars.join(first.withColumnRenamed("car_id", "id"), "id", how)


def get_latest_day_prices(prices: DataFrame) -> DataFrame:
    """Return all rows on each car's latest date. ``is_last`` flags the closing price."""
    return (
        Groups.of(prices, "car_id")
        .with_totals(last=F.max(F.struct("date", "id")))
        .rows()
        .filter(F.col("date") == F.col("last.date"))
        .select(*prices.columns, (F.col("id") == F.col("last.id")).alias("is_last"))
    )


def closing_prices(prices: DataFrame) -> DataFrame:
    """Return the last price per car and date, with the previous price and the adjacent dates."""
    date_window = Window.partitionBy("car_id").orderBy("date")
    lag_lead_columns = {
        "previous_date": F.lag("date").over(date_window),
        "previous_price": F.lag("price").over(date_window),
        "next_date": F.lead("date").over(date_window),
    }
    daily_prices = prices.groupBy("car_id", "date").agg(
        F.max_by("price", "id").alias("price")
    )
    return daily_prices.withColumns(lag_lead_columns)


def get_previous_prices(prices: DataFrame) -> DataFrame:
    """Return each car's last two closing prices. Cars with only one date are excluded."""
    return (
        closing_prices(prices)
        .filter(F.isnull("next_date") & F.isnotnull("previous_date"))
        .withColumnsRenamed({"date": "latest_date", "price": "latest_price"})
        .drop("next_date")
    )


def get_price_changes(
    cars: DataFrame,
    prices: DataFrame,
    as_of: datetime.date | None = None,
    days: int | None = 1,
) -> DataFrame:
    """Return ``find_repriced_cars`` sorted by percentage change, largest drop first."""
    repriced = find_repriced_cars(cars, prices, as_of, days)
    return repriced.orderBy(F.asc_nulls_first("price_change_percent"), "id")


def find_repriced_cars(
    cars: DataFrame, prices: DataFrame, as_of: datetime.date | None, days: int | None
) -> DataFrame:
    """Return the cars whose price changed on ``as_of`` or up to ``days`` days earlier.

    ``as_of`` defaults to the latest date in the log; prices dated after it are ignored. The
    lookback does not limit the age of the previous price, and ``days=None`` disables it entirely.
    """
    as_of_date = F.lit(as_of or prices.agg(F.max("date")).first()[0]).cast("date")
    prices = prices.filter(F.col("date") <= as_of_date)
    cars = cars.select("id", "title", "make", "model", "year", "url")
    is_recent = F.lit(True)
    if days is not None:
        # Few cars have a recent price. Filter by car, since their older prices are needed too.
        start_date = F.date_sub(as_of_date, days)
        recent_ids = prices.filter(F.col("date") >= start_date).selectExpr(
            "car_id", "car_id AS id"
        )
        cars = narrowed(cars, "id", recent_ids)
        prices = narrowed(prices, "car_id", recent_ids)
        is_recent = F.col("latest_date") >= start_date
    return (
        get_previous_prices(prices)
        .filter(is_recent & (F.col("latest_price") != F.col("previous_price")))
        .withColumnRenamed("car_id", "id")
        .join(cars, "id")
        .select(
            *cars.columns,
            F.col("latest_price").alias("current_price"),
            "previous_price",
            percent_change("previous_price", "latest_price").alias(
                "price_change_percent"
            ),
        )
    )


def build_validity_periods(prices: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of closing prices, ``valid_from`` to ``valid_to`` (exclusive)."""
    changes = closing_prices(prices).filter(
        ~F.col("price").eqNullSafe(F.col("previous_price"))
    )
    next_change_date = F.lead("date").over(Window.partitionBy("car_id").orderBy("date"))
    return changes.select(
        "car_id",
        F.col("date").alias("valid_from"),
        next_change_date.alias("valid_to"),
        "price",
    )


def summarize_price_history(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per listing: price range, cut and rise counts, and days to the first cut.

    Unknown prices, logged as 0, are skipped so that they count as neither a cut nor a rise.
    """
    lagged_prices = (
        Groups.of(prices.filter(all_positive("price")), "car_id")
        .in_order("date", "id")
        .before(previous_price=nearest("price"))
        .rows()
    )
    is_cut = F.col("price") < F.col("previous_price")
    summary = lagged_prices.groupBy("car_id").agg(
        F.min(_dated_price_struct())["price"].alias("first_price"),
        F.max(_dated_price_struct())["price"].alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_if(is_cut).alias("cuts"),
        F.count_if(F.col("price") > F.col("previous_price")).alias("rises"),
        F.datediff(F.min(F.when(is_cut, F.col("date"))), F.min("date")).alias("wait"),
    )
    return (
        cars.select("id", "url")
        .join(summary.withColumnRenamed("car_id", "id"), "id")
        .withColumn("change_percent", percent_change("first_price", "last_price"))
        .withColumn("days_to_first_cut", F.col("wait").cast("long"))
        .drop("wait")
    )


def build_log_overview(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return every car with its ``price_rows`` count and its latest ``price`` and date, if any."""
    log_stats = prices.groupBy(F.col("car_id")).agg(
        F.count("*").alias("price_rows"), F.max(_dated_price_struct()).alias("latest")
    )
    return cars.join(log_stats, F.col("id") == F.col("car_id"), "left").select(
        *cars.columns,
        F.zeroifnull("price_rows").alias("price_rows"),
        "latest.price",
        F.col("latest.date").alias("price_date"),
    )


def numbered_history(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each stored car's prices keyed by ``url`` and ``position`` in write order.

    Surrogate ids are omitted, so two stores that ingested the same sightings return the same rows.
    """
    return (
        Groups.of(prices, "car_id")
        .in_order("id")
        .numbered("position")
        .lookup(cars.selectExpr("id AS car_id", "url", "first_seen"))
        .rows()
        .select("url", "position", "first_seen", "date", "price")
    )


def join_full_history(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Full outer join cars and prices, as a left join plus an anti join to handle skewed keys."""
    cars = cars.withColumnRenamed("id", "car_id")
    prices = prices.withColumnRenamed("id", "price_id")
    priced = lookup(prices, cars, "car_id", how="left")
    unpriced = cars.join(prices.select("car_id").distinct(), "car_id", "anti")
    joined = priced.unionByName(unpriced, allowMissingColumns=True)
    return joined.select(
        "car_id", "price_id", *cars.drop("car_id").columns, "price", "date"
    )


def _dated_price_struct() -> Column:
    return F.struct("date", "id", "price")
