"""Weekly price trends. Weeks run from Monday to Sunday."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_positive, week_end, week_start
from lotwatch.operators.history import filter_with_url
from lotwatch.skew import Groups


def weekly_market_trend(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the count, mean and median of known prices per make at the end of each logged week."""
    return (
        Groups.of_derived(_build_weekly_histogram(cars, prices), "week_end", "make")
        .with_median("price", weight=F.col("listings"))
        .rows()
        .groupBy("week_end", "make")
        .agg(
            F.sum("listings").alias("listings"),
            (F.sum(F.col("price") * F.col("listings")) / F.sum("listings")).alias(
                "avg_price"
            ),
            F.max("median").alias("median_price"),
        )
    )


def matched_price_index(sightings: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per site from URLs matched across consecutive weeks."""
    weekly_prices = (
        filter_with_url(sightings)
        .filter(all_positive("price"))
        .groupBy("website", "url", week_start("observed_on").alias("week_start"))
        .agg(F.max_by("price", "seq").alias("price"))
    )
    week_window = Window.partitionBy("url", "website").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    log_ratio = F.when(
        is_consecutive, F.log(F.col("price") / F.lag("price").over(week_window))
    )
    chain_links = (
        weekly_prices.withColumn("log_ratio", log_ratio)
        .groupBy("website", "week_start")
        .agg(
            F.count("log_ratio").alias("matched"),
            F.exp(F.coalesce(F.avg("log_ratio"), F.lit(0.0))).alias("link"),
        )
    )
    cumulative_window = Window.partitionBy("website").orderBy("week_start")
    return chain_links.withColumn(
        "price_index", 100 * F.product("link").over(cumulative_window)
    )


def _build_weekly_histogram(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Count ``listings`` by make and price as of each ``week_end``.

    Each change emits a delta of +1 for the new price and -1 for the old one, so only the running
    counts need to be forward-filled across weeks, rather than every car.
    """
    prices_with_week = prices.withColumn("since", week_end("date"))
    weekly_prices = prices_with_week.groupBy("car_id", "since").agg(
        F.max(F.struct("date", "id", "price"))["price"].alias("price")
    )
    old_price = F.lag("price").over(Window.partitionBy("car_id").orderBy("since"))
    deltas = (
        weekly_prices.withColumn("old_price", old_price)
        .join(cars.select(F.col("id").alias("car_id"), "make"), "car_id")
        .selectExpr(
            "make", "since", "stack(2, price, 1, old_price, -1) AS (price, step)"
        )
        .filter(all_positive("price"))
        .groupBy("make", "price", "since")
        .agg(F.sum("step").alias("step"))
    )
    week_window = Window.partitionBy("price", "make").orderBy("since")
    running_counts = deltas.withColumns(
        {
            "listings": F.sum("step").over(week_window),
            "until": F.lead("since").over(week_window),
        }
    )

    def is_in_validity_period(week: Column) -> Column:
        return (week >= F.col("since")) & F.coalesce(week < F.col("until"), F.lit(True))

    return (
        running_counts.filter(all_positive("listings"))
        .withColumn("weeks", prices_with_week.agg(F.collect_set("since")).scalar())
        .withColumn("week_end", F.explode(F.filter("weeks", is_in_validity_period)))
        .select("week_end", "make", "price", "listings")
    )
