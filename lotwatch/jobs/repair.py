"""Write a repaired copy of a corrupt store, quarantining invalid rows with a rejection reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwatch.operators.quality import audit_store
from lotwatch.skew import Groups, nearest, numbered
from lotwatch.sources.schemas import CARS, LONG, PRICES, TEXT, schema
from lotwatch.sources.scratch import stage
from lotwatch.sources.store import ListingStore

REPAIR_TABLES = {
    "removed_cars": StructType([*CARS, *schema(reason=TEXT)]),
    "removed_prices": StructType([*PRICES, *schema(reason=TEXT)]),
    "former_price_ids": schema(id=LONG, former_id=LONG),
}


class StoreAuditError(RuntimeError):
    """A repaired store failed its audit and was not committed."""


def repair_store(
    spark: SparkSession, store_root: str, repaired_root: str
) -> ListingStore:
    """Copy the valid rows of a store into a new store, leaving the original unmodified.

    Removes the car with an empty URL and its prices, cars without a price, orphaned prices and
    consecutive duplicate prices. Each car's ``first_seen`` is reset to the date of its first
    price, and price ids are reassigned in date order.
    """
    source = ListingStore(spark, store_root)
    repaired = ListingStore(spark, repaired_root, REPAIR_TABLES)
    repaired.require_new()
    cars = stage(_validate_cars(source.cars, source.prices), "judged-cars")
    prices = stage(_validate_prices(source.cars, source.prices), "judged-prices")
    is_valid = F.isnull("reason")
    renumbered = numbered(prices.filter(is_valid), ["date", "id"], "new_id")
    renumbered = stage(
        renumbered.withColumnsRenamed({"id": "former_id", "new_id": "id"}), "prices"
    )
    with repaired.transaction() as transaction:
        written = transaction.append_all(
            cars=cars.filter(is_valid).withColumn("first_seen", F.col("first_date")),
            prices=renumbered,
            former_price_ids=renumbered,
            removed_cars=cars.filter(~is_valid),
            removed_prices=prices.filter(~is_valid),
        )
        if violation := audit_store(written["cars"], written["prices"]).first():
            raise StoreAuditError(f"the copy of {store_root} still has {violation}")
    return repaired


def repair_outcomes(repaired: ListingStore) -> DataFrame:
    """Return each source row's repair outcome, with the per-car position of retained prices."""
    prices = (
        Groups.of(repaired.prices, "car_id")
        .in_order("id")
        .numbered("position")
        .rows()
        .join(repaired.read("former_price_ids"), "id")
        .withColumn("id", F.col("former_id"))
    )
    removed_cars = repaired.read("removed_cars")
    removed_prices = repaired.read("removed_prices")
    dfs = [
        prices.selectExpr(
            "'prices' AS source", "id", "car_id", "date", "price", "position"
        ),
        repaired.cars.selectExpr(
            "'cars' AS source", "id", "id AS car_id", "first_seen AS date"
        ),
        removed_prices.selectExpr("'prices' AS source", "id", "car_id", "reason"),
        removed_cars.selectExpr("'cars' AS source", "id", "id AS car_id", "reason"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    outcome = F.coalesce("reason", F.lit("kept")).alias("outcome")
    row_id = F.col("id").alias("row_id")
    return combined.select(
        "source", row_id, "car_id", outcome, "date", "price", "position"
    )


def _validate_cars(cars: DataFrame, prices: DataFrame) -> DataFrame:
    first_dates = prices.groupBy(F.col("car_id").alias("id")).agg(
        F.min("date").alias("first_date")
    )
    reason = F.when(F.col("url") == "", "empty_url").when(
        F.isnull("first_date"), "no_price"
    )
    return cars.join(first_dates, "id", "left").withColumn("reason", reason)


def _validate_prices(cars: DataFrame, prices: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("url") == "", "empty_url")
        .when(F.isnull("url"), "orphan_price")
        .when(F.col("price") == F.col("previous_price"), "repeated_price")
    )
    return (
        Groups.of(prices, "car_id")
        .in_order("date", "id")
        .before(previous_price=nearest("price"))
        .lookup(cars.selectExpr("id AS car_id", "url"), "left")
        .rows()
        .select(*prices.columns, reason.alias("reason"))
    )
