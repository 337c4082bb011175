"""Queries that turn sightings into listings and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.jobs import rebuild
from lotwatch.operators import history, merge, quality
from lotwatch.sources.scratch import new_scratch_path
from lotwatch.sources.tables import read_table, read_tables


def register_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store's cars table from all sightings, keeping the first sighting per URL."""
    sightings = read_table(spark, data_dir, "observations")
    return rebuild.build_store(
        sightings, new_scratch_path(spark, "store"), ["cars"]
    ).cars


def price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store's prices table from all sightings, keeping initial prices and changes."""
    sightings = read_table(spark, data_dir, "observations")
    return rebuild.build_store(
        sightings, new_scratch_path(spark, "store"), ["prices"]
    ).prices


def classify_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sighting as new, updated or unchanged, starting from an empty store."""
    return history.classify_sightings(read_table(spark, data_dir, "observations"))


def new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sighting of each URL that is not yet in the store."""
    first_sightings = history.new_listings(
        *read_tables(spark, data_dir, "observations", "cars")
    )
    return first_sightings.withColumnRenamed("observed_on", "first_seen")


def match_known_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sighting of a stored URL to its car and latest stored price."""
    return merge.match_known_sightings(
        *read_tables(spark, data_dir, "observations", "cars", "prices")
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new listings and price updates in the sightings, per day and site."""
    sightings, cars, prices = read_tables(
        spark, data_dir, "observations", "cars", "prices"
    )
    return merge.ingest_counts(sightings, merge.get_stored_state(cars, prices))


def backfill_late_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and deletes that correct a price log for late-arriving sightings."""
    sightings = read_table(spark, data_dir, "observations")
    return rebuild.backfill_price_log(sightings, new_scratch_path(spark, "price-log"))


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored titles, years, mileages and locations that differ from the latest sighting."""
    return quality.attribute_changes(
        *read_tables(spark, data_dir, "observations", "cars")
    )
