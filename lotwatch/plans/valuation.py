"""Queries that fit a model to the listings' initial prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.models import (
    depreciation,
    fair_price,
    location_effects,
    price_cuts,
    tiers,
)
from lotwatch.sources.tables import read_tables


def depreciation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly value retention rate for each make and model."""
    return depreciation.depreciation_rates(
        *read_tables(spark, data_dir, "cars", "prices")
    )


def location_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's price premium or discount, controlling for make, model and year."""
    return location_effects.location_price_effects(
        *read_tables(spark, data_dir, "cars", "prices")
    )


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fair prices for the last four weeks of listings, training on earlier listings."""
    return fair_price.predict_recent_fair_prices(
        *read_tables(spark, data_dir, "cars", "prices")
    )


def price_cut_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent listing's two-week price cut probability and the actual outcome."""
    return price_cuts.predict_price_cuts(
        *read_tables(spark, data_dir, "cars", "prices")
    )


def market_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into five tiers by price, year and mileage."""
    return tiers.assign_market_tiers(*read_tables(spark, data_dir, "cars", "prices"))
