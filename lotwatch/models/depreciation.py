"""Estimate depreciation rates by make and model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.models.training import get_plausible_cars


def depreciation_rates(
    cars: DataFrame, prices: DataFrame, min_listings: int = 5
) -> DataFrame:
    """Fit a least-squares regression of log price on age per make and model in one aggregation.

    ``new_price`` is the fitted price at age 0. ``yearly_retention`` is the fraction of value
    retained each year.
    """
    return (
        get_plausible_cars(cars, prices)
        .groupBy("make", "model")
        .agg(
            F.count("*").alias("listings"),
            F.exp(F.regr_intercept("log_price", "age")).alias("new_price"),
            F.exp(F.regr_slope("log_price", "age")).alias("yearly_retention"),
            (F.min("age") < F.max("age")).alias("ages_differ"),
        )
        .filter((F.col("listings") >= min_listings) & F.col("ages_differ"))
        .drop("ages_differ")
    )
