"""Shared helpers for preparing training data and fitting models."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_non_empty
from lotwatch.operators.cleaning import EARLIEST_YEAR
from lotwatch.operators.prices import with_first_price

#: First prices below this value are treated as placeholders or parsing errors.
LEAST_REAL_PRICE = 500.0
#: Every fit runs until it meets its tolerance. This limit only guards against non-convergence.
MAX_ITERATIONS = 5000


class NotConvergedError(ArithmeticError):
    """Raised when a fit reaches ``MAX_ITERATIONS``. Its result is discarded."""

    def __init__(self, model: str):
        super().__init__(f"{model} did not converge in {MAX_ITERATIONS} iterations")


def fit_until_converged(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit an iterative estimator, raising ``NotConvergedError`` if it hits the iteration limit."""
    model = estimator.setMaxIter(MAX_ITERATIONS).fit(train_df)
    summary = model.summary
    iterations = (
        summary.numIter if isinstance(model, KMeansModel) else summary.totalIterations
    )
    if iterations >= MAX_ITERATIONS:
        raise NotConvergedError(type(estimator).__name__)
    return model


def heading() -> Column:
    """Return the car's title, falling back to its make and model if the title is missing."""
    return F.when(all_non_empty("title"), F.col("title")).otherwise(
        F.concat_ws(" ", "make", "model")
    )


def get_plausible_cars(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return cars with a make, a model, and a valid year and first price.

    Adds ``first_price``, its logarithm ``log_price``, and the ``age`` in years when first seen,
    which is -1 for next year's model.
    """
    listing_year = F.year("first_seen")
    valid_cars = cars.filter(
        all_non_empty("make", "model")
        & F.col("year").between(EARLIEST_YEAR, listing_year + 1)
    )
    return (
        with_first_price(valid_cars, prices)
        .filter(F.col("first_price") >= LEAST_REAL_PRICE)
        .withColumns(
            {"log_price": F.log("first_price"), "age": listing_year - F.col("year")}
        )
    )
