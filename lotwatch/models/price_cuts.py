"""Predict which recent listings will have an early price cut.

The strongest predictor is the markup over fair price, so a price model is fitted first. A logistic
regression then combines the markup with the fair price, seller type and car age.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import clamp, all_positive
from lotwatch.models.fair_price import INPUT_COLUMNS, PriceModel
from lotwatch.models.training import fit_until_converged, get_plausible_cars
from lotwatch.skew import lookup
from lotwatch.sources.scratch import stage

#: Cap on the absolute log-price markup. Larger values are probably data entry errors.
_MAX_MARKUP = 0.5


def predict_price_cuts(
    cars: DataFrame, prices: DataFrame, within_days: int = 14, recent_days: int = 42
) -> DataFrame:
    """Return ``cut_probability`` and the ``was_cut`` label for listings under ``recent_days`` old.

    The classifier is trained only on older listings. Listings under ``within_days`` old are
    excluded because their outcome is not yet known.
    """
    days_listed = F.datediff(prices.agg(F.max("date")).scalar(), "first_seen").alias(
        "days_listed"
    )
    priced_cars = get_plausible_cars(cars, prices).select(
        "id", *INPUT_COLUMNS, "first_seen", "first_price", "log_price", days_listed
    )
    priced_cars = stage(priced_cars, "priced-cars")
    eligible = PriceModel.fit(priced_cars).appraise(
        priced_cars.filter(F.col("days_listed") >= within_days)
    )
    examples = eligible.join(
        _find_early_price_cuts(priced_cars, prices, within_days), "id", "left"
    ).select(
        "id",
        F.isnotnull("cut").alias("was_cut"),
        (F.col("days_listed") < recent_days).alias("fresh"),
        _build_feature_array().alias("signs"),
    )
    examples = stage(examples, "cut-examples").withColumns(
        {"features": array_to_vector("signs"), "label": F.col("was_cut").cast("double")}
    )
    train_df = examples.filter("NOT fresh")
    test_df = examples.filter("fresh")
    if train_df.isEmpty():
        return test_df.select("id", "was_cut", F.lit(0.5).alias("cut_probability"))
    model = fit_until_converged(
        LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4), train_df
    )
    # The model's summary references the SparkSession, so the model is not always serializable.
    weights = model.coefficients.toArray().tolist()
    terms = (F.col("signs")[index] * weight for index, weight in enumerate(weights))
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return test_df.select("id", "was_cut", probability.alias("cut_probability"))


def _find_early_price_cuts(
    cars: DataFrame, prices: DataFrame, within_days: int
) -> DataFrame:
    first_prices = cars.select(F.col("id").alias("car_id"), "first_seen", "first_price")
    return (
        lookup(prices.filter(all_positive("price")), first_prices, "car_id")
        .filter(F.col("price") < F.col("first_price"))
        .filter(F.datediff("date", "first_seen") <= within_days)
        .select(F.col("car_id").alias("id"), F.lit(True).alias("cut"))
        .distinct()
    )


def _build_feature_array() -> Column:
    markup = F.col("log_price") - F.log("fair_price")
    features = [
        clamp(markup, -_MAX_MARKUP, _MAX_MARKUP),
        F.log("fair_price"),
        F.col("age"),
        F.col("seller_type").eqNullSafe("Dealer"),
        F.col("seller_type").eqNullSafe("Private"),
    ]
    return F.array(*[feature.cast("double") for feature in features])
