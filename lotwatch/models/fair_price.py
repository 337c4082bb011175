"""Estimate a car's fair price from other listings.

Uses ridge regression on log price, with titles encoded as hashed unigrams and bigrams. Rare cars
therefore benefit from every listing that shares a word with them, typos and promotional text have
little impact, and model size is bounded regardless of the number of makes and models.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import clamp
from lotwatch.functions.text import split_words
from lotwatch.models.training import (
    LEAST_REAL_PRICE,
    fit_until_converged,
    heading,
    get_plausible_cars,
)
from lotwatch.sources.scratch import cached, stage

#: Columns used to build the model's features.
INPUT_COLUMNS = (
    "title",
    "make",
    "model",
    "age",
    "mileage",
    "location",
    "website",
    "seller_type",
)
#: Age is bucketed at each of these widths, so rare ages share features with nearby ages.
AGE_BANDS = (1, 3, 8, 20)
MILEAGE_BAND = 25_000
#: Mileage above this value is treated as unknown.
MAX_MILEAGE = 1_000_000
#: Number of hash buckets for text features. Age and mileage are encoded separately.
NUM_TEXT_FEATURES = 1 << 15

#: L2 regularization strength, as a pseudo-count of cars shrinking each coefficient towards zero.
_PRIOR_CARS = 3.0
_VALID_AGES = range(-1, 150)


@dataclass(frozen=True)
class PriceModel:
    """A fitted regression and the training log-price range used to clamp its predictions."""

    regression: PipelineModel | None
    lowest: float
    highest: float

    @classmethod
    def fit(cls, cars: DataFrame, text_slots: int = NUM_TEXT_FEATURES) -> PriceModel:
        """Fit ``log_price`` on ``INPUT_COLUMNS``, or a constant if labels are absent or all equal."""
        finite = cars.filter(F.col("log_price") < math.inf)
        label_stats = finite.agg(F.count("*"), F.min("log_price"), F.max("log_price"))
        count, min_log_price, max_log_price = label_stats.first()
        if not count:
            min_log_price = max_log_price = math.log(LEAST_REAL_PRICE)
        if min_log_price == max_log_price:
            return cls(None, min_log_price, max_log_price)
        encoders = [
            HashingTF(
                inputCol="_terms",
                outputCol="_hashed",
                numFeatures=text_slots,
                binary=True,
            ),
            CountVectorizerModel.from_vocabulary(
                _list_band_labels(), "_bands", "_banded"
            ),
            VectorAssembler(inputCols=["_hashed", "_banded"], outputCol="_features"),
        ]
        ridge = LinearRegression(
            featuresCol="_features",
            labelCol="log_price",
            predictionCol="_prediction",
            regParam=_PRIOR_CARS / count,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        encoded = PipelineModel(encoders).transform(_with_terms(finite))
        with cached(encoded.select("_features", "log_price")) as train_df:
            regression = PipelineModel(
                [*encoders, fit_until_converged(ridge, train_df)]
            )
        return cls(regression, min_log_price, max_log_price)

    def appraise(self, cars: DataFrame) -> DataFrame:
        """Add the predicted ``fair_price``, which is always finite and positive."""
        if self.regression is None:
            return cars.withColumn("fair_price", F.lit(math.exp(self.lowest)))
        clamped = clamp("_prediction", self.lowest, self.highest)
        predictions = self.regression.transform(_with_terms(cars))
        return predictions.select(*cars.columns, F.exp(clamped).alias("fair_price"))


def predict_recent_fair_prices(
    cars: DataFrame, prices: DataFrame, recent_days: int = 28
) -> DataFrame:
    """Predict ``fair_price`` for cars listed in the last ``recent_days``, training on older ones."""
    cutoff = F.date_sub(cars.agg(F.max("first_seen")).scalar(), recent_days)
    priced_cars = get_plausible_cars(cars, prices).select(
        "id",
        *INPUT_COLUMNS,
        "first_price",
        "log_price",
        (F.col("first_seen") > cutoff).alias("recent"),
    )
    priced_cars = stage(priced_cars, "priced-cars")
    model = PriceModel.fit(priced_cars.filter("NOT recent"))
    return model.appraise(priced_cars.filter("recent")).select(
        "id", "first_price", "fair_price"
    )


def _with_terms(cars: DataFrame) -> DataFrame:
    """Add text and categorical features as ``_terms``, and age and mileage buckets as ``_bands``."""
    bigrams = F.transform(
        "_words", lambda word, index: F.concat_ws(" ", F.get("_words", index - 1), word)
    )
    categoricals = [
        _format_feature(name, F.col(name))
        for name in ("location", "website", "seller_type")
    ]
    known_mileage = F.when(F.col("mileage").between(1, MAX_MILEAGE), F.col("mileage"))
    bands = [
        _format_feature(f"age / {width}", F.floor(F.col("age") / width))
        for width in AGE_BANDS
    ]
    bands.append(_format_feature("mileage", F.floor(known_mileage / MILEAGE_BAND)))
    return cars.withColumn("_words", split_words(F.lower(heading()))).withColumns(
        {
            "_terms": F.concat("_words", bigrams, F.array(*categoricals)),
            "_bands": F.array(*bands),
        }
    )


def _format_feature(name: str, value: Column) -> Column:
    return F.concat_ws(": ", F.lit(name), value.cast("string"))


def _list_band_labels() -> list[str]:
    age_labels = {
        f"age / {width}: {age // width}" for width in AGE_BANDS for age in _VALID_AGES
    }
    mileage_labels = [
        f"mileage: {band}" for band in range(MAX_MILEAGE // MILEAGE_BAND + 1)
    ]
    return [*sorted(age_labels), *mileage_labels, "mileage"]
