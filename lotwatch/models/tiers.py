"""Cluster listings into market tiers by price, year and mileage using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotwatch.models.fair_price import MAX_MILEAGE
from lotwatch.models.training import fit_until_converged, get_plausible_cars
from lotwatch.sources.scratch import stage

FEATURE_COLUMNS = ("log_price", "year", "mileage")

#: Retry a fit if its within-cluster share of the variance exceeds this, or a cluster is empty.
_MAX_VARIANCE_RATIO = 0.35
_MAX_FIT_ATTEMPTS = 4


def assign_market_tiers(
    cars: DataFrame, prices: DataFrame, num_tiers: int = 5
) -> DataFrame:
    """Assign each car with a known mileage a ``tier``, numbered from 1 by ascending mean price."""
    valid_cars = get_plausible_cars(cars, prices).filter(
        F.col("mileage").between(1, MAX_MILEAGE)
    )
    valid_cars = stage(
        valid_cars.select("id", "first_price", *FEATURE_COLUMNS), "tier-points"
    )
    moments = [
        F.struct(F.avg(name), F.stddev_pop(name)).alias(name)
        for name in FEATURE_COLUMNS
    ]
    summary = valid_cars.agg(F.count("*").alias("cars"), *moments).first()
    if not summary.cars:
        return valid_cars.select("id", F.lit(1).alias("tier"))
    scaled_features = F.array(
        *[_standardize_feature(name, summary) for name in FEATURE_COLUMNS]
    )
    points = valid_cars.withColumn("features", array_to_vector(scaled_features))
    clustered = _fit_best_kmeans(
        points, num_tiers, variance=summary.cars * len(FEATURE_COLUMNS)
    ).transform(points)
    mean_prices = dict(
        clustered.groupBy("prediction").agg(F.avg("first_price")).collect()
    )
    clusters_by_price = F.lit(sorted(mean_prices, key=mean_prices.get))
    tier = F.array_position(clusters_by_price, F.col("prediction")).cast("int")
    return clustered.select("id", tier.alias("tier"))


def _standardize_feature(name: str, summary: Row) -> Column:
    mean, stddev = summary[name]
    return (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)


def _fit_best_kmeans(points: DataFrame, num_tiers: int, variance: float) -> KMeansModel:
    def compute_cost(model: KMeansModel) -> tuple[int, float]:
        num_empty_clusters = num_tiers - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost / variance

    models = []
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(k=num_tiers, seed=attempt, initSteps=2 + attempt, tol=0.01)
        models.append(fit_until_converged(kmeans, points))
        if compute_cost(models[-1]) <= (0, _MAX_VARIANCE_RATIO):
            break
    return min(models, key=compute_cost)
