"""Analyse current market prices: latest-price statistics, deals and comparable cars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_non_empty, all_positive
from lotwatch.operators.prices import get_latest_day_prices, with_latest_price
from lotwatch.skew import Groups, lookup
from lotwatch.sources.schemas import SEGMENT_KEYS

ROLLUP_DIMENSIONS = ("website", "location", "make")

_MILEAGES_PER_BLOCK = 4096


def has_known_segment() -> Column:
    """Return a predicate for cars whose make, model and year are all known."""
    return all_non_empty("make", "model") & all_positive("year")


def filter_segment(
    cars: DataFrame, make: str | None = None, model: str | None = None
) -> DataFrame:
    """Filter cars by make and optionally model. ``model`` is ignored without ``make``."""
    if not make:
        return cars
    make_cars = cars.filter(F.col("make") == make)
    return make_cars.filter(F.col("model") == model) if model else make_cars


def price_statistics(priced_cars: DataFrame) -> DataFrame:
    """Compute the mean, min and max ``price`` and the row count per make, model and year."""
    return priced_cars.groupBy(*SEGMENT_KEYS).agg(
        F.avg("price").alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count("*").alias("count"),
    )


def average_prices(
    cars: DataFrame,
    prices: DataFrame,
    make: str | None = None,
    model: str | None = None,
    whole_last_day: bool = False,
) -> DataFrame:
    """Compute latest-price statistics sorted by segment, optionally for one make or model.

    With ``whole_last_day``, a car counts once for every price logged on its latest date.
    """
    cars = filter_segment(cars, make, model)
    if whole_last_day:
        segments = cars.select(F.col("id").alias("car_id"), *SEGMENT_KEYS)
        priced_cars = lookup(
            get_latest_day_prices(prices), segments, "car_id", like=prices
        )
    else:
        priced_cars = with_latest_price(cars, prices)
    return price_statistics(priced_cars).orderBy(*SEGMENT_KEYS)


def market_rollup(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate listing counts and known latest prices over a cube of site, location and make."""
    price = F.when(all_positive("price"), F.col("price"))
    # Pre-aggregate at the finest grain, because the cube expands its input eightfold.
    pre_aggregated = (
        with_latest_price(cars, prices, "left")
        .groupBy(*ROLLUP_DIMENSIONS)
        .agg(
            F.count("*").alias("listings"),
            F.count(price).alias("priced"),
            F.sum(price).alias("price_sum"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
        )
    )
    grouping_label = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in ROLLUP_DIMENSIONS]
    )
    cube = pre_aggregated.cube(*ROLLUP_DIMENSIONS).agg(
        F.sum("listings").alias("listings"),
        F.sum("priced").alias("priced"),
        F.try_divide(F.sum("price_sum"), F.sum("priced")).alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.when(grouping_label == "", "all")
        .otherwise(grouping_label)
        .alias("grouped_by"),
    )
    return cube.select("grouped_by", *cube.columns[:-1])


def find_deals(
    cars: DataFrame,
    prices: DataFrame,
    min_discount_percent: int = 15,
    min_segment_size: int = 3,
    outlier_factor: int = 4,
) -> DataFrame:
    """Find cars priced well below their segment median, excluding outliers that suggest a typo."""
    price, median = F.col("price"), F.col("median")
    valid_cars = cars.filter(has_known_segment()).select("id", "url", *SEGMENT_KEYS)
    priced_cars = with_latest_price(valid_cars, prices).filter(all_positive("price"))
    return (
        Groups.of(priced_cars, *SEGMENT_KEYS, like=valid_cars)
        .with_median("price")
        .rows()
        .filter(F.col("group_size") >= min_segment_size)
        .filter(100 * price <= (100 - min_discount_percent) * median)
        .filter(outlier_factor * price >= median)
        .select(
            *valid_cars.columns,
            "price",
            median.alias("median_price"),
            F.col("group_size").alias("segment_size"),
            ((median - price) / median * 100).alias("discount_percent"),
        )
    )


def comparable_listings(cars: DataFrame, prices: DataFrame, k: int = 5) -> DataFrame:
    """Find each car's ``k`` nearest neighbours by mileage in its segment; ties go to the lower id.

    Avoids a pairwise join: cars of equal mileage share a shortlist of ``k + 1`` candidates, from
    which each excludes itself. A shortlist only needs to search ``k`` mileages to either side.
    """
    valid_cars = cars.filter(has_known_segment() & all_positive("mileage")).select(
        "id", *SEGMENT_KEYS, "mileage"
    )
    priced_cars = with_latest_price(valid_cars, prices).filter(all_positive("price"))
    shortlists = _find_nearest_candidates(
        Groups.of(
            _collect_lowest_ids(priced_cars, k + 1), *SEGMENT_KEYS, like=valid_cars
        ),
        k,
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda candidate: candidate["id"] != F.col("id")), 1, k
    )
    return (
        Groups.of(priced_cars, *SEGMENT_KEYS, "mileage", like=valid_cars)
        .lookup(shortlists)
        .rows()
        .select("id", "price", F.posexplode(neighbours).alias("place", "other"))
        .select(
            "id",
            (F.col("place") + 1).cast("long").alias("position"),
            "price",
            F.col("other.id").alias("comparable_id"),
            F.col("other.price").alias("comparable_price"),
            F.col("other.gap").alias("mileage_gap"),
        )
    )


def _collect_lowest_ids(priced_cars: DataFrame, size: int) -> DataFrame:
    """Collect the ``size`` cars with the lowest ids per segment and mileage into ``cars``."""
    mileage_window = Window.partitionBy(*SEGMENT_KEYS, "mileage").orderBy("id")
    return (
        priced_cars.withColumn("rank", F.row_number().over(mileage_window))
        .filter(F.col("rank") <= size)
        .groupBy(*SEGMENT_KEYS, "mileage")
        .agg(F.collect_list(F.struct("mileage", "id", "price")).alias("cars"))
    )


def _find_nearest_candidates(mileages: Groups, k: int) -> DataFrame:
    """Find the ``k + 1`` cars nearest to each mileage in a segment.

    Mileages are partitioned into blocks by rank. Rows near a boundary are replicated to the
    adjacent block, so every window includes its neighbours without holding the whole segment.
    """

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col("rank") + k + offset) / max(_MILEAGES_PER_BLOCK, 2 * k))

    def with_gap(car: Column) -> Column:
        gap = F.abs(car["mileage"] - F.col("mileage"))
        return F.struct(
            gap.alias("gap"), car["id"].alias("id"), car["price"].alias("price")
        )

    neighbour_window = (
        Window.partitionBy(*SEGMENT_KEYS, "block").orderBy("rank").rowsBetween(-k, k)
    )
    shortlist = F.slice(
        F.sort_array(F.transform(F.flatten("nearby"), with_gap)), 1, k + 1
    )
    return (
        mileages.in_order("mileage")
        .numbered("rank")
        .rows()
        .withColumn(
            "block",
            F.explode(F.array_distinct(F.array(get_block_id(-k), get_block_id(k)))),
        )
        .withColumn("nearby", F.collect_list("cars").over(neighbour_window))
        .filter(F.col("block") == get_block_id(0))
        .select(*SEGMENT_KEYS, "mileage", shortlist.alias("shortlist"))
    )
