"""Build the ``cars`` and ``prices`` tables from the full history of sightings.

Listings are keyed by url. Attributes come from the first sighting, and a price is logged only when
it differs from the previous one. Rows are ordered by ``seq``; equal ``seq`` values are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.skew import Groups, least, nearest
from lotwatch.sources.schemas import ATTRIBUTES, SIGHTINGS

NEW = "new"
UPDATED = "updated"
UNCHANGED = "unchanged"


def filter_with_url(sightings: DataFrame) -> DataFrame:
    """Drop sightings without a url, which would otherwise be grouped as a single listing."""
    return sightings.filter(F.col("url") != "")


def get_first_sightings(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the first sighting of each url."""
    return _deduplicate_by_url(sightings, F.min_by, columns)


def get_last_sightings(sightings: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the last sighting of each url."""
    return _deduplicate_by_url(sightings, F.max_by, columns)


def register_listings(sightings: DataFrame) -> DataFrame:
    """Build the ``cars`` table, using the ``seq`` of each car's first sighting as its id."""
    first_sightings = get_first_sightings(sightings, "seq", "observed_on", *ATTRIBUTES)
    return to_car_rows(first_sightings.withColumnRenamed("seq", "car_id"))


def new_listings(
    sightings: DataFrame,
    cars: DataFrame,
    columns: Sequence[str] = tuple(SIGHTINGS.names),
) -> DataFrame:
    """Return the first sighting of each url that is not in ``cars``."""
    return (
        get_first_sightings(sightings, *columns)
        .join(cars, "url", "anti")
        .select(*columns)
    )


def status(is_new: Column) -> Column:
    """Classify a row as 'new', 'updated' or 'unchanged' using ``price`` and ``previous_price``."""
    same_price = F.col("price") == F.col("previous_price")
    return F.when(is_new, NEW).when(same_price, UNCHANGED).otherwise(UPDATED)


def classify_sightings(sightings: DataFrame) -> DataFrame:
    """Label every sighting in a history with its ``car_id`` and ``status``."""
    columns = ("seq", "observed_on", "website", "url", "price")
    with_previous = (
        Groups.of(filter_with_url(sightings).select(*columns), "url")
        .in_order("seq", copies=True)
        .before(previous_price=nearest("price"), first_seq=least("seq"))
        .rows()
    )
    return with_previous.select(
        *columns,
        F.coalesce("first_seq", "seq").alias("car_id"),
        status(F.isnull("first_seq")).alias("status"),
    )


def changes(classified: DataFrame) -> DataFrame:
    """Return the classified sightings that add a row to the price log."""
    return classified.filter(F.col("status") != UNCHANGED)


def price_log(sightings: DataFrame) -> DataFrame:
    """Build the ``prices`` table, collapsing consecutive repeats: A, A, B, A becomes A, B, A."""
    return to_price_rows(changes(classify_sightings(sightings)), id_column="seq")


def to_car_rows(sightings: DataFrame) -> DataFrame:
    """Project first sightings with a ``car_id`` onto the ``cars`` schema."""
    return sightings.select(
        F.col("car_id").alias("id"),
        *ATTRIBUTES,
        F.col("observed_on").alias("first_seen"),
    )


def to_price_rows(sightings: DataFrame, id_column: str) -> DataFrame:
    """Project sightings with a ``car_id`` onto the ``prices`` schema."""
    return sightings.select(
        F.col(id_column).alias("id"),
        "car_id",
        "price",
        F.col("observed_on").alias("date"),
    )


def compare_price_logs(sightings: DataFrame) -> DataFrame:
    """Compare the price logs built with and without late-arriving sightings.

    A sighting is ``late`` if a later sighting of the same url was received before it. The result
    contains the sightings that are ``in_timely_log``, ``in_full_log`` or both.
    """
    is_late, price = F.col("late"), F.col("price")
    arrived_late = F.coalesce(
        F.col("overtaken_at") < F.col("received_at"), F.lit(False)
    )
    columns = ("seq", "url", "observed_on", "price")
    with_previous = (
        Groups.of(filter_with_url(sightings).select(*columns, "received_at"), "url")
        .in_order("seq", copies=True)
        .after(overtaken_at=least("received_at"))
        .map(lambda df: df.withColumn("late", arrived_late))
        .before(
            previous=nearest(price), previous_timely=nearest(F.when(~is_late, price))
        )
        .rows()
    )
    return with_previous.select(
        *columns,
        "late",
        (~is_late & ~price.eqNullSafe(F.col("previous_timely"))).alias("in_timely_log"),
        (~price.eqNullSafe(F.col("previous"))).alias("in_full_log"),
    ).filter(F.col("in_timely_log") | F.col("in_full_log"))


def compute_log_corrections(comparison: DataFrame) -> DataFrame:
    """Return the inserts and deletes that correct the timely log of ``compare_price_logs``."""
    return (
        comparison.filter(F.col("in_timely_log") != F.col("in_full_log"))
        .withColumn(
            "action", F.when(F.col("in_full_log"), "insert").otherwise("delete")
        )
        .drop("in_timely_log", "in_full_log")
    )


def _deduplicate_by_url(
    sightings: DataFrame, agg_func: Callable, columns: Sequence[str]
) -> DataFrame:
    # This is a sort aggregate and urls share long prefixes; a leading hash keeps comparisons cheap.
    row = F.struct(*[name for name in columns if name != "url"])
    by_url = filter_with_url(sightings).groupBy(F.xxhash64("url"), "url")
    return by_url.agg(agg_func(row, "seq").alias("row")).select("url", "row.*")
