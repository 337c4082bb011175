"""Compare a batch of sightings with stored history, and derive the rows to insert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.operators import history
from lotwatch.operators.prices import latest_price
from lotwatch.skew import Groups, least, lookup, narrowed, nearest, numbered, total
from lotwatch.sources.schemas import SEQ_ORDER, SEGMENT_KEYS

#: The columns required to compare a sighting with the store.
COMPARISON_COLUMNS = ("seq", "observed_on", "url", "price")

_MIN_ID = -(1 << 63)


def get_stored_state(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return ``car_id``, ``last_price``, ``last_price_id`` and ``last_date`` per stored url."""
    latest_prices = latest_price(prices).withColumnsRenamed(
        {"price": "last_price", "price_id": "last_price_id", "price_date": "last_date"}
    )
    return cars.select("url", F.col("id").alias("car_id")).join(
        latest_prices, "car_id", "left"
    )


def listing_summaries(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarize each car for merging and reporting, using the ``LISTING_SUMMARIES`` schema.

    Orphaned prices, whose car is not stored, are also summarized, with a null url.
    """
    return _summarize_listings(cars, prices.withColumn("rows", F.lit(1)), "full")


def update_summaries(
    summaries: DataFrame, cars: DataFrame, prices: DataFrame
) -> DataFrame:
    """Update ``summaries`` and summarize new ``cars``. Assumes every car has new ``prices``."""
    old_prices = summaries.selectExpr(
        "car_id",
        f"{_MIN_ID} AS id",
        "stack(2, last_date, last_price, price_rows, previous_date, previous_price, 0L)"
        " AS (date, price, rows)",
    ).filter(F.isnotnull("date"))
    old_cars = summaries.select(F.col("car_id").alias("id"), "url", *SEGMENT_KEYS)
    all_prices = old_prices.unionByName(prices.withColumn("rows", F.lit(1)))
    return _summarize_listings(
        old_cars.union(cars.select(*old_cars.columns)), all_prices, "left"
    )


def match_known_sightings(
    sightings: DataFrame, cars: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join each sighting of a stored url to its car and its last price before the batch."""
    valid_sightings = history.filter_with_url(sightings).select("seq", "url", "price")
    matched = lookup(valid_sightings, get_stored_state(cars, prices), "url")
    return matched.select(
        *valid_sightings.columns, "car_id", "last_price", "last_price_id"
    ).distinct()


def classify_batch(
    sightings: DataFrame,
    state: DataFrame,
    order_by: Sequence[str] = SEQ_ORDER,
    daily: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous_price``, ``status`` and the ``extra_columns`` of ``state`` to sightings.

    ``state`` has each stored url's ``car_id``, ``last_price`` and ``last_date``. Only a url's first
    sighting is compared with it; the rest are compared with the preceding sighting.

    With ``daily``, the result matches applying each day as a separate batch, and ``order_by`` must
    start with the date. This only matters when a stored price is dated after a day in the batch,
    in which case it remains the latest price for the next day.
    """
    state_columns = dict.fromkeys(["car_id", "last_price", "last_date", *extra_columns])
    window_aggs = {"_seen_price": nearest("price")}
    previous_batch_price = F.col("_seen_price")
    if daily:
        window_aggs["_seen_on"] = nearest("observed_on")
        previous_date = F.col("_seen_on")
        is_stale = (previous_date < F.col("observed_on")) & (
            previous_date < F.col("last_date")
        )
        previous_batch_price = F.when(is_stale, None).otherwise(previous_batch_price)
    with_previous = (
        Groups.of(history.filter_with_url(sightings), "url")
        .in_order(*order_by, copies=True)
        .before(**window_aggs)
        .lookup(state.select("url", *state_columns), "left")
        .rows()
        .withColumn("previous_price", F.coalesce(previous_batch_price, "last_price"))
    )
    status = history.status(F.isnull("car_id") & F.isnull("_seen_price")).alias(
        "status"
    )
    return with_previous.select(
        *sightings.columns, "previous_price", status, *extra_columns
    )


def assign_row_ids(
    changes: DataFrame, order_by: Sequence[str], max_id: int
) -> DataFrame:
    """Assign each change a sequential ``row_id`` after ``max_id``, sorted by ``order_by``.

    ``changes`` must include the stored ``car_id`` and ``price_rows`` of each url. A new car takes
    the id of its first price, and ``is_second_price`` marks a car's first ever price change.
    """
    ranked = numbered(changes, order_by, "row_id").withColumn(
        "row_id", F.col("row_id") + max_id
    )
    with_running_aggs = (
        Groups.of(ranked, "url", like=changes)
        .in_order("row_id")
        .before(_first=least("row_id"), _earlier=total(F.lit(1)))
        .rows()
    )
    return with_running_aggs.withColumns(
        {
            "car_id": F.coalesce("car_id", "_first", "row_id"),
            "is_second_price": F.zeroifnull("price_rows") + F.zeroifnull("_earlier")
            == 1,
        }
    ).drop("_first", "_earlier", "price_rows")


def build_new_cars(
    changes: DataFrame,
    sightings: DataFrame | None = None,
    max_new_cars: int | None = None,
) -> DataFrame:
    """Build new ``cars`` rows from ``assign_row_ids`` output. ``max_new_cars`` avoids a count.

    Only new listings need their attributes, so a batch can be applied with just
    ``COMPARISON_COLUMNS`` and the attributes looked up afterwards in the full ``sightings``.
    """
    new_listings = changes.filter(F.col("status") == history.NEW)
    if sightings is None:
        return history.to_car_rows(new_listings)
    ids = new_listings.select("seq", "car_id")
    enriched = lookup(
        narrowed(sightings, "seq", ids, max_new_cars), ids, "seq", like=sightings
    )
    return history.to_car_rows(enriched).distinct()


def status_count_aggregates() -> list[Column]:
    """Return the ``new_listings`` and ``updated_prices`` aggregates for classified sightings."""
    return [
        F.count_if(F.col("status") == history.NEW).alias("new_listings"),
        F.count_if(F.col("status") == history.UPDATED).alias("updated_prices"),
    ]


def ingest_counts(sightings: DataFrame, state: DataFrame) -> DataFrame:
    """Count sightings, new listings and price updates per day, for each site and in total."""
    count_columns = ("sightings", "new_listings", "updated_prices")
    classified = classify_batch(sightings.select(*COMPARISON_COLUMNS, "website"), state)
    by_site = classified.groupBy("observed_on", "website").agg(
        F.count("*").alias("sightings"), *status_count_aggregates()
    )
    with_totals = by_site.groupingSets(
        [["observed_on", "website"], ["observed_on"]], "observed_on", "website"
    ).agg(*[F.sum(name).alias(name) for name in count_columns])
    return with_totals.select(
        "observed_on",
        F.when(F.isnull("website"), "total").otherwise("site").alias("scope"),
        F.coalesce("website", F.lit("")).alias("website"),
        *count_columns,
    )


def compute_daily_totals(sightings: DataFrame, state: DataFrame) -> DataFrame:
    """Count new listings and price updates per day in ``sightings``, including days with none."""
    days = sightings.select("observed_on")
    statuses = classify_batch(sightings.select(*COMPARISON_COLUMNS), state).select(
        "observed_on", "status"
    )
    combined = statuses.unionByName(days, allowMissingColumns=True)
    return combined.groupBy("observed_on").agg(*status_count_aggregates())


def _summarize_listings(cars: DataFrame, prices: DataFrame, how: str) -> DataFrame:
    """Summarize prices per car. ``rows`` is the number of log rows each price row represents."""
    closing_prices = prices.groupBy("car_id", "date").agg(
        F.max_by("price", "id").alias("price"),
        F.max("id").alias("id"),
        F.sum("rows").alias("rows"),
    )
    car_window = Window.partitionBy("car_id").orderBy("date")
    price_history = closing_prices.select(
        "car_id",
        F.sum("rows").over(car_window).alias("price_rows"),
        F.col("date").alias("last_date"),
        F.col("price").alias("last_price"),
        F.lag("date").over(car_window).alias("previous_date"),
        F.lag("price").over(car_window).alias("previous_price"),
        F.max("id").over(car_window).alias("written_id"),
        F.max_by("price", "id").over(car_window).alias("written_price"),
        F.lead("date").over(car_window).alias("next_date"),
    )
    car_attributes = cars.select("url", F.col("id").alias("car_id"), *SEGMENT_KEYS)
    return car_attributes.join(
        price_history.filter(F.isnull("next_date")).drop("next_date"), "car_id", how
    )
