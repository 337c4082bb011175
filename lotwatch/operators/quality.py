"""Data quality checks for the crawl and the store. They report problems without fixing them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_positive
from lotwatch.functions.text import null_to_empty
from lotwatch.operators import history
from lotwatch.operators.market import has_known_segment
from lotwatch.operators.pages import HTTP_OK, MAX_PAGES, PAGE_COLUMNS, parse_pages
from lotwatch.skew import Groups, greatest, lookup, nearest
from lotwatch.sources.schemas import SEGMENT_KEYS

#: Attributes that sellers may edit after a listing is stored.
EDITABLE_FIELDS = ("title", "year", "mileage", "location")


def compute_crawl_health(
    pages: DataFrame, profiles: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Count fetched pages by outcome, and the cards they contain, per day and site."""
    fetched = pages.select(*PAGE_COLUMNS, "status")
    parsed = parse_pages(pages, profiles, max_pages).withColumn(
        "cards", F.size("cards")
    )
    page_stats = (
        fetched.unionByName(parsed, allowMissingColumns=True)
        .groupBy(*PAGE_COLUMNS)
        .agg(F.max("status").alias("status"), F.max("cards").alias("cards"))
    )
    is_http_ok = F.col("status") == HTTP_OK
    return page_stats.groupBy("observed_on", "website").agg(
        F.count("*").alias("pages"),
        F.count_if(F.isnull("status")).alias("unanswered_pages"),
        F.count_if(~is_http_ok).alias("failed_pages"),
        F.count_if(is_http_ok & F.isnull("cards")).alias("skipped_pages"),
        F.count("cards").alias("read_pages"),
        F.count_if(F.col("cards") == 0).alias("empty_pages"),
        F.coalesce(F.sum("cards"), F.lit(0)).alias("card_count"),
    )


def field_coverage_drift(
    cards: DataFrame, baseline_days: int = 7, alert_threshold: int = 25
) -> DataFrame:
    """Compare each field's missing rate per site and day with a trailing baseline.

    An increase of more than ``alert_threshold`` percentage points suggests a markup change.
    """
    missing_flags = {
        name: null_to_empty(name) == "" for name in ("title", "href", "price_text")
    }
    missing_flags["details"] = F.size("details") == 0
    coverage = (
        cards.withColumns(missing_flags)
        .select("seq", "website", "observed_on", *missing_flags)
        .distinct()
        .groupBy("website", "observed_on")
        .agg(
            F.count("*").alias("card_count"),
            *[F.count_if(c).alias(c) for c in missing_flags],
        )
        .unpivot(
            ["website", "observed_on", "card_count"],
            list(missing_flags),
            "field",
            "missing",
        )
    )
    baseline_window = (
        Window.partitionBy("website", "field")
        .orderBy(F.unix_date("observed_on"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = coverage.withColumns(
        {
            "cards_before": F.sum("card_count").over(baseline_window),
            "missing_before": F.sum("missing").over(baseline_window),
        }
    )

    def multiply(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    # Cross-multiply as decimals so that rounding cannot trigger an alert exactly at the threshold.
    scaled_increase = multiply("missing", "cards_before") - multiply(
        "missing_before", "card_count"
    )
    should_alert = 100 * scaled_increase > alert_threshold * multiply(
        "card_count", "cards_before"
    )
    return with_baseline.select(
        "website",
        "observed_on",
        "field",
        "card_count",
        "missing",
        (F.col("missing") / F.col("card_count")).alias("missing_share"),
        (F.col("missing_before") / F.col("cards_before")).alias("baseline_share"),
        F.coalesce(should_alert, F.lit(False)).alias("alert"),
    )


def attribute_changes(sightings: DataFrame, cars: DataFrame) -> DataFrame:
    """Return one row per car and field whose stored value differs from the latest sighting."""
    latest_sightings = history.get_last_sightings(
        sightings, "observed_on", *EDITABLE_FIELDS
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(f"stored.{name}").cast("string").alias("stored_value"),
            F.col(f"seen.{name}").cast("string").alias("seen_value"),
        )
        for name in EDITABLE_FIELDS
    ]
    return (
        cars.alias("stored")
        .join(latest_sightings.alias("seen"), "url")
        .select("id", "url", "observed_on", F.inline(F.array(*comparisons)))
        .filter(~F.col("stored_value").eqNullSafe(F.col("seen_value")))
        .select("id", "field", "url", "stored_value", "seen_value", "observed_on")
    )


def audit_store(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return all violations of the store's integrity constraints. A valid store has none."""
    stored_cars = cars.select("id", F.col("id").alias("car_id"), "url", "first_seen")
    first_dates = prices.groupBy("car_id").agg(F.min("date").alias("first_date"))
    car_checks = {
        "empty_url": F.col("url") == "",
        "no_price": F.isnull("first_date"),
        "first_date_mismatch": F.col("first_date") != F.col("first_seen"),
    }
    enriched_prices = (
        Groups.of(prices, "car_id")
        .in_order("date", "id")
        .before(previous_price=nearest("price"))
        .in_order("id")
        .before(date_reached=greatest("date"))
        .lookup(stored_cars.select("car_id", F.lit(True).alias("has_car")), "left")
        .rows()
    )
    price_checks = {
        "orphan_price": F.isnull("has_car"),
        "repeated_price": F.col("price") == F.col("previous_price"),
        "written_late": F.col("date") < F.col("date_reached"),
    }
    return _find_violations(
        stored_cars.join(first_dates, "car_id", "left"), car_checks
    ).union(_find_violations(enriched_prices, price_checks))


def price_outliers(
    cars: DataFrame, prices: DataFrame, factor: int = 4, min_segment_size: int = 5
) -> DataFrame:
    """Return logged prices more than ``factor`` times below or above their segment's median."""
    segments = cars.filter(has_known_segment()).select(
        F.col("id").alias("car_id"), *SEGMENT_KEYS
    )
    segment_prices = lookup(prices.filter(all_positive("price")), segments, "car_id")
    price, median = F.col("price"), F.col("median")
    outlier_type = F.when(factor * price < median, "low").when(
        price > factor * median, "high"
    )
    return (
        Groups.of_derived(segment_prices, *SEGMENT_KEYS)
        .with_median("price")
        .rows()
        .filter((F.col("group_size") >= min_segment_size) & outlier_type.isNotNull())
        .withColumns({"median_price": median, "verdict": outlier_type})
        .select("id", "car_id", "date", "price", "median_price", "verdict")
    )


def _find_violations(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    labels = F.array(*[F.when(condition, name) for name, condition in checks.items()])
    exploded = df.select(
        F.explode(labels).alias("problem"), F.col("id").alias("row_id"), "car_id"
    )
    return exploded.filter(F.isnotnull("problem"))
