"""Queries on stored pages and raw cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.jobs.ingest import clean_batch
from lotwatch.operators import cleaning, pages, quality
from lotwatch.sources.scratch import new_scratch_path
from lotwatch.sources.tables import read_table, read_tables, write_table


def scan_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable pages of a stored crawl."""
    return pages.get_usable_pages(
        *read_tables(spark, data_dir, "listing_pages", "site_profiles")
    )


def extract_listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every listing card from the usable pages, with its raw field values."""
    cards = pages.extract_cards(
        *read_tables(spark, data_dir, "listing_pages", "site_profiles")
    )
    return _with_flat_details(cards)


def clean_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each card's text fields and fill in defaults."""
    cards = _with_flat_details(
        cleaning.clean_text(read_table(spark, data_dir, "cards"))
    )
    return cards.select(
        "seq",
        "listing_id",
        "title",
        "details",
        "detail_count",
        "seller_type",
        "features",
    ).distinct()


def resolve_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each card's link to an absolute URL."""
    cards = cleaning.with_profiles(
        *read_tables(spark, data_dir, "cards", "site_profiles")
    )
    return cleaning.resolve_urls(cards).select("seq", "website", "url").distinct()


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's price as a number, returning null if parsing fails."""
    cards = read_table(spark, data_dir, "cards")
    return cleaning.read_prices(cards).select("seq", "price").distinct()


def extract_positional_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract year, mileage and location from cards whose details have a fixed order."""
    return _extract_details_for_layout(spark, data_dir, cleaning.POSITIONAL)


def infer_unordered_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer year and location from cards whose details have no fixed order."""
    return _extract_details_for_layout(spark, data_dir, cleaning.UNORDERED)


def split_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each card's title into make and model."""
    cards = cleaning.clean_text(read_table(spark, data_dir, "cards"))
    return (
        cleaning.split_titles(cards).select("seq", "title", "make", "model").distinct()
    )


def quarantine_bad_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards rejected during cleaning, each with its rejection reason."""
    cards, profiles = read_tables(spark, data_dir, "cards", "site_profiles")
    rejects = clean_batch(
        cards, profiles, new_scratch_path(spark, "cleaned"), "cards"
    ).read("rejects")
    return rejects.select(
        "seq", "observed_on", "website", "listing_id", "reject_reason"
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid cards from all sites to one table of typed sightings."""
    cleaned = cleaning.clean_cards(
        *read_tables(spark, data_dir, "cards", "site_profiles")
    )
    return write_table(
        cleaning.select_accepted(cleaned).distinct(),
        new_scratch_path(spark, "sightings"),
    )


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, unanswered and empty pages per day and site."""
    return quality.compute_crawl_health(
        *read_tables(spark, data_dir, "listing_pages", "site_profiles")
    )


def field_coverage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's missing rate per site and day, and flag sudden increases."""
    return quality.field_coverage_drift(read_table(spark, data_dir, "cards"))


def _with_flat_details(cards: DataFrame) -> DataFrame:
    return cards.withColumns(
        {
            "details": F.array_join("details", "|"),
            "detail_count": F.size("details").cast("long"),
        }
    )


def _extract_details_for_layout(
    spark: SparkSession, data_dir: str, layout: str
) -> DataFrame:
    return (
        cleaning.with_profiles(*read_tables(spark, data_dir, "cards", "site_profiles"))
        .filter(F.col("layout") == layout)
        .transform(cleaning.clean_text)
        .transform(cleaning.read_details)
        .select("seq", "year", "mileage", "location")
        .distinct()
    )
