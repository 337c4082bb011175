"""Parse raw listing cards into typed observations using native, row-level Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions import text
from lotwatch.skew import broadcast_if_small
from lotwatch.sources.schemas import (
    ATTRIBUTES,
    PAGE_ORDER,
    SEQ_ORDER,
    RAW_CARD,
    REJECTS,
)

POSITIONAL = "positional"
UNORDERED = "unordered"
#: Minimum valid model year.
EARLIEST_YEAR = 1950

#: Any number with this many digits fits in a 64-bit integer.
_MAX_SAFE_DIGITS = 18


def with_profiles(
    cards: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``layout``, ``base_url`` and ``url_mode`` of each card's site."""
    sites = profiles.select("website", "layout", "base_url", "url_mode")
    return cards.join(broadcast_if_small(sites), "website", how)


def clean_text(cards: DataFrame) -> DataFrame:
    """Trim the title and details, and set defaults for fields that cards do not provide."""
    return cards.withColumns(
        {
            "listing_id": text.null_to_empty("listing_id"),
            "title": text.trimmed("title"),
            "details": F.transform("details", text.trimmed),
            "seller_type": F.lit("Unknown"),
            "features": F.lit(""),
        }
    )


def split_titles(cards: DataFrame) -> DataFrame:
    """Split the trimmed title into ``make`` and ``model`` at the first ASCII space."""
    parts = F.split("title", " ", 2)
    return cards.withColumns(
        {"make": F.get(parts, 0), "model": text.null_to_empty(F.get(parts, 1))}
    )


def read_prices(cards: DataFrame) -> DataFrame:
    """Add ``price``: 0 if the card has no price, null if it cannot be parsed."""
    return cards.withColumn("price", text.parse_price("price_text"))


def resolve_urls(cards: DataFrame) -> DataFrame:
    """Add ``url`` to cards with profiles: '' if there is no link, null if the link has no href."""
    href = F.col("href")
    use_raw_href = (F.col("url_mode") != "always") & (
        (href == "") | href.startswith("http")
    )
    url = F.when(use_raw_href, href).otherwise(F.concat("base_url", href))
    return cards.withColumn("url", F.when(F.col("has_link"), url).otherwise(""))


def read_details(cards: DataFrame) -> DataFrame:
    """Parse ``year``, ``mileage`` and ``location`` using the joined site profile's layout."""
    positional = _parse_positional_details()
    unordered = _parse_unordered_details()
    is_positional = F.col("layout") == POSITIONAL
    return cards.withColumns(
        {
            name: F.when(is_positional, positional[name]).otherwise(unordered[name])
            for name in positional
        }
    )


def validate(cards: DataFrame) -> DataFrame:
    """Add the first applicable ``reject_reason`` and, for rejected cards, the ``raw_card``.

    When filtering on the reason, Spark evaluates it separately from the parsed fields. Cheap
    checks come first to short-circuit reparsing of prices and numbers that cannot be invalid.
    """

    def overflows(field: str, index: int) -> Column:
        return (F.octet_length(F.get("details", index)) > _MAX_SAFE_DIGITS) & F.isnull(
            field
        )

    reason = (
        F.when(
            ~text.null_to_empty("layout").isin(POSITIONAL, UNORDERED), "unknown_site"
        )
        .when(F.col("has_link") & F.isnull("href"), "link_without_href")
        .when(F.col("price_text").contains(".") & F.isnull("price"), "bad_price")
        .when(overflows("year", 0) | overflows("mileage", 1), "number_overflow")
        .when(F.col("url") == "", "missing_url")
    )
    raw_card = F.when(F.isnotnull("reject_reason"), F.struct(*RAW_CARD.names))
    return cards.withColumn("reject_reason", reason).withColumn("raw_card", raw_card)


def clean_cards(
    cards: DataFrame, profiles: DataFrame, key_cols: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Run all cleaning steps, keeping invalid cards in the result.

    Use ``select_accepted`` and ``select_rejected`` to split the result. ``key_cols`` names the
    columns that identify a card.
    """
    return (
        with_profiles(cards, profiles, "left")
        .transform(read_prices)
        .transform(resolve_urls)
        .transform(read_details)
        .transform(validate)
        .transform(clean_text)
        .transform(split_titles)
        .select(
            *key_cols, "observed_on", *ATTRIBUTES, "price", "reject_reason", "raw_card"
        )
    )


def select_accepted(cleaned: DataFrame) -> DataFrame:
    """Return the valid cleaned cards as observations. No column contains nulls."""
    return cleaned.filter(F.isnull("reject_reason")).drop("reject_reason", "raw_card")


def select_rejected(cleaned: DataFrame) -> DataFrame:
    """Return the invalid cleaned cards as rows for a quarantine table."""
    missing_cols = [
        name for name in (*SEQ_ORDER, *PAGE_ORDER) if name not in cleaned.columns
    ]
    return (
        cleaned.filter(F.isnotnull("reject_reason"))
        .withColumns({name: F.lit(None).cast("long") for name in missing_cols})
        .select(*REJECTS.names)
    )


def _parse_positional_details() -> dict[str, Column]:
    """Parse year, mileage and location in that order. Numbers that overflow 64 bits become null."""
    return {
        "year": text.whole_number(F.get("details", 0)),
        "mileage": text.number_from_digits(F.get("details", 1)),
        "location": text.trimmed(F.get("details", 2)),
    }


def _parse_unordered_details() -> dict[str, Column]:
    """Parse the first valid year and use the last item as the location. Mileage is 0 (unknown)."""
    years = F.filter(
        F.transform("details", text.whole_number),
        lambda number: number.between(EARLIEST_YEAR, F.year("observed_on")),
    )
    return {
        "year": F.coalesce(F.get(years, 0), F.lit(0)),
        "mileage": F.lit(0).cast("long"),
        "location": text.trimmed(F.try_element_at("details", F.lit(-1))),
    }
