"""Explicit schemas for all input and stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
BOOLEAN = BooleanType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ATTRIBUTES = {
    "website": TEXT,
    "listing_id": TEXT,
    "title": TEXT,
    "make": TEXT,
    "model": TEXT,
    "year": LONG,
    "mileage": LONG,
    "location": TEXT,
    "url": TEXT,
    "seller_type": TEXT,
    "features": TEXT,
}
_RAW_FIELDS = {
    "listing_id": TEXT,
    "title": TEXT,
    "has_link": BOOLEAN,
    "href": TEXT,
    "price_text": TEXT,
    "details": ArrayType(TEXT),
}

#: Listing attribute columns, shared by sightings and the store.
ATTRIBUTES = tuple(_ATTRIBUTES)
#: Grouping keys for price comparisons.
SEGMENT_KEYS = ("make", "model", "year")
#: Sort keys for crawl order, for rows with a sequence number and for cards extracted from pages.
SEQ_ORDER = ("seq",)
PAGE_ORDER = ("page_seq", "card_pos")

SITE_PROFILES = schema(
    website=TEXT,
    layout=TEXT,
    base_url=TEXT,
    url_mode=TEXT,
    card_selector=TEXT,
    id_attribute=TEXT,
    title_selector=TEXT,
    link_selector=TEXT,
    price_selector=TEXT,
    detail_selector=TEXT,
)
SUBSCRIPTIONS = schema(subscription_id=LONG, email=TEXT, make=TEXT, model=TEXT)
LISTING_PAGES = schema(
    page_seq=LONG, observed_on=DATE, website=TEXT, page_no=INT, status=INT, html=TEXT
)
RAW_CARD = schema(**_RAW_FIELDS)
CARDS = schema(seq=LONG, observed_on=DATE, website=TEXT, **_RAW_FIELDS)
SIGHTINGS = schema(seq=LONG, observed_on=DATE, **_ATTRIBUTES, price=DOUBLE)
PAGE_SIGHTINGS = schema(
    page_seq=LONG, card_pos=LONG, observed_on=DATE, **_ATTRIBUTES, price=DOUBLE
)
OBSERVATIONS = schema(
    seq=LONG,
    observed_on=DATE,
    **_ATTRIBUTES,
    price=DOUBLE,
    received_at=TimestampNTZType(),
)
CARS = schema(id=LONG, **_ATTRIBUTES, first_seen=DATE)
PRICES = schema(id=LONG, car_id=LONG, price=DOUBLE, date=DATE)

#: Rejected cards with their raw fields, identified by either ``seq`` or page position.
REJECTS = schema(
    seq=LONG,
    page_seq=LONG,
    card_pos=LONG,
    observed_on=DATE,
    website=TEXT,
    listing_id=TEXT,
    reject_reason=TEXT,
    raw_card=RAW_CARD,
)
#: A listing's closing prices on its last two dates, and its most recently written price.
LISTING_SUMMARIES = schema(
    url=TEXT,
    car_id=LONG,
    make=TEXT,
    model=TEXT,
    year=LONG,
    price_rows=LONG,
    last_date=DATE,
    last_price=DOUBLE,
    previous_date=DATE,
    previous_price=DOUBLE,
    written_id=LONG,
    written_price=DOUBLE,
    version=LONG,
)
TAKEN_PAGES = schema(page_seq=LONG, observed_on=DATE)
RUNS = schema(
    observed_on=DATE,
    run_no=LONG,
    pages=LONG,
    late_pages=LONG,
    new_listings=LONG,
    updated_prices=LONG,
    rejected_cards=LONG,
    total_listings=LONG,
    cars_with_price_changes=LONG,
)
DIGESTS = schema(
    observed_on=DATE,
    to_email=TEXT,
    new_listings=LONG,
    updated_prices=LONG,
    subject=TEXT,
    message=TEXT,
)
PRICE_STATISTICS = schema(
    make=TEXT,
    model=TEXT,
    year=LONG,
    avg_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    count=LONG,
)

INPUT_TABLES = {
    "site_profiles": SITE_PROFILES,
    "subscriptions": SUBSCRIPTIONS,
    "listing_pages": LISTING_PAGES,
    "cards": CARDS,
    "observations": OBSERVATIONS,
    "cars": CARS,
    "prices": PRICES,
}
