"""Tests for parsing listing card text. All malformed inputs are synthetic."""

import sys

from lotwatch.functions.text import WHITE_SPACE
from lotwatch.jobs.ingest import clean_batch
from lotwatch.operators import cleaning
from tests.builders import MAX_LONG, PROFILES, card, table


def clean(spark, variants, *columns, **common_fields):
    cards_df = table(
        spark,
        "cards",
        [card(i, **common_fields, **fields) for i, fields in enumerate(variants)],
    )
    cleaned_df = cleaning.clean_cards(cards_df, table(spark, "site_profiles", PROFILES))
    rows = sorted(cleaned_df.select("seq", *columns).collect())
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def test_whitespace_matches_unicode_definition():
    assert set(WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )


def test_parses_prices(spark):
    cases = {
        "$15,500.50": 15500.5,
        "$15.500": 15.5,
        "-500": 500,
        "2 x $300": 2300,
        "15.": 15,
        ".5": 0.5,
        "1e3": 13,
        "ask us": 0,
        "１２": 0,
        None: 0,
        "$1.234.567": None,
        "Neg.": None,
    }
    assert clean(spark, [{"price_text": text} for text in cases], "price") == list(
        cases.values()
    )


def test_parses_positional_details(spark):
    cases = {
        (): (0, 0, ""),
        ("Year 2018", "1.5 thousand km"): (0, 15, ""),
        ("\xa045000\n", None, " Port ", "more"): (45000, 0, "Port"),
        ("+2018", "0" * 40 + str(MAX_LONG)): (0, MAX_LONG, ""),
        (str(MAX_LONG + 1), "9" * 20): (None, None, ""),
    }
    actual = clean(
        spark,
        [{"details": list(details)} for details in cases],
        "year",
        "mileage",
        "location",
    )
    assert actual == list(cases.values())


def test_parses_unordered_details(spark):
    cases = {
        (): (0, 0, ""),
        ("1949", "2025", "9" * 20, "01950", "2020", "Hill"): (1950, 0, "Hill"),
        ("2024",): (2024, 0, "2024"),
    }
    variants = [{"details": list(details)} for details in cases]
    actual = clean(spark, variants, "year", "mileage", "location", website="south")
    assert actual == list(cases.values())


def test_splits_title_into_make_and_model(spark):
    cases = {
        " Grand Arvo Lynx\n": ("Grand", "Arvo Lynx"),
        "Arvo  Lynx": ("Arvo", " Lynx"),
        "Arvo\xa0Lynx": ("Arvo\xa0Lynx", ""),
        None: ("", ""),
    }
    actual = clean(spark, [{"title": title} for title in cases], "make", "model")
    assert actual == list(cases.values())


def test_builds_urls_from_hrefs(spark):
    cases = {
        ("north", "https://x/1"): "https://north.examplehttps://x/1",
        ("north", ""): "https://north.example",
        ("south", "https://x/1"): "https://x/1",
        ("south", "HTTP://x/1"): "https://south.exampleHTTP://x/1",
        ("south", ""): "",
        ("south", None): None,
    }
    variants = [{"website": website, "href": href} for website, href in cases]
    assert clean(spark, variants, "url") == list(cases.values())


def test_reports_first_matching_reject_reason(spark):
    overflow_fields = {"details": ["2018", "9" * 19], "has_link": False}
    cases = {
        "unknown_site": {"website": "west", "href": None},
        "link_without_href": {"href": None, "price_text": ".."},
        "bad_price": {"price_text": "..", **overflow_fields},
        "number_overflow": overflow_fields,
        "missing_url": {"has_link": False},
        None: {"title": None, "price_text": None, "details": []},
    }
    assert clean(spark, cases.values(), "reject_reason") == list(cases)


def test_quarantine_preserves_raw_text_and_is_idempotent(spark, tmp_path):
    cards_df = table(
        spark, "cards", [card(1), card(2, title=" Arvo ", price_text="1.2.3")]
    )
    for _ in range(2):
        ledger = clean_batch(
            cards_df, table(spark, "site_profiles", PROFILES), tmp_path, "monday"
        )
    assert [row.seq for row in ledger.read("sightings").collect()] == [1]
    [reject] = ledger.read("rejects").collect()
    assert (reject.seq, reject.raw_card.title, reject.raw_card.price_text) == (
        2,
        " Arvo ",
        "1.2.3",
    )
