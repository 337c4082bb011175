"""Test market metrics on a short price history with hand-calculated expected values."""

import datetime

import pytest

from lotwatch.jobs.rebuild import build_store
from lotwatch.jobs.report import publish_report
from lotwatch.operators import market, prices
from lotwatch.plans import market as market_queries
from lotwatch.plans import market_sql, prices_sql
from lotwatch.sources.tables import read_tables
from tests.builders import car, day, price, make_sighting, table
from tests.comparing import assert_matches_sql, assert_same_rows

HISTORY = [
    make_sighting(1, 1, "/a", 20000, "Torva Ox"),
    make_sighting(2, 1, "/b", 22000, "Torva Ox"),
    make_sighting(3, 1, "/c", 0, "Kesk Wren"),
    make_sighting(4, 1, "/d", 10000, "Molt 3"),
    make_sighting(5, 1, "/e", 16000, "Fyr Elk"),
    make_sighting(6, 2, "/a", 20000, "Torva Ox 4x4"),
    make_sighting(7, 2, "/e", 12000, "Fyr Elk"),
    make_sighting(8, 5, "/a", 18000, "Torva Ox 4x4"),
    make_sighting(9, 5, "/c", 9000, "Kesk Wren"),
    make_sighting(10, 5, "/d", 9500, "Molt 3"),
    make_sighting(11, 5, "/d", 10000, "Molt 3"),
    make_sighting(12, 5, "/b", 22000, "Torva Ox"),
]
NOON = datetime.datetime(2024, 1, 5, 12, 0)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    store = build_store(
        table(spark, "observations", HISTORY), tmp_path_factory.mktemp("store")
    )
    return store.cars, store.prices


@pytest.mark.parametrize(
    ("as_of", "days", "expected"),
    [
        (None, 1, [("/c", None), ("/a", -10)]),
        (day(5), 3, [("/c", None), ("/e", -25), ("/a", -10)]),
        (day(3), 1, [("/e", -25)]),
        (day(30), 1, []),
        (day(30), None, [("/c", None), ("/e", -25), ("/a", -10)]),
    ],
)
def test_price_changes_in_order(stored, as_of, days, expected):
    changes = prices.get_price_changes(*stored, as_of, days).collect()
    assert [(row.url, row.price_change_percent) for row in changes] == expected


def test_price_changes_shuffle_only_recent_cars(spark, sample, split_hot_keys, capsys):
    changes = prices.get_price_changes(*read_tables(spark, sample, "cars", "prices"))
    changes.explain()
    assert "LeftSemi" in capsys.readouterr().out
    assert_matches_sql(changes, prices_sql.PRICE_CHANGES, sample)


def test_average_prices_in_order(stored):
    assert market.average_prices(*stored).collect() == [
        ("Fyr", "Elk", 2018, 12000, 12000, 12000, 1),
        ("Kesk", "Wren", 2018, 9000, 9000, 9000, 1),
        ("Molt", "3", 2018, 10000, 10000, 10000, 1),
        ("Torva", "Ox", 2018, 20000, 18000, 22000, 2),
    ]


def test_average_prices_can_include_all_last_day_prices(stored):
    result = market.average_prices(*stored, make="Molt", whole_last_day=True)
    assert result.collect() == [("Molt", "3", 2018, 9750, 9500, 10000, 2)]


@pytest.mark.parametrize(
    ("make", "model", "cars"),
    [
        ("Torva", None, 2),
        ("Torva", "", 2),
        ("Torva", "Elk", 0),
        ("torva", None, 0),
        ("", "Elk", 5),
    ],
)
def test_segment_filter(stored, make, model, cars):
    assert market.filter_segment(stored[0], make, model).count() == cars


def test_average_prices_pushes_down_make_filter_and_prunes_columns(
    spark, sample, capsys
):
    tables = read_tables(spark, sample, "cars", "prices")
    market.average_prices(*tables, "Torva").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(make,Torva)" in plan
    assert "ReadSchema: struct<id:bigint,make:string,model:string,year:bigint>" in plan


def test_report_metrics_and_html(stored, tmp_path):
    metrics = publish_report(*stored, tmp_path / "report.html", NOON)
    assert_same_rows(
        metrics.select("section", "position", "label", "count", "change_percent"),
        [
            ("total_listings", 1, None, 5, None),
            ("cars_with_price_changes", 1, None, 4, None),
            ("top_makes", 1, "Torva", 2, None),
            ("top_makes", 2, "Fyr", 1, None),
            ("top_makes", 3, "Kesk", 1, None),
            ("top_makes", 4, "Molt", 1, None),
            ("recent_price_drops", 1, "Fyr Elk 2018", None, -25.0),
            ("recent_price_drops", 2, "Torva Ox 2018", None, -10.0),
        ],
    )
    html = (tmp_path / "report.html").read_text(encoding="utf-8")
    assert "2024-01-05 12:00" in html
    assert (
        '<a href="/e">Fyr Elk 2018</a></td><td>16000.00</td><td>12000.00</td><td>-25.00%'
        in html
    )


def test_report_escapes_crawled_text(spark, tmp_path):
    # The HTML injection payloads in the title and URL are synthetic test data.
    cars = table(spark, "cars", [car(1, title="<script> Ñu", url='/"><img>')])
    price_log = table(spark, "prices", [price(1, 1, 1, 10), price(2, 1, 2, 5)])
    publish_report(cars, price_log, tmp_path / "report.html")
    html = (tmp_path / "report.html").read_text(encoding="utf-8")
    assert (
        "&lt;script&gt; Ñu" in html and "<script>" not in html and "<img>" not in html
    )


def test_market_report_rankings_match_sql(spark, unruly):
    metrics = market_queries.market_report(spark, unruly)
    makes = metrics.filter("section = 'top_makes'").selectExpr(
        "position", "label AS make", "count"
    )
    assert_matches_sql(makes, market_sql.TOP_MAKES, unruly)
    drops = metrics.filter("section = 'recent_price_drops'").selectExpr(
        "position", "url", "label AS car", "old_price", "new_price", "change_percent"
    )
    assert_matches_sql(drops, market_sql.TOP_PRICE_DROPS, unruly)
