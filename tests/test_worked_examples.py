"""Test queries on small edge-case inputs against manually calculated results.

The email addresses are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from lotwatch.plans.registry import get_all_queries
from tests.builders import car, card, day, make_page, price, make_sighting, write_folder
from tests.comparing import assert_same_rows


def example(columns, rows, where="true", **tables):
    return SimpleNamespace(
        columns=columns.split(), rows=rows, where=where, tables=tables
    )


def make_initial_prices(*amounts):
    """Build one price record per amount, with sequential car IDs starting at 1."""
    return [
        price(car_id, car_id, 1, amount) for car_id, amount in enumerate(amounts, 1)
    ]


def make_price_history(car_id, *dated_amounts):
    return [
        price(100 * car_id + n, car_id, *entry) for n, entry in enumerate(dated_amounts)
    ]


def subscription(subscription_id, make=None, model=None, email="a@mail.example"):
    return {
        "subscription_id": subscription_id,
        "email": email,
        "make": make,
        "model": model,
    }


BATCH_TABLES = {
    "cars": [car(1), car(2)],
    "prices": make_price_history(1, (2, 700), (2, 800), (1, 900)),
    "observations": [
        *[make_sighting(1, 3, "/car/1", 800)] * 2,
        make_sighting(2, 3, "/car/2", 0, website="south", location=None),
        make_sighting(4, 3, "/CAR/1", 500),
        make_sighting(3, 4, "/CAR/1", 600, title=None),
        make_sighting(5, 4, "", 100),
    ],
}
LISTING_LIFECYCLE_TABLES = {
    "cars": [car(1, on=-3)],
    "observations": [
        *[make_sighting(1, 1, "/car/1", 900)] * 2,
        make_sighting(2, 2, "/eight", 800),
        make_sighting(3, 2, "/seven", 700),
        make_sighting(4, 3, "/seven", 0),
        make_sighting(5, 8, "/fresh", 300),
        make_sighting(6, 10, "", 1),
    ],
}
SUBSCRIPTION_TABLES = {
    "cars": [car(1), car(2, title="Arvo Otter"), car(3, title="Brik Lynx")],
    "subscriptions": [
        subscription(1, "", "Otter"),
        subscription(2, "Arvo", ""),
        subscription(3, "Arvo", "Lynx", email="b@mail.example"),
        subscription(4, "arvo", email="c@mail.example"),
    ],
}
EXAMPLES = {
    "scan_listing_pages": example(
        "page_seq html_bytes",
        [(1, 2), (2, None)],
        listing_pages=[
            *[make_page(1, 1, [], html="é", page_no=3)] * 2,
            make_page(2, 1, [], html=None),
            make_page(3, 1, [], page_no=4),
            make_page(4, 1, [], status=None),
            make_page(5, 1, [], website="North"),
        ],
    ),
    "field_coverage_drift": example(
        "observed_on field missing baseline_share alert",
        [(day(8), "title", 1, 0.0, False), (day(8), "href", 2, 0.0, True)]
        + [(day(16), "details", 1, None, False)],
        where="missing > 0",
        cards=[
            card(1),
            card(2, 8, title=""),
            card(3, 8, title=" "),
            card(6, 16, details=[]),
        ]
        + [card(4, 8, href=None), card(4, 8, href=None), card(5, 8, href="")],
    ),
    "new_listings": example(
        "seq first_seen title price", [(3, day(4), None, 600.0)], **BATCH_TABLES
    ),
    "match_known_listings": example(
        "seq car_id last_price last_price_id",
        [(1, 1, 800.0, 101), (2, 2, None, None)],
        **BATCH_TABLES,
    ),
    "ingest_counts": example(
        "observed_on website sightings new_listings updated_prices",
        [(day(3), "north", 2, 0, 1), (day(3), "south", 1, 0, 1), (day(3), "", 3, 0, 2)]
        + [(day(4), "north", 1, 1, 0), (day(4), "", 1, 1, 0)],
        **BATCH_TABLES,
    ),
    "attribute_changes": example(
        "id field stored_value seen_value",
        [(1, "location", "", None), (1, "mileage", None, "0")],
        cars=[car(1, location="", mileage=None, year=None)],
        observations=[
            make_sighting(1, 2, "/car/1", 1, title="Edited and undone"),
            make_sighting(2, 3, "/car/1", 1, location=None, mileage=0, year=None),
        ],
    ),
    "store_integrity_audit": example(
        "problem row_id",
        [("first_date_mismatch", 1), ("written_late", 101), ("repeated_price", 100)]
        + [("empty_url", 2), ("no_price", 2), ("orphan_price", 900)],
        cars=[car(1), car(2, url="")],
        prices=make_price_history(1, (3, 500), (2, 500))
        + make_price_history(9, (1, 1)),
    ),
    "price_validity_periods": example(
        "valid_from valid_to price",
        [(day(1), day(4), 900.0), (day(4), None, 0.0)],
        prices=make_price_history(1, (1, 900), (2, 800), (2, 900), (4, 0)),
    ),
    "listing_price_summary": example(
        "first_price last_price cuts rises change_percent days_to_first_cut",
        [(1000.0, 750.0, 1, 1, -25.0, 5)],
        cars=[car(1), car(2)],
        prices=make_price_history(
            1, (1, 0), (2, 1000), (3, 0), (4, 1000), (5, 1100), (7, 750)
        ),
    ),
    "price_outliers": example(
        "price median_price verdict",
        [(249.0, 1000.0, "low"), (4001.0, 1000.0, "high")],
        cars=[car(1)],
        prices=make_price_history(1, *enumerate([0, 249, 250, 900, 1100, 4000, 4001])),
    ),
    "market_rollup": example(
        "grouped_by location listings priced avg_price",
        [
            ("all", None, 3, 1, 900.0),
            ("location", None, 1, 1, 900.0),
            ("location", "", 2, 0, None),
        ],
        where="grouped_by IN ('all', 'location')",
        cars=[car(1, location=None), car(2, location=""), car(3, location="")],
        prices=make_initial_prices(900, 0),
    ),
    "find_deals": example(
        "id median_price segment_size discount_percent",
        [(2, 1000.0, 9, 75.0), (3, 1000.0, 9, 15.0)],
        cars=[car(car_id) for car_id in range(1, 11)],
        prices=make_initial_prices(249, 250, 850, 851, 1000, 1000, 1000, 1000, 1000, 0),
    ),
    "comparable_listings": example(
        "position comparable_id mileage_gap",
        [(1, 7, 0), (2, 2, 10), (3, 3, 10), (4, 6, 20), (5, 4, 30)],
        where="id = 1",
        cars=[
            car(n, mileage=mileage)
            for n, mileage in enumerate([100, 110, 90, 130, 70, 80, 100, 100], 1)
        ],
        prices=make_initial_prices(*[900] * 7, 0),
    ),
    "weekly_market_trend": example(
        "week_end listings avg_price median_price",
        [(day(7), 3, 700.0, 600.0), (day(21), 2, 450.0, 450.0)],
        cars=[car(1), car(2), car(3)],
        prices=make_price_history(1, (7, 1000), (15, 400))
        + make_price_history(2, (1, 500))
        + make_price_history(3, (1, 600), (21, 0)),
    ),
    "listing_lifetimes": example(
        "url known sightings days_listed last_price gone",
        [("/car/1", True, 1, 5, 900.0, True), ("/eight", False, 1, 1, 800.0, True)]
        + [("/seven", False, 2, 2, 0.0, False), ("/fresh", False, 1, 1, 300.0, False)],
        **LISTING_LIFECYCLE_TABLES,
    ),
    "active_inventory": example(
        "observed_on active_listings seen_today avg_price",
        [(day(1), 1, 1, 900.0), (day(2), 3, 2, 800.0), (day(3), 3, 1, 850.0)]
        + [(day(8), 3, 1, 550.0), (day(10), 1, 0, 300.0)],
        **LISTING_LIFECYCLE_TABLES,
    ),
    "time_on_market": example(
        "days_listed at_risk ended survival",
        [(1, 3, 1, 2 / 3), (2, 1, 0, 2 / 3)],
        **LISTING_LIFECYCLE_TABLES,
    ),
    "matched_price_index": example(
        "week_start matched link price_index",
        [(day(1), 0, 1.0, 100.0), (day(8), 2, 0.5, 50.0), (day(22), 0, 1.0, 50.0)],
        observations=[
            make_sighting(seq, *fields)
            for seq, fields in enumerate(
                [
                    (1, "/a", 7),
                    (7, "/a", 800),
                    (7, "/b", 100),
                    (8, "/a", 200),
                    (8, "/b", 100),
                ]
                + [(9, "/b", 0), (9, "/c", 9000), (22, "/a", 1)]
            )
        ],
    ),
    "approx_promoted_listings": example(
        "url sightings site_sightings",
        [("/0", 2, 1000)],
        observations=[
            make_sighting(n, 1, f"/{n % 999}", 1) for n in [*range(1000), 5, 5]
        ],
    ),
    "filter_segment": example(
        "subscription_id id",
        [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1)],
        **SUBSCRIPTION_TABLES,
    ),
    "segment_average_prices": example(
        "subscription_id model avg_price",
        [(1, "Lynx", 900.0), (1, "Otter", 0.0), (2, "Lynx", 900.0), (2, "Otter", 0.0)]
        + [(3, "Lynx", 900.0)],
        prices=make_initial_prices(900, 0),
        **SUBSCRIPTION_TABLES,
    ),
    "price_drop_alerts": example(
        "to_email id price_change_percent",
        [("a@mail.example", 1, -10.0), ("b@mail.example", 1, -10.0)],
        prices=make_price_history(1, (1, 10), (8, 9))
        + make_price_history(2, (1, 5), (9, 0))
        + make_price_history(3, (1, 5), (7, 4)),
        **SUBSCRIPTION_TABLES,
    ),
    "new_listing_alerts": example(
        "to_email new_listings cheapest_url",
        [("a@mail.example", 3, "/z"), ("b@mail.example", 1, None)],
        observations=[
            make_sighting(1, 2, "/car/1", 1),
            make_sighting(2, 2, "/unpriced", 0),
            make_sighting(3, 2, "/z", 500, "Brik Mule"),
            make_sighting(4, 2, "/a", 500, "Brik Mule"),
            make_sighting(5, 3, "/a", 100),
        ],
        **SUBSCRIPTION_TABLES,
    ),
    "cross_site_duplicates": example(
        "id other_website candidates other_id",
        [(1, "south", 2, 2), (2, "north", 1, 1), (3, "north", 1, 1)],
        cars=[
            car(1, 5),
            *(
                car(n, day_number, website="south")
                for n, day_number in [(2, 8), (3, 2), (4, 9)]
            ),
        ],
        prices=make_initial_prices(1000, 1100, 900, 1000),
    ),
    "vehicle_clusters": example(
        "id vehicle_id listings websites",
        [*((car_id, 1, 4, 2) for car_id in range(1, 5)), (5, 5, 1, 1), (6, 6, 1, 1)],
        cars=[
            car(1, title="Other", listing_id="7"),
            car(2, listing_id="7"),
            car(3, on=2, website="south"),
            car(4, on=2, mileage=0),
            car(5, on=3, mileage=0),
            car(6, on=4, mileage=0, website="south", listing_id="7"),
        ],
        prices=make_initial_prices(1, 2, 900, 900, 900),
    ),
    "depreciation_rates": example(
        "listings new_price yearly_retention",
        [(5, 4000.0, 0.5)],
        cars=[*(car(n, year=2026 - n) for n in range(1, 7)), car(7, year=2026)],
        prices=make_initial_prices(8000, 4000, 2000, 1000, 500, 499, 777),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the example queries concurrently, since queries this small spend most of their time waiting."""

    def run_query(name, input_dir):
        result_df = get_all_queries()[name](
            spark, write_folder(input_dir, **EXAMPLES[name].tables)
        )
        return (
            result_df.filter(EXAMPLES[name].where)
            .select(*EXAMPLES[name].columns)
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    actual = SimpleNamespace(
        columns=EXAMPLES[name].columns, collect=results[name].result
    )
    assert_same_rows(actual, EXAMPLES[name].rows)
