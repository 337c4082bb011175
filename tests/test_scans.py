"""Test scan counts for the store jobs' large inputs and edge-case handling in shared scans.

All listings and email addresses are synthetic test data.
"""

import datetime
from dataclasses import asdict

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from lotwatch.jobs import editions, ingest, statistics
from lotwatch.jobs.merging import Totals
from lotwatch.jobs.report import publish_store_report
from lotwatch.operators import report
from lotwatch.plans.inputs import create_scratch_store
from lotwatch.skew import groups
from lotwatch.skew.hot_keys import SMALL_INPUT_BYTES
from lotwatch.sources.keyed import STATE_BUCKETS, KeyedTable
from lotwatch.sources.schemas import LISTING_SUMMARIES
from lotwatch.sources.store import TOTALS_METADATA_KEY, ListingStore
from lotwatch.sources.tables import read_table
from tests.builders import car, day, price, make_sighting, table, write_folder
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def no_input_is_small(settings):
    settings({SMALL_INPUT_BYTES: 0})


@pytest.fixture
def scans(spark, monkeypatch):
    """Return a function listing the pushed filters of each scan planned so far, by path substring."""
    planned_scans = []

    def patch_action(cls, action, get_df):
        original_action = getattr(cls, action)

        def wrapper(self, *args):
            leaves = get_df(self)._jdf.queryExecution().sparkPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName().startswith("Scan parquet"):
                    paths = " ".join(leaf.relation().inputFiles())
                    planned_scans.append(
                        (paths, leaf.metadata().apply("PushedFilters"))
                    )
            return original_action(self, *args)

        monkeypatch.setattr(cls, action, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("collect", "count"):
        patch_action(type(spark.range(0)), action, lambda df: df)
    return lambda name: [filters for paths, filters in planned_scans if name in paths]


def merge_edge_case_sightings(spark, tmp_path):
    rows = [
        make_sighting(0, 2, "/car/1", 800),
        *[make_sighting(1, 2, "/new", 900, title=None)] * 2,
        make_sighting(2, 2, "/new", 850),
        *[make_sighting(3, 2, "", 700)] * 2,
        make_sighting(4, 2, None, 600),
        make_sighting(None, 2, "", 500),
    ]
    input_dir = write_folder(
        tmp_path, cars=[car(1)], prices=[price(1, 1, 1, 1000)], observations=rows
    )
    root = create_scratch_store(spark, input_dir).root
    ingest.merge_batch(read_table(spark, input_dir, "observations"), root, "all")
    store = ListingStore(spark, root)
    cars_df = store.cars.select("id", "url", "title")
    assert_same_rows(cars_df, [(1, "/car/1", "Arvo Lynx"), (3, "/new", None)])
    unlinked_df = store.read("unlinked_sightings").select("seq", "price")
    assert_same_rows(unlinked_df, [(3, 700.0), (None, 500.0)])


def test_merge_scans_batch_attributes_once(spark, tmp_path, scans):
    merge_edge_case_sightings(spark, tmp_path)
    # The other scans derive the batch name, detect hot URLs and compare prices.
    assert len(scans("observations.parquet")) == 4


def test_merge_skips_staging_when_new_listings_exceed_broadcast_limit(
    spark, tmp_path, scans, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_KEYS", 0)
    merge_edge_case_sightings(spark, tmp_path)
    assert not scans("/narrowed-")


def test_both_alert_types_share_one_price_log_scan(spark, tmp_path, scans):
    price_rows = [
        (1, 1, 1, 1000),
        (2, 1, 9, 800),
        (3, 1, 11, 100),
        (4, 2, 1, 900),
        (5, 2, 8, 700),
    ]
    price_rows += [
        (6, 3, 2, 600),
        (7, 4, 10, 500),
        *[(8, 4, 12, 400)] * 2,
        (9, None, 10, 1),
    ]
    input_dir = write_folder(
        tmp_path,
        cars=[
            car(1, make=None),
            car(2),
            car(3, on=10),
            car(4, on=10),
            *[car(5, on=10)] * 2,
        ],
        prices=[price(*row) for row in price_rows],
        subscriptions=[{"subscription_id": 1, "email": "buyer@mail.example"}],
    )
    subscriptions_df = read_table(spark, input_dir, "subscriptions")
    output_dir = tmp_path / "editions"
    editions.publish_digest(
        create_scratch_store(spark, input_dir).root,
        subscriptions_df,
        day(10),
        output_dir,
    )
    published_df = editions.read_digests(spark, output_dir).where(
        "to_email IS NOT NULL"
    )
    assert_same_rows(
        published_df.select("kind", "url", "price", "base_price"),
        [
            ("price_drop", "/car/1", 800.0, 1000.0),
            ("new_listing", "/car/3", 600.0, None),
            ("new_listing", "/car/4", 400.0, None),
            *[("new_listing", "/car/5", None, None)] * 2,
        ],
    )
    # The deals and trend queries scan the price log separately.
    assert (
        len(
            [
                filters
                for filters in scans("prices.parquet")
                if "GreaterThanOrEqual(date" not in filters
            ]
        )
        == 3
    )


def get_price_statistics_watermark(store):
    return store.note("price_statistics.last_price_id")


def test_statistics_and_watermark_share_one_price_log_scan(spark, tmp_path, scans):
    cars = [car(1, make=None), *[car(2)] * 2, car(3, year=2020)]
    price_rows = [
        (1, 1, 1, 1000),
        *[(2, 2, 1, 900)] * 2,
        (3, 3, 1, 800),
        (4, None, 1, 1),
    ]
    input_dir = write_folder(
        tmp_path, cars=cars, prices=[price(*row) for row in price_rows]
    )
    store = create_scratch_store(spark, input_dir)
    statistics.rebuild_statistics(store)
    assert get_price_statistics_watermark(store) == 4

    new_prices = [
        price(5, 1, 2, 700),
        price(6, 2, 2, 600),
        price(7, 99, 2, 1),
        price(None, 3, 2, 1),
    ]
    store.append("more", table(spark, "cars", []), table(spark, "prices", new_prices))
    assert_same_rows(
        statistics.refresh_statistics(store).select(
            "make", "avg_price", "count", "action"
        ),
        [(None, 700.0, 1, "update"), ("Arvo", 600.0, 2, "update")],
    )
    assert get_price_statistics_watermark(store) == 7
    assert (
        len(
            [
                filters
                for filters in scans("prices.parquet")
                if "GreaterThan(id" not in filters
            ]
        )
        == 2
    )


@pytest.mark.parametrize("cars", [[], [car(1)], [car(2)]])
def test_statistics_watermark_advances_when_no_group_is_computed(spark, tmp_path, cars):
    store = create_scratch_store(
        spark, write_folder(tmp_path, cars=cars, prices=[price(1, 1, 1, 900)])
    )
    statistics.rebuild_statistics(store)
    assert get_price_statistics_watermark(store) == 1
    store.append(
        "orphan", table(spark, "cars", []), table(spark, "prices", [price(2, 99, 2, 1)])
    )
    for _ in range(2):
        assert statistics.refresh_statistics(store).isEmpty()
        assert get_price_statistics_watermark(store) == 2


def test_empty_store_has_no_statistics_watermark(spark, tmp_path):
    store = ListingStore(spark, tmp_path)
    statistics.rebuild_statistics(store)
    assert statistics.refresh_statistics(store).isEmpty()
    assert get_price_statistics_watermark(store) is None


@pytest.fixture
def updated_summaries(spark, tmp_path, settings):
    """Return summaries after an upsert that updates two rows (one with a null URL) and inserts one."""
    settings({STATE_BUCKETS: 1})
    summaries = KeyedTable(ListingStore(spark, tmp_path), "listing_summaries")
    initial_rows = [
        ("/a", "Arvo", "Lynx", 2018, 500, 1000),
        (None, "Arvo", "Lynx", 2018, 1, 2),
    ]
    initial_rows += [("/b", None, "Lynx", 2018, 900, 1000)] * 2
    upsert_rows = [
        ("/a", "Arvo", "Lynx", 2018, 400, 500),
        (None, "Arvo", "Lynx", 2018, 2, 1),
    ]
    upsert_rows += [("/c", "Brik", "Mule", None, 700, None)]
    for write, rows in [
        (summaries.overwrite, initial_rows),
        (summaries.upsert, upsert_rows),
    ]:
        records = [dict(zip(report.SUMMARY_COLUMNS, row)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(LISTING_SUMMARIES))
        with summaries.ledger.transaction() as transaction:
            write(transaction, spark.createDataFrame(arrow_table))
            transaction.note(TOTALS_METADATA_KEY, asdict(Totals(9, 4, 3)))
    return summaries


def test_report_resolves_updated_listings_once(updated_summaries, tmp_path, scans):
    store = updated_summaries.ledger
    publish_store_report(store, str(tmp_path / "report.html"))
    html = (tmp_path / "report.html").read_text()
    for label, count in [("Listings", 4), ("Arvo", 2), ("(unknown)", 1), ("Brik", 1)]:
        assert f"<tr><td>{label}</td><td>{count}</td></tr>" in html
    assert "-20.00%" in html and "-10.00%" in html and "-50.00%" not in html
    # One scan for the updated listings plus one planned per section, before Spark reuses any.
    assert len(scans(store.folders("listing_summaries")[0])) == 4


def test_report_total_and_top_makes_share_one_scan(updated_summaries):
    summaries_df = updated_summaries.read(shared=report.SUMMARY_COLUMNS)
    report_df = report.build_report_from_summaries(
        summaries_df, 3, datetime.datetime(2024, 1, 1)
    )
    assert [
        row["count"] for row in report_df.collect() if row.section == "total_listings"
    ] == [4]
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    # One scan finds the updated URLs; counts and price drops each scan updated and unchanged listings.
    assert plan.partition("== Initial Plan ==")[0].count("FileScan") == 5


def test_report_shows_zero_listings_for_empty_store(spark, tmp_path):
    publish_store_report(ListingStore(spark, tmp_path), str(tmp_path / "report.html"))
    assert "<td>Listings</td><td>0</td>" in (tmp_path / "report.html").read_text()


def test_merge_scans_summaries_to_update_once(spark, tmp_path, scans):
    first_batch = [
        make_sighting(1, 1, "/a", 900, make=None),
        make_sighting(2, 1, "/b", 500),
    ]
    second_batch = [
        *[make_sighting(3, 2, "/a", 800)] * 2,
        make_sighting(4, 2, "/c", 700),
        make_sighting(5, 2, None, 1),
    ]
    for name, rows in [("first", first_batch), ("second", second_batch)]:
        ingest.merge_batch(table(spark, "observations", rows), tmp_path, name)
    # The other scan compares the prices.
    assert len(scans("/listing_summaries/")) == 2
    summaries_df = KeyedTable(ListingStore(spark, tmp_path), "listing_summaries").read()
    assert_same_rows(
        summaries_df.select("url", "make", "last_price", "previous_price"),
        [
            ("/a", None, 800.0, 900.0),
            ("/b", "Arvo", 500.0, None),
            ("/c", "Arvo", 700.0, None),
        ],
    )
