"""Test the batch jobs against a reference store that applies sightings sequentially."""

from pathlib import Path

import pytest

from lotwatch.jobs import daily, ingest, rebuild, statistics
from lotwatch.jobs.merging import Merger
from lotwatch.operators import history, market
from lotwatch.operators.merge import listing_summaries
from lotwatch.operators.prices import numbered_history
from lotwatch.operators.quality import audit_store
from lotwatch.operators.report import repriced_listing_count
from lotwatch.plans import store as store_queries
from lotwatch.plans.inputs import create_scratch_store
from lotwatch.sources import files
from lotwatch.sources.ledger import Ledger
from lotwatch.sources.store import ListingStore
from lotwatch.sources.tables import read_table
from tests import by_hand
from tests.builders import (
    PROFILES,
    car,
    card,
    day,
    make_page,
    price,
    read_rows,
    make_sighting,
    table,
    write_folder,
)
from tests.comparing import assert_same_rows


def read_store_history(spark, root):
    store = ListingStore(spark, root)
    return numbered_history(store.cars, store.prices)


def read_deduplicated_by_seq(folder):
    rows_by_seq = {
        row["seq"]: row for row in read_rows(folder, "observations") if row["url"]
    }
    return [rows_by_seq[seq] for seq in sorted(rows_by_seq)]


@pytest.mark.parametrize("data", ["sample", "unruly"])
def test_daily_totals_match_reference(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = by_hand.ReferenceStore(folder).run_days(by_hand.ReferenceCrawl(folder))
    assert_same_rows(store_queries.daily_run(spark, folder), expected)


@pytest.mark.parametrize("data", ["sample", "unruly"])
def test_resumed_run_matches_uninterrupted_run(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = by_hand.ReferenceStore(folder)
    expected.run_days(by_hand.ReferenceCrawl(folder))
    recovered = store_queries.resume_interrupted_run(spark, folder)
    assert_same_rows(recovered, expected.numbered_history())


@pytest.mark.parametrize("data", ["sample", "unruly"])
@pytest.mark.parametrize("layout", ["positional", "unordered"])
def test_ingest_by_layout_matches_reference(spark, request, data, layout):
    folder = request.getfixturevalue(data)
    crawl = by_hand.ReferenceCrawl(folder)
    rows = [
        row
        for row in crawl.sightings
        if crawl.profiles[row["website"]]["layout"] == layout
    ]
    query = getattr(store_queries, f"ingest_{layout}_site")
    assert_same_rows(query(spark, folder), by_hand.ReferenceStore(folder).apply(rows))


def test_daily_job_publishes_outputs_exactly_once(spark, tmp_path):
    pages = [
        make_page(1, 1, [card(0), card(0, price_text="Neg.")]),
        make_page(2, 2, [card(0, price_text="$750")], page_no=4),
    ]
    inputs = table(spark, "listing_pages", pages), table(
        spark, "site_profiles", PROFILES
    )
    # The email address is synthetic test data.
    recipients = spark.sql("SELECT 'buyer@mail.example' AS to_email")
    first_totals = daily.run_days(*inputs, tmp_path, [day(1)], recipients)
    assert_same_rows(first_totals, [(day(1), 1, 0, 1, 1, 0)])
    assert "-25.00%" not in (tmp_path / daily.REPORT_FILE).read_text()

    for _ in range(2):
        daily.run_days(
            *inputs, tmp_path, [day(1), day(2), day(3)], recipients, max_pages=4
        )
    store = ListingStore(spark, tmp_path)
    assert store.manifest.version == 2
    assert_same_rows(
        store.prices.select("date", "price"), [(day(1), 1000.0), (day(2), 750.0)]
    )
    rejects = store.read("rejects").select("page_seq", "card_pos", "reject_reason")
    assert_same_rows(rejects, [(1, 1, "bad_price")])
    emails = sorted(store.read("outbox").collect())
    assert [email.subject[-10:] for email in emails] == [
        "2024-01-01",
        "2024-01-02",
        "2024-01-03",
    ]
    assert "0 new listings added" in emails[1].message
    assert "1 price updates detected" in emails[1].message
    assert "-25.00%" in (tmp_path / daily.REPORT_FILE).read_text()


def test_merge_batch_matches_reference_store(spark, unruly):
    store = create_scratch_store(spark, unruly)
    expected = by_hand.ReferenceStore(unruly)
    statuses = [
        row["status"] for row in expected.apply(read_deduplicated_by_seq(unruly))
    ]
    sightings = read_table(spark, unruly, "observations")
    result = ingest.merge_batch(sightings, store.root, "all")
    assert result.new_listings == statuses.count("new")
    assert result.updated_prices == statuses.count("updated")
    assert ingest.merge_batch(sightings, store.root, "all") is None

    assert_same_rows(read_store_history(spark, store.root), expected.numbered_history())
    merged_store = ListingStore(spark, store.root)
    assert_same_rows(merged_store.cars.drop("id"), expected.cars)
    unlinked = {
        (row["seq"],) for row in read_rows(unruly, "observations") if not row["url"]
    }
    assert_same_rows(merged_store.read("unlinked_sightings").select("seq"), unlinked)


def test_incremental_history_and_statistics_match_full_rebuild(
    spark, small_sample, tmp_path
):
    rows = read_deduplicated_by_seq(small_sample)
    root = tmp_path / "pieces"
    for start in range(0, len(rows), 800):
        batch = table(spark, "observations", rows[start : start + 800])
        ingest.merge_batch(batch, root, str(start))
        if start != 800:
            statistics.refresh_statistics(ListingStore(spark, root))
    rebuilt = rebuild.build_store(
        read_table(spark, small_sample, "observations"), tmp_path / "whole"
    )
    assert_same_rows(
        read_store_history(spark, root),
        read_store_history(spark, rebuilt.root).collect(),
    )
    store = ListingStore(spark, root)
    assert audit_store(store.cars, store.prices).isEmpty()
    expected_stats = market.average_prices(rebuilt.cars, rebuilt.prices).collect()
    assert_same_rows(store.read(statistics.TABLE), expected_stats)


def test_small_batch_matches_existing_cars_in_large_store(
    spark, sample, split_hot_keys
):
    store = create_scratch_store(spark, sample)
    rows = read_deduplicated_by_seq(sample)[:60]
    result = ingest.merge_batch(
        table(spark, "observations", rows), store.root, "few", True
    )
    assert_same_rows(
        result.applied.select("seq", "status"),
        by_hand.ReferenceStore(sample).apply(rows),
    )


def test_new_car_does_not_inherit_orphaned_price(spark, tmp_path):
    orphan = table(spark, "prices", [price(1, 2, 1, 555)])
    ListingStore(spark, tmp_path).append("old", table(spark, "cars", [car(1)]), orphan)
    ingest.merge_batch(
        table(spark, "observations", [make_sighting(0, 2, "/new", 900)]),
        tmp_path,
        "new",
    )
    assert_same_rows(
        read_store_history(spark, tmp_path), [("/new", 1, day(2), day(2), 900.0)]
    )


def test_backfill_completes_price_log_idempotently(spark, unruly, tmp_path):
    sightings = read_table(spark, unruly, "observations")
    full_log = history.price_log(sightings).select("id").collect()
    for _ in range(2):
        rebuild.backfill_price_log(sightings, tmp_path)
        assert_same_rows(
            Ledger(spark, tmp_path).read("price_log").select("seq"), full_log
        )


def test_duplicate_batch_is_detected_by_content_not_name(spark, tmp_path):
    rows = [make_sighting(1, 1, "/a", 900), make_sighting(2, 1, "/a", 800)]
    ingest.merge_batch(table(spark, "observations", rows), tmp_path, "monday")
    reordered_duplicates = table(spark, "observations", rows[::-1] * 2)
    assert ingest.merge_batch(reordered_duplicates, tmp_path, "tuesday") is None
    with pytest.raises(ingest.BatchNameConflictError):
        ingest.merge_batch(table(spark, "observations", rows[:1]), tmp_path, "monday")
    assert_same_rows(ListingStore(spark, tmp_path).prices.select("id"), [(1,), (2,)])


def test_merge_includes_appended_rows_missing_from_summaries(spark, tmp_path):
    ingest.merge_batch(
        table(spark, "observations", [make_sighting(1, 1, "/a", 900)]), tmp_path, "one"
    )
    appended = table(spark, "cars", [car(50)]), table(
        spark, "prices", [price(60, 50, 1, 700)]
    )
    ListingStore(spark, tmp_path).append("by hand", *appended)
    rows = [make_sighting(2, 2, "/car/50", 700), make_sighting(3, 2, "/a", 800)]
    merged = ingest.merge_batch(table(spark, "observations", rows), tmp_path, "two")
    assert_same_rows(
        merged.changes.select("row_id", "car_id", "status"), [(61, 1, "updated")]
    )


def test_late_arriving_pages_are_applied_without_reading_log(spark, tmp_path):
    initial_pages = [make_page(5, 1, [card(0)])]
    new_pages = [
        make_page(2, 1, [card(0, href="/late")]),
        make_page(6, 2, [card(0, price_text="$750")]),
    ]
    profiles = table(spark, "site_profiles", PROFILES)
    daily.run_days(table(spark, "listing_pages", initial_pages), profiles, tmp_path)
    # Corrupt the data files so that the run fails if it reads any of them.
    for data_file in [
        *tmp_path.glob("prices/*/*.parquet"),
        *tmp_path.glob("cars/*/*.parquet"),
    ]:
        data_file.write_text("not Parquet")
    all_pages = table(spark, "listing_pages", initial_pages + new_pages)
    for _ in range(2):
        totals = daily.run_days(all_pages, profiles, tmp_path)
        assert_same_rows(totals, [(day(1), 2, 0, 0, 2, 0), (day(2), 0, 1, 0, 2, 1)])
    assert "-25.00%" in (tmp_path / daily.REPORT_FILE).read_text()


def test_incremental_summaries_match_full_recompute(spark, unruly):
    root = create_scratch_store(spark, unruly).root
    rows = read_deduplicated_by_seq(unruly)
    for start in range(0, len(rows), 200):
        batch = table(spark, "observations", rows[start : start + 200])
        ingest.merge_batch(batch, root, str(start))
    store = ListingStore(spark, root)
    recomputed = listing_summaries(store.cars, store.prices).filter("url IS NOT NULL")
    assert_same_rows(
        Merger(store).summaries(), [row.asDict() for row in recomputed.collect()]
    )
    repriced_count = repriced_listing_count(store.prices).first()[0]
    assert Merger(store).totals.cars_with_price_changes == repriced_count


def test_twice_daily_run_processes_each_page_once(spark, tmp_path):
    pages = [
        make_page(1, 1, [card(0, price_text="$700"), card(0, href="/2")], page_no=3),
        *[make_page(2, 1, [card(0), card(0, href=None)])] * 2,
        make_page(3, 2, [card(0, price_text="$700")]),
        make_page(4, 2, [card(0, href="/3")], page_no=2, status=503),
        make_page(5, 2, [card(0, href="/2", price_text="$5")], page_no=3),
    ]
    assert_same_rows(
        store_queries.twice_daily_run(
            spark, write_folder(tmp_path, listing_pages=pages)
        ),
        [
            (day(1), 1, 1, 0, 1, 0, 1, 1, 0),
            (day(1), 2, 0, 0, 0, 0, 0, 1, 0),
            (day(2), 1, 2, 1, 1, 1, 0, 2, 1),
            (day(2), 2, 2, 0, 0, 1, 0, 2, 2),
        ],
    )


def test_readers_see_same_rows_before_and_after_compaction(spark, tmp_path):
    price_rows = [price(1, 1, 1, 900), price(2, 1, 8, 800), price(3, 9, 15, 700)]
    folder = write_folder(tmp_path, cars=[car(1), car(2, on=14)], prices=price_rows)
    rows = [(1, 1, 900.0), (1, 2, 800.0), (9, 3, 700.0), (2, None, None)]
    result = store_queries.compact_store(spark, folder)
    expected = [(reader, *row) for reader in ("before", "after") for row in rows]
    assert_same_rows(result.select("reader", "car_id", "price_id", "price"), expected)
    assert dict(result.select("reader", "files").collect()) == {"before": 6, "after": 2}


def test_repair_keeps_valid_rows_and_reports_reject_reasons(spark, tmp_path):
    price_rows = [(1, 1, 5, 800), (2, 1, 3, 900), (3, 1, 6, 800), (4, 1, 6, 0)]
    price_rows += [(5, 2, 1, 1), (6, 9, 1, 1)]
    cars = [car(1, on=4), car(2, url=""), car(3)]
    folder = write_folder(
        tmp_path, cars=cars, prices=[price(*row) for row in price_rows]
    )
    assert_same_rows(
        store_queries.repair_store(spark, folder),
        [
            ("cars", 1, 1, "kept", day(3), None, None),
            ("cars", 2, 2, "empty_url", None, None, None),
            ("cars", 3, 3, "no_price", None, None, None),
            ("prices", 2, 1, "kept", day(3), 900.0, 1),
            ("prices", 1, 1, "kept", day(5), 800.0, 2),
            ("prices", 3, 1, "repeated_price", None, None, None),
            ("prices", 4, 1, "kept", day(6), 0.0, 3),
            ("prices", 5, 2, "empty_url", None, None, None),
            ("prices", 6, 9, "orphan_price", None, None, None),
        ],
    )


def test_publishing_does_not_duplicate_alerts(spark, tmp_path):
    # The email address is synthetic test data.
    buyer = "buyer@mail.example"
    folder = write_folder(
        tmp_path,
        cars=[car(1), car(2)],
        prices=[price(1, 1, 1, 1000), price(2, 2, 1, 1000)],
        observations=[
            make_sighting(1, 2, "/car/1", 800),
            make_sighting(2, 3, "/new", 1100),
        ],
        subscriptions=[{"subscription_id": 1, "email": buyer, "make": "Arvo"}],
    )
    assert_same_rows(
        store_queries.publish_from_store(spark, folder),
        [
            (day(2), "price_drop", buyer, "/car/1", None, None, None, 800.0, 1000.0),
            (day(2), "trend", None, None, day(7), "Arvo", 2, 900.0, None),
            (day(3), "new_listing", buyer, "/new", None, None, None, 1100.0, None),
            (day(3), "deal", None, "/car/1", None, "Arvo", None, 800.0, 1000.0),
            (day(3), "trend", None, None, day(7), "Arvo", 3, 1000.0, None),
        ],
    )


def test_failed_write_preserves_previous_report(spark, tmp_path, monkeypatch):
    report = tmp_path / "report.html"
    for text in ("first", "second"):
        files.replace_text_atomically(spark, str(report), text)

    def fail_mid_write(spark, path, text):
        Path(path).write_text(text[:2])
        raise OSError("the disk is full")

    monkeypatch.setattr(files, "write_text", fail_mid_write)
    with pytest.raises(OSError):
        files.replace_text_atomically(spark, str(report), "third")
    assert report.read_text() == "second"
