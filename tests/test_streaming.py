"""Test streaming cases that a simple replay does not cover: duplicates in later micro-batches,
and a failure between a batch's ledger commit and Spark's checkpoint commit."""

import datetime

import pyarrow.parquet as pq
import pytest

from lotwatch.plans import streams
from lotwatch.sources import keyed
from lotwatch.sources.ledger import Ledger
from lotwatch.sources.schemas import INPUT_TABLES
from lotwatch.streaming import activity, ingest, prices
from lotwatch.streaming.source import read_parquet_stream
from tests import by_hand
from tests.builders import (
    PROFILES,
    make_arrow_table,
    card,
    day,
    make_page,
    make_sighting,
    table,
)
from tests.comparing import assert_same_rows

A1 = make_sighting(1, 1, "/a", 900)
A2 = make_sighting(2, 1, "/a", 800)
B3 = make_sighting(3, 1, "/b", 0, "Brik Mule")
A4 = make_sighting(4, 1, "/a", 900)
A5 = make_sighting(5, 9, "/a", 900)
A6 = make_sighting(6, 16, "/a", 700, "Arvo Lynx GT")
MICRO_BATCHES = [[A2, A1, A1], [A2, A4, B3], [A1, A2, A5, A6]]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job once per batch, deleting the second batch's checkpoint commit to force a replay."""

    def run_batches(job, table_name, batches, *lookups):
        input_dir = tmp_path / "inbox"
        root = tmp_path / "root"
        input_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(table_name, rows), input_dir / f"{batch_id}.parquet"
            )
            writer = job(
                read_parquet_stream(spark, str(input_dir), INPUT_TABLES[table_name]),
                *lookups,
                str(root),
            )
            writer.trigger(availableNow=True).start().awaitTermination()
            if batch_id == 1:
                [commits_dir] = root.glob("_checkpoints/*/commits")
                (commits_dir / "1").unlink()
                (commits_dir / ".1.crc").unlink()
        return Ledger(spark, root)

    return run_batches


def test_price_tracking(run, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_BUCKET_FOLDERS", 1)
    ledger = run(prices.track_prices, "observations", MICRO_BATCHES)
    assert set(ledger.folders_by_bucket("tracked_urls").values()) == {1}
    assert_same_rows(
        ledger.read("price_events").select("seq", "car_id", "previous_price", "status"),
        [
            (1, 1, None, "new"),
            (2, 1, 900.0, "updated"),
            (3, 3, None, "new"),
            (4, 1, 800.0, "updated"),
            (6, 1, 900.0, "updated"),
        ],
    )


def test_alerts_on_new_lows(spark, run):
    # The email address is synthetic test data.
    subscription = {"email": "buyer@mail.example", "make": "Arvo"}
    subscriptions_df = table(
        spark, "subscriptions", [subscription, {**subscription, "model": "Lynx"}]
    )
    ledger = run(
        prices.alert_on_new_lows, "observations", MICRO_BATCHES, subscriptions_df
    )
    alerts_df = ledger.read("price_alerts").select("seq", "previous_low")
    assert_same_rows(alerts_df, [(2, 900.0), (6, 800.0)])


def test_average_prices_with_out_of_order_sightings(spark, run):
    ledger = run(
        prices.maintain_average_prices, "observations", [[A6], [B3, A6], [A1, A5]]
    )
    assert_same_rows(
        prices.read_average_prices(spark, ledger.root),
        [
            ("Arvo", "Lynx", 2018, 700.0, 700.0, 700.0, 1),
            ("Brik", "Mule", 2018, 0.0, 0.0, 0.0, 1),
        ],
    )


def test_daily_activity_counts_late_sighting_by_event_date(run):
    late_sighting = make_sighting(
        0, 1, "", 500, received_at=datetime.datetime(2025, 1, 1)
    )
    ledger = run(
        activity.count_daily_activity, "observations", [*MICRO_BATCHES, [late_sighting]]
    )
    assert_same_rows(
        ledger.read("daily_activity").drop("website"),
        [(day(1), 5, 2, 1, 1), (day(9), 1, 1, 0, 0), (day(16), 1, 1, 0, 0)],
    )


def test_inactive_spells_close_without_another_sighting(spark, run):
    ledger = run(activity.follow_spells, "observations", MICRO_BATCHES)
    assert_same_rows(
        activity.read_spells(spark, ledger.root),
        [
            ("/a", day(1), day(1), 3, 900.0, 900.0, True),
            ("/a", day(9), day(16), 2, 900.0, 700.0, False),
            ("/b", day(1), day(1), 1, 0.0, 0.0, True),
        ],
    )


def test_merges_cards_into_store(spark, run):
    initial = card(1)
    invalid = card(2, href=None)
    price_drop = card(3, on=2, price_text="$900")
    batches = [
        [initial, invalid, invalid],
        [invalid, price_drop],
        [initial, price_drop, card(4, on=3, price_text="900")],
    ]
    store = run(
        ingest.merge_cards, "cards", batches, table(spark, "site_profiles", PROFILES)
    )
    assert store.read("cars").count() == 1
    assert_same_rows(
        store.read("prices").select("date", "price"), [(day(1), 1e3), (day(2), 9e2)]
    )
    assert_same_rows(store.read("rejects").select("seq"), [(2,)])


def test_deduplicates_out_of_order_pages(spark, run):
    later_page = make_page(9, 300, [card(0, href=None), card(0)])
    earlier_page = make_page(1, 1, [card(0)])
    batches = [[later_page, later_page], [earlier_page], [later_page, earlier_page]]
    profiles_df = table(spark, "site_profiles", PROFILES)
    ledger = run(ingest.ingest_pages, "listing_pages", batches, profiles_df)
    assert_same_rows(
        ledger.read("sightings").select("page_seq", "card_pos"), [(1, 0), (9, 1)]
    )
    assert_same_rows(ledger.read("rejects").select("page_seq", "card_pos"), [(9, 0)])


@pytest.mark.parametrize("data", ["sample", "unruly"])
def test_page_replay_matches_reference_sightings(spark, request, data):
    input_dir = request.getfixturevalue(data)
    assert_same_rows(
        streams.stream_page_ingest(spark, input_dir),
        by_hand.ReferenceCrawl(input_dir).sightings,
    )


def test_unseen_late_card_is_quarantined_once(spark, run):
    on_time_card = card(5)
    late_card = card(3, href="/unseen")
    profiles_df = table(spark, "site_profiles", PROFILES)
    store = run(
        ingest.merge_cards,
        "cards",
        [[on_time_card], [late_card, late_card, on_time_card], [late_card]],
        profiles_df,
    )
    assert_same_rows(store.read("late_cards"), [late_card])


def test_unseen_late_sighting_is_quarantined_once(run):
    ledger = run(prices.track_prices, "observations", [[A1, A4], [A2, A4], [A2]])
    assert_same_rows(ledger.read("late_prices"), [A2])
    assert_same_rows(ledger.read("price_events").select("seq"), [(1,)])


@pytest.mark.parametrize(
    ("job", "state"),
    [
        (prices.track_prices, "tracked_urls"),
        (prices.maintain_average_prices, "asking_prices"),
        (activity.follow_spells, "open_spells"),
        (activity.count_daily_activity, "counted_urls"),
    ],
)
def test_small_batch_reads_one_bucket_and_writes_few_rows(run, tmp_path, job, state):
    def generate_batches():
        yield [
            make_sighting(n, 1 + n % 5, f"/{n}", 500 + n, f"Arvo {n % 50}")
            for n in range(2000)
        ]
        # Corrupt every bucket except the required one, so reading any other fails the test.
        for state_file in tmp_path.glob(f"root/{state}/*/*/*.parquet"):
            if "/4" not in pq.read_table(state_file)["url"].to_pylist():
                state_file.write_text("not Parquet")
        yield [make_sighting(5000, 5, "/4", 100)]

    assert run(job, "observations", generate_batches()).manifest.version == 2
    output_files = tmp_path.glob("root/*/0000000002-*/**/*.parquet")
    assert 0 < sum(pq.read_metadata(file).num_rows for file in output_files) < 10


def test_backlog_is_processed_in_bounded_batches_without_data_loss(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for row in (A1, B3):
        pq.write_table(
            make_arrow_table("observations", [row]), input_dir / f"{row['seq']}.parquet"
        )
    batch_sizes = []
    stream_df = read_parquet_stream(
        spark, str(input_dir), INPUT_TABLES["observations"], batch_bytes=1
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert batch_sizes == [1, 1]
