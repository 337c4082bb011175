"""End-to-end tests that invoke the CLI as a scheduler would."""

import pyarrow.parquet as pq
import pytest

from lotwatch.cli import main
from lotwatch.jobs.editions import read_digests
from lotwatch.sources.store import ListingStore
from tests.builders import (
    make_arrow_table,
    card,
    make_page,
    make_sighting,
    write_folder,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_ingest_is_idempotent_and_results_are_queryable(spark, tmp_path, capsys):
    pages = [make_page(1, 1, [card(0)]), make_page(2, 2, [card(0, price_text="$750")])]
    data_dir = write_folder(tmp_path, listing_pages=pages)
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        main(
            [
                "ingest",
                "--data",
                data_dir,
                "--store",
                store_dir,
                "--site",
                "north",
                "--batch",
                "first",
            ]
        )
    assert capsys.readouterr().out.splitlines() == [
        "New listings: 1. Updated prices: 1.",
        "This batch was applied before; nothing was added.",
    ]
    assert ListingStore(spark, store_dir).prices.count() == 2

    main(["changes", "--store", store_dir, "--as-of", "2024-01-04", "--days", "2"])
    assert "-25.0" in capsys.readouterr().out
    main(
        [
            "averages",
            "--store",
            store_dir,
            "--make",
            "Arvo",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert pq.read_table(tmp_path / "out")["avg_price"].to_pylist() == [750.0]


def test_stream_processes_available_files_and_output_can_be_compacted(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store_dir = str(tmp_path / "store")
    inbox.mkdir()
    for seq in (1, 2):
        observations = make_arrow_table(
            "observations", [make_sighting(seq, 1, "/a", 100 * seq)]
        )
        pq.write_table(observations, inbox / f"{seq}.parquet")
        main(["stream", "prices", "--inbox", str(inbox), "--store", store_dir])
    main(["compact", "--store", store_dir])
    store = ListingStore(spark, store_dir)
    assert (store.folder_count("price_events"), store.read("price_events").count()) == (
        1,
        2,
    )


def test_missing_store_exits_with_error(tmp_path):
    with pytest.raises(SystemExit, match="no store"):
        main(["audit", "--store", str(tmp_path / "absent")])
    assert not (tmp_path / "absent").exists()


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "top_makes: The ten makes with the most listings." in capsys.readouterr().out


def test_run_publish_trends_and_deals_on_live_store(spark, tmp_path, capsys):
    # The email address is synthetic test data.
    subscription = {"subscription_id": 1, "email": "buyer@mail.example"}
    data_dir = write_folder(
        tmp_path,
        listing_pages=[make_page(1, 1, [card(0)])],
        subscriptions=[subscription],
    )
    store_args = ["--store", str(tmp_path / "store")]
    output_dir = str(tmp_path / "editions")
    for _ in range(2):
        main(
            [
                "run",
                "--data",
                data_dir,
                *store_args,
                "--day",
                "2024-01-01",
                "--subscribers",
            ]
        )
        main(
            [
                "publish",
                "--data",
                data_dir,
                *store_args,
                "--as-of",
                "2024-01-01",
                output_dir,
            ]
        )
    digests = ListingStore(spark, store_args[1]).read("outbox").collect()
    assert sorted(digest.new_listings for digest in digests) == [0, 1]
    kinds = sorted(row.kind for row in read_digests(spark, output_dir).collect())
    assert kinds == ["new_listing", "trend"]
    main(["trends", *store_args])
    assert "2024-01-07" in capsys.readouterr().out
    main(["deals", *store_args])
    assert "discount_percent" in capsys.readouterr().out
