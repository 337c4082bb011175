"""Test that store commits are atomic, idempotent and isolated from existing readers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lotwatch.jobs.drill import FailingStore, SimulatedFailure
from lotwatch.jobs.outbox import append_to_outbox
from lotwatch.sources import schemas
from lotwatch.sources.ledger import ConcurrentWriteError, Ledger
from lotwatch.sources.scratch import new_scratch_path
from lotwatch.sources.store import ListingStore
from lotwatch.sources.tables import estimate_input_bytes
from tests.builders import car, price, table, write_folder
from tests.comparing import assert_same_rows


def batch(spark, batch_id):
    cars = [car(batch_id)]
    prices = [price(batch_id, batch_id, 1, 1000)]
    return (
        f"batch {batch_id}",
        table(spark, "cars", cars),
        table(spark, "prices", prices),
    )


def read_directory_contents(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_new_store_has_two_empty_tables(spark, tmp_path):
    store = ListingStore(spark, tmp_path / "absent")
    assert (store.cars.schema, store.prices.schema) == (schemas.CARS, schemas.PRICES)
    assert store.cars.isEmpty() and store.prices.isEmpty()


def test_batch_append_is_idempotent(spark, tmp_path):
    outcomes = [
        ListingStore(spark, tmp_path).append(*batch(spark, n)) for n in (1, 2, 2, 1)
    ]
    assert outcomes == [True, True, False, False]
    assert_same_rows(ListingStore(spark, tmp_path).cars, [car(1), car(2)])


def test_partially_written_batch_is_invisible_and_retryable(spark, tmp_path):
    with pytest.raises(SimulatedFailure):
        FailingStore(spark, tmp_path, fail_at="prices").append(*batch(spark, 1))
    assert list((tmp_path / "cars").rglob("*.parquet"))
    store = ListingStore(spark, tmp_path)
    assert store.cars.isEmpty()
    assert store.append(*batch(spark, 1))
    assert (store.cars.count(), store.prices.count()) == (1, 1)
    [orphan_dir] = store.unlisted_folders()
    assert not any(orphan_dir in path for path in store.cars.inputFiles())


def test_concurrent_write_is_rejected(spark, tmp_path):
    first_writer = ListingStore(spark, tmp_path)
    second_writer = ListingStore(spark, tmp_path)
    first_writer.append(*batch(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(*batch(spark, 2))
    assert_same_rows(ListingStore(spark, tmp_path).cars, [car(1)])


def test_shallow_clone_and_compaction_preserve_existing_files(spark, tmp_path):
    source_dir = write_folder(tmp_path, cars=[car(1)])
    store = ListingStore(spark, tmp_path / "store")
    store.start_from(
        f"{source_dir}/cars.parquet", f"{source_dir}/prices.parquet"
    ).append(*batch(spark, 2))
    files_before = read_directory_contents(tmp_path)
    snapshot_df = store.cars
    store.compact("cars")
    assert files_before.items() <= read_directory_contents(tmp_path).items()
    assert all("/store/cars/" in path for path in store.cars.inputFiles())
    for cars_df in (store.cars, snapshot_df):
        assert_same_rows(cars_df, [car(1), car(2)])
    with pytest.raises(ValueError, match="already holds"):
        store.start_from(f"{source_dir}/cars.parquet", f"{source_dir}/prices.parquet")


def test_store_initializes_from_partitioned_tables(spark, tmp_path):
    _, cars_df, prices_df = batch(spark, 1)
    cars_df.write.partitionBy("website").parquet(f"{tmp_path}/cars")
    prices_df.write.partitionBy("date").parquet(f"{tmp_path}/prices")
    store = ListingStore(spark, tmp_path / "store")
    store.start_from(f"{tmp_path}/cars", f"{tmp_path}/prices").append(*batch(spark, 2))
    assert_same_rows(store.cars, [car(1), car(2)])


def test_ledger_loads_latest_version(spark, tmp_path):
    for commit_count in range(20):
        ledger = Ledger(spark, tmp_path)
        assert ledger.note("commits", 0) == commit_count
        with ledger.transaction() as transaction:
            transaction.note("commits", commit_count + 1)


def test_schemas_are_recorded_and_enforced(spark, tmp_path):
    ListingStore(spark, tmp_path).append(*batch(spark, 1))
    assert Ledger(spark, tmp_path).read("prices").schema == schemas.PRICES
    with pytest.raises(ValueError, match="another schema"):
        Ledger(spark, tmp_path, {"prices": schemas.CARS})


def test_outbox_append_is_idempotent(spark, tmp_path):
    row_counts = [
        append_to_outbox(spark.range(2), tmp_path, "mail", name).count()
        for name in ("a", "a", "b")
    ]
    assert row_counts == [2, 2, 4]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "rows")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert new_scratch_path(cluster_session, "rows").startswith(
        "hdfs:///shared/lotwatch-app/rows-"
    )


def test_compaction_splits_output_by_target_file_size(spark, tmp_path, monkeypatch):
    store = ListingStore(spark, tmp_path)
    cars = [car(car_id) for car_id in range(6000)]
    for batch_id in range(3):
        store.append(
            str(batch_id),
            table(spark, "cars", cars[batch_id::3]),
            table(spark, "prices", []),
        )
    target_bytes = estimate_input_bytes(store.cars) * 2 // 3
    monkeypatch.setattr("lotwatch.sources.ledger._COMPACT_FILE_BYTES", target_bytes)
    store.compact("cars")
    assert len(store.cars.inputFiles()) == 2
    assert_same_rows(store.cars, cars)
