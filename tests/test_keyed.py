"""Test that keyed tables keep the latest row per key without rewriting large existing folders."""

from lotwatch.skew.hot_keys import SMALL_INPUT_BYTES
from lotwatch.sources import keyed
from lotwatch.sources.keyed import KeyedTable
from lotwatch.sources.ledger import Ledger
from lotwatch.sources.schemas import LONG, schema
from tests.comparing import assert_same_rows


def test_small_upserts_are_compacted_and_deletes_persist(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_BUCKET_FOLDERS", 3)
    ledger = Ledger(
        spark, tmp_path, {"counts": schema(id=LONG, count=LONG, version=LONG)}
    )
    counts = KeyedTable(ledger, "counts", ["id"], live="count > 0")

    def upsert(first_id, last_id, count):
        with ledger.transaction() as transaction:
            df = spark.range(first_id, last_id + 1).selectExpr(
                "id", f"{count} AS count"
            )
            counts.upsert(transaction, df)

    upsert(0, 19_999, 1)
    base_folders = set(ledger.folders("counts"))
    for count in (5, 6, 7, 8, 0):
        upsert(1, 1, count)
    upsert(2, 2, 9)
    assert base_folders < set(ledger.folders("counts"))
    assert max(ledger.folders_by_bucket("counts").values()) <= 3
    assert_same_rows(counts.read_for(spark.range(3)).filter("id < 3"), [(0, 1), (2, 9)])
    assert counts.read().count() == 19_999


def test_large_table_read_deduplicates_only_changed_keys(
    spark, tmp_path, settings, monkeypatch
):
    def deduplicate_spy(self, df, original=KeyedTable._newest):
        dedup_row_counts.append(df.count())
        return original(self, df)

    settings({SMALL_INPUT_BYTES: 0})
    ledger = Ledger(
        spark, tmp_path, {"counts": schema(id=LONG, count=LONG, version=LONG)}
    )
    counts = KeyedTable(ledger, "counts", ["id"], live="count > 0")
    dedup_row_counts = []
    base_rows = [(key, 1) for key in (None, 5, *range(100))]
    writes = [
        (counts.overwrite, base_rows),
        (counts.upsert, [(None, 2), (0, 7), (100, 3)]),
    ]
    for write, rows in [*writes, (counts.upsert, [(0, 0)])]:
        with ledger.transaction() as transaction:
            write(transaction, spark.createDataFrame(rows, "id long, count long"))
    monkeypatch.setattr(KeyedTable, "_newest", deduplicate_spy)
    assert_same_rows(
        counts.read(), [(None, 2), *((key, 1) for key in range(1, 100)), (100, 3)]
    )
    assert dedup_row_counts == [6]
