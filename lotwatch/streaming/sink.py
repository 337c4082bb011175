"""Commit micro-batches and their state updates to a ledger exactly once.

Most jobs here keep their state in keyed tables rather than in Spark's state store. A stateful
operator sends all rows for a key to one task, which a hot key such as a promoted listing's URL
would overload. Within a micro-batch, the batch operators can split a skewed key across tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lotwatch.skew import narrowed
from lotwatch.sources import files
from lotwatch.sources.ledger import Ledger, Transaction
from lotwatch.sources.schemas import LONG, schema

SEEN_SEQS = schema(seq=LONG)

_COALESCE_CACHED_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def commit_each_batch(
    stream: DataFrame,
    ledger: Ledger,
    job_name: str,
    batch_fn: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Return a writer that runs ``batch_fn`` on each micro-batch in its own transaction.

    The transaction records the batch ID, which makes retries after a failure idempotent. The
    caller chooses a trigger and starts the writer.
    """
    last_batch_key = f"{job_name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = ledger.note(last_batch_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint of {job_name} is older than the tables in {ledger.root}"
            )
        if batch_id == last_committed_id:
            # Upstream stateful operators commit their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        # This session is private to the stream. Without this setting, a cached result would keep
        # every shuffle partition and write a small file for each.
        batch_df.sparkSession.conf.set(_COALESCE_CACHED_KEY, True)
        with ledger.transaction() as transaction:
            batch_fn(batch_df, transaction)
            transaction.note(last_batch_key, batch_id)

    checkpoint_dir = files.join(ledger.root, "_checkpoints", job_name)
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        commit_batch
    )


class SequenceOrderValidator:
    """Enforces ``seq`` order across micro-batches.

    A row at or below the high-water mark is either a duplicate, which is dropped, or late. Late
    rows cannot be merged into committed output, so they are written to ``late_table``.
    The ledger must also declare ``seen_table`` with the ``SEEN_SEQS`` schema.
    """

    def __init__(self, ledger: Ledger, seen_table: str, late_table: str):
        self._ledger = ledger
        self._seen = seen_table
        self._late = late_table

    def admit(self, batch_df: DataFrame, transaction: Transaction) -> DataFrame:
        """Return the rows above the previous high-water mark, without deduplicating them."""
        high_water_mark_key = f"{self._seen}.reached"
        high_water_mark = self._ledger.note(high_water_mark_key)
        observation = Observation()
        seq_bounds = F.min("seq").alias("low"), F.max("seq").alias("high")
        transaction.append(
            self._seen, batch_df.select("seq").observe(observation, *seq_bounds)
        )
        min_seq = observation.get["low"]
        max_seq = observation.get["high"]
        if max_seq is not None and (
            high_water_mark is None or max_seq > high_water_mark
        ):
            transaction.note(high_water_mark_key, max_seq)
        if high_water_mark is None or min_seq is None or min_seq > high_water_mark:
            return batch_df
        is_stale = F.col("seq").between(min_seq, high_water_mark)
        stale_df = batch_df.filter(is_stale)
        seen_df = self._ledger.read(self._seen).filter(is_stale)
        seen_df = narrowed(seen_df, "seq", stale_df).distinct()
        transaction.append(self._late, stale_df.distinct().join(seen_df, "seq", "anti"))
        return batch_df.filter(~is_stale)


def insert_new_rows(
    ledger: Ledger,
    transaction: Transaction,
    table: str,
    df: DataFrame,
    key: str,
    date_col: str,
) -> DataFrame:
    """Insert the distinct rows of ``df`` that are not already in the table, and return them.

    The table is partitioned by ``date_col``. Only the batch's dates are read, and only rows that
    match one of the batch's ``key`` values are shuffled. An aggregation replaces an anti-join so
    that duplicates are combined before the shuffle.
    """
    days = {
        epoch_day
        for (epoch_day,) in df.select(F.unix_date(date_col)).distinct().collect()
    }
    seen_df = narrowed(ledger.read(table, days), key, df)
    union_df = df.withColumn("seen", F.lit(False)).unionByName(
        seen_df.withColumn("seen", F.lit(True))
    )
    new_df = (
        union_df.groupBy(*df.columns)
        .agg(F.max("seen").alias("seen"))
        .filter("NOT seen")
    )
    return transaction.append_by_bucket(table, new_df, F.unix_date(date_col))
