"""Streaming jobs that aggregate sightings. Each returns an unstarted stream writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lotwatch.operators.history import filter_with_url
from lotwatch.operators.lifecycle import GONE_AFTER_DAYS, extend_spells
from lotwatch.sources.keyed import KeyedTable
from lotwatch.sources.ledger import Ledger, Transaction
from lotwatch.sources.schemas import DATE, DOUBLE, BOOLEAN, LONG, TEXT, schema
from lotwatch.sources.scratch import cached
from lotwatch.streaming.sink import commit_each_batch, insert_new_rows

_COUNT_COLUMNS = ("sightings", "listings", "unpriced", "late")
ACTIVITY_TABLES = {
    "daily_activity": schema(
        observed_on=DATE, website=TEXT, **dict.fromkeys(_COUNT_COLUMNS, LONG)
    ),
    "counted_sightings": schema(
        seq=LONG,
        received_on=DATE,
        observed_on=DATE,
        website=TEXT,
        url=TEXT,
        unpriced=BOOLEAN,
    ),
    "counted_urls": schema(observed_on=DATE, website=TEXT, url=TEXT),
}

_SPELL_SCHEMA = schema(
    url=TEXT,
    first_day=DATE,
    last_day=DATE,
    sightings=LONG,
    first_seq=LONG,
    first_price=DOUBLE,
    last_seq=LONG,
    last_price=DOUBLE,
)
SPELL_TABLES = {
    "open_spells": StructType([*_SPELL_SCHEMA, *schema(closed=BOOLEAN, version=LONG)]),
    "closed_spells": _SPELL_SCHEMA,
    "spell_sightings": schema(seq=LONG, observed_on=DATE, url=TEXT, price=DOUBLE),
}
_LAST_DAY_KEY = "follow_spells.last_day"


def count_daily_activity(sightings: DataFrame, root: str) -> DataStreamWriter:
    """Maintain exact counts per day and site in ``daily_activity``, including all late data."""
    ledger = Ledger(sightings.sparkSession, root, ACTIVITY_TABLES)
    keys = ["observed_on", "website"]

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        new_df = insert_new_rows(
            ledger, transaction, "counted_sightings", batch_df, "seq", "received_on"
        )
        urls = filter_with_url(new_df).select(*keys, "url")
        new_urls = insert_new_rows(
            ledger, transaction, "counted_urls", urls, "url", "observed_on"
        )
        increments = new_df.select(
            *keys,
            F.lit(1).alias("sightings"),
            F.col("unpriced").cast("int"),
            (F.col("received_on") > F.col("observed_on")).cast("int").alias("late"),
        ).unionByName(
            new_urls.select(*keys, F.lit(1).alias("listings")), allowMissingColumns=True
        )
        grouped = ledger.read("daily_activity").unionByName(increments).groupBy(*keys)
        transaction.replace(
            "daily_activity",
            grouped.agg(*[F.zeroifnull(F.sum(c)).alias(c) for c in _COUNT_COLUMNS]),
        )

    input_df = sightings.select(
        "seq",
        F.to_date("received_at").alias("received_on"),
        *keys,
        "url",
        (F.col("price") == 0).alias("unpriced"),
    )
    return commit_each_batch(input_df, ledger, "count_daily_activity", process_batch)


def follow_spells(
    sightings: DataFrame, root: str, gone_after: int = GONE_AFTER_DAYS
) -> DataStreamWriter:
    """Sessionize sightings by URL into ``open_spells``; append ended spells to ``closed_spells``.

    Requires input in ``observed_on`` order. A spell closes once the stream's latest event date is
    more than ``gone_after`` days past its last sighting, even if its URL never appears again.
    """
    ledger = Ledger(sightings.sparkSession, root, SPELL_TABLES)
    open_spells = _get_open_spells_table(ledger)

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        (batch_max_day,) = batch_df.agg(F.max(F.unix_date("observed_on"))).first()
        if batch_max_day is None:
            return
        prev_max_day = ledger.note(_LAST_DAY_KEY, batch_max_day)
        max_day = max(batch_max_day, prev_max_day)
        valid_df = filter_with_url(batch_df)
        new_df = insert_new_rows(
            ledger, transaction, "spell_sightings", valid_df, "seq", "observed_on"
        )
        # Without a new sighting, a spell can close only if its URL was seen on a day that has just
        # left the ``gone_after`` window.
        expiring_df = ledger.read(
            "spell_sightings", range(prev_max_day - gone_after, max_day - gone_after)
        )
        urls = new_df.select("url").union(expiring_df.select("url")).distinct()
        affected_df = (
            open_spells.read_for(urls).drop("closed").join(urls, "url", "semi")
        )
        is_closed = (max_day - F.unix_date("last_day") > gone_after).alias("closed")
        with cached(
            extend_spells(affected_df, new_df, gone_after).select("*", is_closed)
        ) as spells:
            transaction.append("closed_spells", spells.filter("closed"))
            latest_df = spells.groupBy("url").agg(
                F.max_by(F.struct("*"), "last_day").alias("spell")
            )
            open_spells.upsert(transaction, latest_df.select("spell.*"))
        transaction.note(_LAST_DAY_KEY, max_day)

    input_df = sightings.select(*SPELL_TABLES["spell_sightings"].names)
    return commit_each_batch(input_df, ledger, "follow_spells", process_batch)


def read_spells(spark: SparkSession, root: str) -> DataFrame:
    """Read all spells recorded by ``follow_spells``, with a ``closed`` flag."""
    ledger = Ledger(spark, root, SPELL_TABLES)
    closed_df = ledger.read("closed_spells").withColumn("closed", F.lit(True))
    return closed_df.unionByName(_get_open_spells_table(ledger).read()).drop(
        "first_seq", "last_seq"
    )


def _get_open_spells_table(ledger: Ledger) -> KeyedTable:
    return KeyedTable(ledger, "open_spells", live="NOT closed")
