"""Incrementally maintain the store's ``price_statistics`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lotwatch.operators.market import price_statistics
from lotwatch.operators.prices import with_latest_price
from lotwatch.skew import lookup
from lotwatch.sources.schemas import PRICE_STATISTICS, SEGMENT_KEYS
from lotwatch.sources.scratch import stage, stage_with_metrics
from lotwatch.sources.store import ListingStore

TABLE = "price_statistics"
_WATERMARK_KEY = "price_statistics.last_price_id"


def rebuild_statistics(store: ListingStore) -> None:
    """Recompute the table from the full store."""
    statistics, log_observation = _compute_statistics(store.cars, store.prices)
    _save_statistics(store, statistics, log_observation)


def refresh_statistics(store: ListingStore) -> DataFrame:
    """Upsert the segments with prices added by any job since the table was last written.

    Returns the upserted rows with an ``action`` of 'insert' or 'update'. Min and max aggregates
    do not support retraction, so each affected segment is recomputed from its cars.
    """
    cars = store.cars
    prices = store.prices
    current = store.read(TABLE)
    watermark = store.note(_WATERMARK_KEY)
    new_prices = prices if watermark is None else prices.filter(F.col("id") > watermark)
    repriced = cars.join(
        new_prices.select(F.col("car_id").alias("id")).distinct(), "id", "semi"
    )
    affected_segments = stage(
        repriced.select(*SEGMENT_KEYS).distinct(), "touched-groups"
    )
    segment_cars = lookup(
        cars.select("id", *SEGMENT_KEYS),
        affected_segments,
        *SEGMENT_KEYS,
        how="semi",
        null_safe=True,
    )
    recomputed, log_observation = _compute_statistics(segment_cars, prices)

    metrics = F.struct(
        *[name for name in PRICE_STATISTICS.names if name not in SEGMENT_KEYS]
    )
    versions = current.select(*SEGMENT_KEYS, metrics.alias("old")).unionByName(
        recomputed.select(*SEGMENT_KEYS, metrics.alias("new")), allowMissingColumns=True
    )
    merged = versions.groupBy(*SEGMENT_KEYS).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    merged, counts = stage_with_metrics(
        merged, "statistics", F.count("new").alias("recomputed")
    )
    upserted = merged.withColumn("new", F.coalesce("new", "old")).select(
        *SEGMENT_KEYS, "new.*"
    )
    _save_statistics(store, upserted, log_observation if counts["recomputed"] else None)
    action = F.when(F.isnull("old"), "insert").otherwise("update")
    return merged.filter(F.isnotnull("new")).select(
        *SEGMENT_KEYS, "new.*", action.alias("action")
    )


def _compute_statistics(
    cars: DataFrame, prices: DataFrame
) -> tuple[DataFrame, Observation]:
    """Return statistics for ``cars`` and an observation that captures the log's ``last_id``."""
    log_observation = Observation()
    prices = prices.observe(log_observation, F.max("id").alias("last_id"))
    return price_statistics(with_latest_price(cars, prices)), log_observation


def _save_statistics(
    store: ListingStore, statistics: DataFrame, log_observation: Observation | None
) -> None:
    """Overwrite the table and record the price log watermark.

    Spark prunes a join that turns out empty, along with any observations below it. So
    ``log_observation`` is used only if a segment was computed; otherwise the maximum price id is
    queried separately.
    """
    write_observation = Observation()
    with store.transaction() as transaction:
        transaction.replace(
            TABLE, statistics.observe(write_observation, F.count("*").alias("groups"))
        )
        if log_observation is not None and write_observation.get["groups"]:
            last_id = log_observation.get["last_id"]
        else:
            last_id = store.prices.agg(F.max("id")).first()[0]
        transaction.note(_WATERMARK_KEY, last_id)
