"""Incremental price tracking for streaming jobs, using compact per-URL state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_positive
from lotwatch.operators import history
from lotwatch.skew import Groups, least, nearest
from lotwatch.sources.schemas import SEGMENT_KEYS


def price_events(sightings: DataFrame, state: DataFrame) -> DataFrame:
    """Return the sightings that represent a new listing or a price change.

    ``state`` holds the ``car_id`` and ``last_price`` of each previously seen URL.
    """
    with_previous_price = (
        Groups.of(
            history.filter_with_url(sightings).select(
                "seq", "url", "observed_on", "price"
            ),
            "url",
        )
        .in_order("seq", copies=True)
        .before(seen_price=nearest("price"), first_seq=least("seq"))
        .lookup(state, "left")
        .rows()
        .withColumn("previous_price", F.coalesce("seen_price", "last_price"))
    )
    classified = with_previous_price.select(
        "seq",
        F.coalesce("car_id", "first_seq", "seq").alias("car_id"),
        "url",
        "observed_on",
        "price",
        "previous_price",
        history.status(F.isnull("previous_price")).alias("status"),
    )
    return history.changes(classified)


def find_record_lows(sightings: DataFrame, state: DataFrame) -> DataFrame:
    """Return the sightings that set a new lowest known price for their URL.

    ``state`` holds each previously seen URL's ``low``. ``previous_low`` is null for a first price.
    """
    return (
        Groups.of(
            history.filter_with_url(sightings).filter(all_positive("price")), "url"
        )
        .in_order("seq", copies=True)
        .before(batch_low=least("price"))
        .map(
            lambda df: df.filter(
                F.isnull("batch_low") | (F.col("price") < F.col("batch_low"))
            )
        )
        .lookup(state, "left")
        .rows()
        .select(*sightings.columns, F.least("batch_low", "low").alias("previous_low"))
        .filter(F.isnull("previous_low") | (F.col("price") < F.col("previous_low")))
    )


def compute_listing_updates(sightings: DataFrame, state: DataFrame) -> DataFrame:
    """Return the ``before`` and ``after`` state of each URL that the sightings insert or update.

    A URL's segment comes from its sighting at ``first_seq``, and its ``price`` from ``last_seq``.
    """
    fields = ["first_seq", *SEGMENT_KEYS, "last_seq", "price"]
    batch = sightings.withColumns({"first_seq": F.col("seq"), "last_seq": F.col("seq")})
    df = state.withColumn("before", F.struct(*fields)).unionByName(
        batch, allowMissingColumns=True
    )
    after = F.struct(
        F.min("first_seq").alias("first_seq"),
        *[F.min_by(name, "first_seq").alias(name) for name in SEGMENT_KEYS],
        F.max("last_seq").alias("last_seq"),
        F.max_by("price", "last_seq").alias("price"),
    )
    merged = df.groupBy("url").agg(
        F.max("before").alias("before"), after.alias("after")
    )
    return merged.filter(~F.col("after").eqNullSafe(F.col("before")))


def compute_price_count_deltas(updates: DataFrame) -> DataFrame:
    """Emit a ``count`` delta of -1 for each URL's old segment and price, and +1 for the new."""
    before, after = (
        F.struct(
            *[F.col(state_col)[name].alias(name) for name in (*SEGMENT_KEYS, "price")]
        )
        for state_col in ("before", "after")
    )
    retraction = F.when(F.isnotnull("before"), before.withField("count", F.lit(-1)))
    deltas = F.array_compact(F.array(retraction, after.withField("count", F.lit(1))))
    return updates.filter(before != after).select(F.inline(deltas))


def apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add deltas to the counts by segment and price, and flag the affected rows as ``changed``."""
    df = deltas.withColumn("changed", F.lit(True)).unionByName(
        counts, allowMissingColumns=True
    )
    aggregates = F.sum("count").alias("count"), F.max("changed").alias("changed")
    return df.groupBy(*SEGMENT_KEYS, "price").agg(*aggregates)


def recompute_changed_statistics(counts: DataFrame) -> DataFrame:
    """Recompute price statistics for changed segments. An emptied segment has ``count`` 0."""
    price = F.when(F.col("count") > 0, F.col("price"))
    statistics = counts.groupBy(*SEGMENT_KEYS).agg(
        F.try_divide(F.sum(price * F.col("count")), F.sum("count")).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum("count").alias("count"),
        F.max("changed").alias("changed"),
    )
    return statistics.filter("changed").drop("changed")
