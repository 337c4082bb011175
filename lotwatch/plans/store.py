"""Queries that run a job on a copy of the store and return its results."""

from __future__ import annotations

from contextlib import suppress
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.functions.columns import week_start
from lotwatch.jobs import daily, editions, ingest, repair, statistics
from lotwatch.jobs.drill import FailingStore, SimulatedFailure
from lotwatch.operators import alerts, cleaning, quality
from lotwatch.operators.prices import join_full_history, numbered_history
from lotwatch.plans.inputs import create_scratch_store
from lotwatch.sources.schemas import PAGE_SIGHTINGS
from lotwatch.sources.scratch import new_scratch_path
from lotwatch.sources.store import ListingStore
from lotwatch.sources.tables import (
    estimate_input_bytes,
    read_parquet,
    read_table,
    read_tables,
)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job for every crawl day and return the daily totals."""
    pages, profiles, subscriptions = read_tables(
        spark, data_dir, "listing_pages", "site_profiles", "subscriptions"
    )
    store = create_scratch_store(spark, data_dir)
    return daily.run_days(
        pages, profiles, store.root, recipients=alerts.get_recipients(subscriptions)
    )


def twice_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job twice a day with some pages arriving a day late; return one row per run."""
    pages, profiles, subscriptions = read_tables(
        spark, data_dir, "listing_pages", "site_profiles", "subscriptions"
    )
    root = create_scratch_store(spark, data_dir).root
    days = daily.get_crawl_days(pages)
    crawl_day = F.col("observed_on")
    for day, run_no in product(days, (1, 2)):
        has_arrived = (crawl_day < day) | (
            (crawl_day == day) & (F.col("page_no") <= run_no)
        )
        available_pages = (
            pages if (day, run_no) == (days[-1], 2) else pages.filter(has_arrived)
        )
        daily.run_once(
            available_pages, profiles, root, day, alerts.get_recipients(subscriptions)
        )
    return (
        ListingStore(spark, root)
        .read("runs")
        .withColumnRenamed("observed_on", "run_day")
    )


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure, rerun the job and return the recovered price history.

    The failure is injected on the last day, between the cars write and the prices write.
    """
    pages, profiles = read_tables(spark, data_dir, "listing_pages", "site_profiles")
    store = create_scratch_store(spark, data_dir)
    days = daily.get_crawl_days(pages)
    daily.apply_days(store, pages, profiles, days[:-1])
    with suppress(SimulatedFailure):
        daily.apply_days(
            FailingStore(spark, store.root, fail_at="prices"), pages, profiles, days
        )
    daily.run_days(pages, profiles, store.root)
    recovered_store = ListingStore(spark, store.root)
    return numbered_history(recovered_store.cars, recovered_store.prices)


def ingest_positional_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sites whose detail fields have a fixed order; return one row per applied card."""
    return _ingest_layout(spark, data_dir, cleaning.POSITIONAL)


def ingest_unordered_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sites whose detail fields are unordered; return one row per applied card."""
    return _ingest_layout(spark, data_dir, cleaning.UNORDERED)


def merge_observation_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all observations into the store and return each one with its merge status."""
    observations = read_table(spark, data_dir, "observations")
    store = create_scratch_store(spark, data_dir)
    result = ingest.merge_batch(
        observations, store.root, "observations", keep_unchanged=True
    )
    return result.applied.select(
        "seq", "url", "observed_on", "price", "previous_price", "status"
    )


def persist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new store in two batches and read back the full history.

    The last day is a separate batch, appended twice to simulate a retry.
    """
    cars, prices = read_tables(spark, data_dir, "cars", "prices")
    last_day = F.lit(prices.agg(F.max("date")).first()[0]).cast("date")
    is_earlier_car, is_earlier_price = (
        F.coalesce(F.col(date_col) < last_day, F.lit(False))
        for date_col in ("first_seen", "date")
    )
    earlier_batch = (
        "earlier days",
        cars.filter(is_earlier_car),
        prices.filter(is_earlier_price),
    )
    last_batch = (
        "last day",
        cars.filter(~is_earlier_car),
        prices.filter(~is_earlier_price),
    )
    root = new_scratch_path(spark, "store")
    for batch in (earlier_batch, last_batch, last_batch):
        ListingStore(spark, root).append(*batch)
    store = ListingStore(spark, root)
    return join_full_history(store.cars, store.prices)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store in weekly batches, compact it and return the before and after snapshots."""
    root = new_scratch_path(spark, "store")
    batches = _split_into_weekly_batches(
        *read_tables(spark, data_dir, "cars", "prices")
    )
    for batch in batches:
        ListingStore(spark, root).append(*batch)
    before = ListingStore(spark, root)
    ListingStore(spark, root).compact("cars", "prices")
    for retried_batch in batches[:1]:
        ListingStore(spark, root).append(*retried_batch)
    return _read_store_snapshot("before", before).union(
        _read_store_snapshot("after", ListingStore(spark, root))
    )


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the store; report whether each row was kept or why it was dropped."""
    source_store = create_scratch_store(spark, data_dir)
    repaired_root = new_scratch_path(spark, "repaired")
    return repair.repair_outcomes(
        repair.repair_store(spark, source_store.root, repaired_root)
    )


def publish_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the earlier days, then the last day, publishing alerts, deals and trends after each."""
    observations, subscriptions = read_tables(
        spark, data_dir, "observations", "subscriptions"
    )
    root = create_scratch_store(spark, data_dir).root
    output_dir = new_scratch_path(spark, "editions")
    for as_of in daily.get_crawl_days(observations)[-2:]:
        ingest.merge_batch(
            observations.filter(F.col("observed_on") <= as_of), root, f"up to {as_of}"
        )
        editions.publish_digest(root, subscriptions, as_of, output_dir)
        observations = observations.filter(F.col("observed_on") > as_of)
    return editions.read_digests(spark, output_dir)


def refresh_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all observations into the store and return the upserted price statistics."""
    store = create_scratch_store(spark, data_dir)
    statistics.rebuild_statistics(store)
    ingest.merge_batch(
        read_table(spark, data_dir, "observations"), store.root, "observations"
    )
    return statistics.refresh_statistics(ListingStore(spark, store.root))


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every integrity constraint violation in the store."""
    return quality.audit_store(*read_tables(spark, data_dir, "cars", "prices"))


def _split_into_weekly_batches(
    cars: DataFrame, prices: DataFrame
) -> list[tuple[str, DataFrame, DataFrame]]:
    """Return one ``(name, cars, prices)`` batch per week.

    Both tables are first written partitioned by week, so each batch scans only its own partition.
    """
    staged_dfs = []
    for df, date_col in ((cars, "first_seen"), (prices, "date")):
        path = new_scratch_path(df.sparkSession, "weeks")
        with_week = df.withColumn("week", week_start(date_col))
        with_week.hint("rebalance", "week").write.partitionBy("week").parquet(path)
        staged_dfs.append(read_parquet(df.sparkSession, with_week.schema, path))
    weeks = (
        staged_dfs[0]
        .select("week")
        .union(staged_dfs[1].select("week"))
        .distinct()
        .collect()
    )
    return [
        (f"week of {week}", *(df.filter(F.col("week") == week) for df in staged_dfs))
        for (week,) in sorted(weeks)
    ]


def _read_store_snapshot(label: str, store: ListingStore) -> DataFrame:
    cars, prices = store.cars, store.prices
    return join_full_history(cars, prices).select(
        F.lit(label).alias("reader"),
        "*",
        F.lit(len(cars.inputFiles()) + len(prices.inputFiles()))
        .cast("long")
        .alias("files"),
        F.lit(estimate_input_bytes(cars) + estimate_input_bytes(prices))
        .cast("long")
        .alias("bytes"),
    )


def _ingest_layout(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    pages, profiles = read_tables(spark, data_dir, "listing_pages", "site_profiles")
    matching_sites = profiles.filter(F.col("layout") == layout).select("website")
    sites = [site for (site,) in matching_sites.collect()]
    store = create_scratch_store(spark, data_dir)
    result = ingest.ingest_sites(pages, profiles, sites, store.root, batch=layout)
    return result.applied.select(*PAGE_SIGHTINGS.names, "status")
