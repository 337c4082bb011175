"""Scheduled job that incrementally ingests pages, then publishes the report and the digests.

The store tracks every processed page, so a day can have multiple runs, late-arriving pages are
picked up by the next run, and no page is counted twice.
"""

from __future__ import annotations

import datetime
import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lotwatch.jobs.ingest import prepare_pages
from lotwatch.jobs.merging import Totals
from lotwatch.jobs.report import publish_store_report
from lotwatch.operators import alerts, cleaning, merge
from lotwatch.operators.pages import MAX_PAGES
from lotwatch.skew import lookup
from lotwatch.sources import files, schemas
from lotwatch.sources.scratch import stage
from lotwatch.sources.store import ListingStore

log = logging.getLogger(__name__)

REPORT_FILE = "market_report.html"

_RUN_METRICS = ("new_listings", "updated_prices", "rejected_cards")
_STORE_METRICS = ("total_listings", "cars_with_price_changes")
_PAGES_PER_TASK = 5000


@dataclass(frozen=True)
class _PendingPages:
    """Unprocessed input pages, with their keys and per-day counts."""

    pages: DataFrame
    keys: DataFrame
    per_day: Counter[datetime.date]


def run_days(
    pages: DataFrame,
    profiles: DataFrame,
    store_root: str,
    days: Iterable[datetime.date] | None = None,
    recipients: DataFrame | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Process ``days`` (default: all crawl days) and return each day's totals across its runs.

    A completed day is rerun only for new pages, so the job can simply be restarted after a
    failure. Digests for the ``to_email`` addresses in ``recipients`` are written to the store's
    ``outbox``, and the report overwrites ``REPORT_FILE`` under ``store_root``.
    """
    store = ListingStore(pages.sparkSession, store_root)
    days = get_crawl_days(pages) if days is None else sorted(set(days))
    apply_days(store, pages, profiles, days, recipients, max_pages)
    # Publish even with no pending days: the last run may have failed between commit and publish.
    publish_store_report(store, files.join(store_root, REPORT_FILE))
    runs_by_day = (
        store.read("runs").where(F.col("observed_on").isin(days)).groupBy("observed_on")
    )
    return runs_by_day.agg(
        *[F.sum(name).alias(name) for name in _RUN_METRICS],
        *[F.max(name).alias(name) for name in _STORE_METRICS],
    )


def run_once(
    pages: DataFrame,
    profiles: DataFrame,
    store_root: str,
    day: datetime.date,
    recipients: DataFrame | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Process pending pages from all crawl days as the next run of ``day`` and return its totals.

    The run is recorded and its outputs are published as in ``run_days``, even with no new pages.
    """
    store = ListingStore(pages.sparkSession, store_root)
    pending = _find_pending_pages(store, pages)
    run_no = _next_run_number(store, day)
    late_count = sum(
        count for crawl_day, count in pending.per_day.items() if crawl_day < day
    )
    page_count = pending.per_day.total()
    run = {
        "observed_on": day,
        "run_no": run_no,
        "pages": page_count,
        "late_pages": late_count,
    }
    _commit_runs(store, [run], pending, profiles, recipients, max_pages, daily=False)
    publish_store_report(store, files.join(store_root, REPORT_FILE))
    return store.read("runs").where(
        (F.col("observed_on") == day) & (F.col("run_no") == run_no)
    )


def get_crawl_days(pages: DataFrame) -> list[datetime.date]:
    """Return the distinct crawl dates in ascending order."""
    return sorted(day for (day,) in pages.select("observed_on").distinct().collect())


def apply_days(
    store: ListingStore,
    pages: DataFrame,
    profiles: DataFrame,
    days: Sequence[datetime.date],
    recipients: DataFrame | None = None,
    max_pages: int = MAX_PAGES,
) -> None:
    """Commit a run for each of ``days`` that has pending pages or no previous run.

    All days are processed in one pass and one commit. The result is equivalent to running them
    sequentially in date order.
    """
    pending = _find_pending_pages(store, pages, F.col("observed_on").isin(list(days)))
    runs = [
        {
            "observed_on": day,
            "run_no": run_no,
            "pages": pending.per_day[day],
            "late_pages": 0,
        }
        for day in sorted(days)
        if (run_no := _next_run_number(store, day)) == 1 or pending.per_day[day]
    ]
    log.info("%d of %d days are left to run", len(runs), len(days))
    if runs:
        _commit_runs(store, runs, pending, profiles, recipients, max_pages, daily=True)


def _find_pending_pages(
    store: ListingStore, pages: DataFrame, predicate: Column | str = "true"
) -> _PendingPages:
    pages = pages.where(predicate)
    keys = pages.select(*schemas.TAKEN_PAGES.names).distinct()
    processed_keys = store.read("taken_pages").where(predicate)
    if not processed_keys.isEmpty():
        keys = stage(keys.join(processed_keys, "page_seq", "anti"), "untaken-pages")
        candidate_pages = pages.where(F.col("observed_on").isin(get_crawl_days(keys)))
        pages = lookup(candidate_pages, keys, "page_seq", how="semi")
    return _PendingPages(
        pages, keys, Counter(dict(keys.groupBy("observed_on").count().collect()))
    )


def _run_name(day: datetime.date, run_no: int) -> str:
    return f"run {run_no} of {day.isoformat()}"


def _next_run_number(store: ListingStore, day: datetime.date) -> int:
    run_no = 1
    while store.has_batch(_run_name(day, run_no)):
        run_no += 1
    return run_no


def _commit_runs(
    store: ListingStore,
    runs: list[dict],
    pending: _PendingPages,
    profiles: DataFrame,
    recipients: DataFrame | None,
    max_pages: int,
    daily: bool,
) -> None:
    """Merge the pending pages and record their runs in one transaction.

    With ``daily``, each page is assigned to the run for its crawl day; otherwise to the only run.
    """
    pages = pending.pages
    if len(runs) == 1:
        # Repartition for parallelism: pages are stored in fetch order, so a run spans 1-2 files.
        parallelism = store.spark.sparkContext.defaultParallelism
        pages = pages.repartition(
            max(parallelism, pending.per_day.total() // _PAGES_PER_TASK)
        )
    cleaned, merger = prepare_pages(store, pages, profiles, max_pages)
    rejects = cleaning.select_rejected(cleaned)
    merged = merger.compare(
        cleaning.select_accepted(cleaned), schemas.PAGE_ORDER, daily
    )
    outcomes = merged.changes.select(
        "observed_on", "status", "is_second_price"
    ).unionByName(
        rejects.select("observed_on", "reject_reason"), allowMissingColumns=True
    )
    run_day = F.col("observed_on") if daily else F.lit(runs[0]["observed_on"])
    counts = outcomes.groupBy(run_day).agg(
        *merge.status_count_aggregates(),
        F.count("reject_reason"),
        F.count_if("is_second_price"),
    )
    rows = _with_totals(
        runs, {day: metrics for day, *metrics in counts.collect()}, merger.totals
    )
    totals = store.spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schemas.RUNS))
    )
    tables = {
        "rejects": rejects,
        "taken_pages": pending.keys,
        "runs": totals.coalesce(1),
    }
    if recipients is not None:
        tables["outbox"] = alerts.build_daily_digests(tables["runs"], recipients)
    batch_names = [_run_name(run["observed_on"], run["run_no"]) for run in runs]
    with store.transaction(*batch_names) as transaction:
        merger.write(transaction, merged, **tables)


def _with_totals(runs: list[dict], counts: dict, initial_totals: Totals) -> list[dict]:
    """Return each run with its own counts and the store's cumulative totals after it."""
    listings = initial_totals.total_listings
    repriced = initial_totals.cars_with_price_changes
    rows = []
    for run in runs:
        new, updated, rejected, newly_repriced = counts.get(
            run["observed_on"], (0, 0, 0, 0)
        )
        listings = listings + new
        repriced = repriced + newly_repriced
        metrics = new, updated, rejected, listings, repriced
        rows.append(run | dict(zip(_RUN_METRICS + _STORE_METRICS, metrics)))
    return rows
