"""Run the jobs and queries from a shell or a scheduler."""

from __future__ import annotations

import argparse
import datetime
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lotwatch.jobs import daily, editions, ingest, rebuild, repair, statistics
from lotwatch.jobs.merging import MergedBatch
from lotwatch.jobs.report import publish_store_report
from lotwatch.operators import alerts, market, prices, quality, trends
from lotwatch.operators.pages import MAX_PAGES
from lotwatch.plans.registry import get_all_queries
from lotwatch.session import build_session
from lotwatch.sources.schemas import INPUT_TABLES
from lotwatch.sources.store import ListingStore
from lotwatch.sources.tables import read_table, read_tables, table_path
from lotwatch.streaming import activity
from lotwatch.streaming import ingest as live_ingest
from lotwatch.streaming import prices as live_prices
from lotwatch.streaming.source import BATCH_BYTES, read_parquet_stream

#: Each streaming job, with the table that it streams and the tables that it looks things up in.
STREAMING_JOBS = {
    "pages": (live_ingest.ingest_pages, "listing_pages", ["site_profiles"]),
    "cards": (live_ingest.merge_cards, "cards", ["site_profiles"]),
    "prices": (live_prices.track_prices, "observations", []),
    "alerts": (live_prices.alert_on_new_lows, "observations", ["subscriptions"]),
    "averages": (live_prices.maintain_average_prices, "observations", []),
    "activity": (activity.count_daily_activity, "observations", []),
    "spells": (activity.follow_spells, "observations", []),
}

_SHARED_OPTIONS = {
    "--data": {"required": True, "help": "the folder of input tables"},
    "--store": {"required": True, "help": "the store's folder"},
    "--batch": {
        "required": True,
        "help": "a name under which the batch is applied only once",
    },
    "--max-pages": {
        "type": int,
        "default": MAX_PAGES,
        "help": "result pages to read per search",
    },
    "--output": {
        "help": "a new Parquet folder for the result; without it, some rows are shown"
    },
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse a command line and run it."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if options.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    result = options.run(
        build_session(f"lotwatch {options.command}", options.master), options
    )
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Start a new store from existing cars and prices tables."""
    paths = [table_path(options.data, table) for table in ("cars", "prices")]
    ListingStore(spark, options.store).start_from(*paths)


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Build a new store from a whole history of sightings."""
    rebuild.build_store(read_table(spark, options.data, "observations"), options.store)


def _daily(spark: SparkSession, options: Namespace) -> DataFrame:
    """Take each day's pages into the store, and publish the report and the digests."""
    return daily.run_days(*_build_run_arguments(spark, options))


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Make one more run of a day, on all pages that no run has taken, late ones included."""
    return daily.run_once(*_build_run_arguments(spark, options))


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Take the pages of some sites into the store."""
    pages, profiles = read_tables(spark, options.data, "listing_pages", "site_profiles")
    result = ingest.ingest_sites(
        pages, profiles, options.site, options.store, options.batch, options.max_pages
    )
    print(_format_merge_summary(result))


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of sightings into the store."""
    sightings = read_table(spark, options.data, "observations")
    print(
        _format_merge_summary(
            ingest.merge_batch(sightings, options.store, options.batch)
        )
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write the market report as an HTML file."""
    publish_store_report(_open_existing_store(spark, options), options.file)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Write one day's edition of alerts, deals and trends."""
    store = _open_existing_store(spark, options)
    subscriptions = read_table(spark, options.data, "subscriptions")
    editions.publish_digest(store.root, subscriptions, options.as_of, options.folder)


def _deals(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the cars priced well below others of their make, model and year."""
    store = _open_existing_store(spark, options)
    return market.find_deals(store.cars, store.prices, options.min_discount)


def _trends(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show what each make cost at the end of every week."""
    store = _open_existing_store(spark, options)
    return trends.weekly_market_trend(store.cars, store.prices)


def _changes(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the cars whose price changed in the last days."""
    store = _open_existing_store(spark, options)
    return prices.get_price_changes(
        store.cars, store.prices, options.as_of, options.days
    )


def _averages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show what each make, model and year costs now."""
    store = _open_existing_store(spark, options)
    return market.average_prices(store.cars, store.prices, options.make, options.model)


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Bring the store's table of price statistics up to date."""
    return statistics.refresh_statistics(_open_existing_store(spark, options))


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the rows of the store that break its rules."""
    store = _open_existing_store(spark, options)
    return quality.audit_store(store.cars, store.prices)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite each table of the store that consists of several writes."""
    store = _open_existing_store(spark, options)
    plain = [table for table in store.schemas if not store.folders_by_bucket(table)]
    store.compact(*(table for table in plain if store.folder_count(table) > 1))


def _repair(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy the store into a sound one, and count its rows by what became of them."""
    repaired = repair.repair_store(
        spark, _open_existing_store(spark, options).root, options.folder
    )
    return repair.repair_outcomes(repaired).groupBy("source", "outcome").count()


def _leftovers(spark: SparkSession, options: Namespace) -> None:
    """List the store's folders that failed or superseded writes left behind."""
    for folder in _open_existing_store(spark, options).unlisted_folders():
        print(folder)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job, streamed, looked_up = STREAMING_JOBS[options.job]
    if looked_up and not options.data:
        raise SystemExit(
            f"the {options.job} stream needs --data for {', '.join(looked_up)}"
        )
    stream = read_parquet_stream(
        spark, options.inbox, INPUT_TABLES[streamed], options.batch_bytes
    )
    writer = job(stream, *read_tables(spark, options.data, *looked_up), options.store)
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    return get_all_queries()[options.name](spark, options.data)


def _build_run_arguments(spark: SparkSession, options: Namespace) -> tuple:
    recipients = None
    if options.subscribers:
        recipients = alerts.get_recipients(
            read_table(spark, options.data, "subscriptions")
        )
    elif options.email:
        listed = spark.createDataFrame(
            [(address,) for address in options.email], "email string"
        )
        recipients = alerts.get_recipients(listed)
    pages, profiles = read_tables(spark, options.data, "listing_pages", "site_profiles")
    return pages, profiles, options.store, options.day, recipients, options.max_pages


def _open_existing_store(spark: SparkSession, options: Namespace) -> ListingStore:
    if not ListingStore.exists(spark, options.store):
        raise SystemExit(f"there is no store in {options.store}")
    return ListingStore(spark, options.store)


def _format_merge_summary(result: MergedBatch | None) -> str:
    if result is None:
        return "This batch was applied before; nothing was added."
    return (
        f"New listings: {result.new_listings}. Updated prices: {result.updated_prices}."
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lotwatch", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(run: Callable, *shared: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for option in shared:
            added.add_argument(option, **_SHARED_OPTIONS[option])
        return added

    day = datetime.date.fromisoformat
    today = datetime.date.today()
    query = command(_query, "--data", "--output")
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    command(_adopt, "--data", "--store")
    command(_rebuild, "--data", "--store")

    runs = [
        command(job, "--data", "--store", "--max-pages", "--output")
        for job in (_daily, _run)
    ]
    runs[0].add_argument(
        "--day", type=day, action="append", help="a day to run; by default, all"
    )
    runs[1].add_argument("--day", type=day, default=today, help="by default, today")
    for run in runs:
        mail = run.add_mutually_exclusive_group()
        mail.add_argument(
            "--email", action="append", help="an address that gets the digests"
        )
        mail.add_argument(
            "--subscribers", action="store_true", help="all subscribers get them"
        )

    publish = command(_publish, "--data", "--store")
    publish.add_argument("folder", help="the folder of all editions")
    publish.add_argument("--as-of", type=day, default=today, help="by default, today")
    deals = command(_deals, "--store", "--output")
    deals.add_argument(
        "--min-discount", type=int, default=15, help="percent below the median"
    )
    command(_trends, "--store", "--output")

    sites = command(_ingest, "--data", "--store", "--batch", "--max-pages")
    sites.add_argument(
        "--site", action="append", required=True, help="a site to take in"
    )
    command(_merge, "--data", "--store", "--batch")
    command(_report, "--store").add_argument("file", help="the HTML file to write")

    changes = command(_changes, "--store", "--output")
    changes.add_argument(
        "--as-of", type=day, help="by default, the day of the latest price"
    )
    changes.add_argument("--days", type=int, default=1, help="how far to look back")
    averages = command(_averages, "--store", "--output")
    averages.add_argument("--make")
    averages.add_argument("--model", help="counts only together with --make")

    command(_refresh, "--store", "--output")
    command(_audit, "--store", "--output")
    command(_repair, "--store", "--output").add_argument(
        "folder", help="where the copy goes"
    )
    command(_compact, "--store")
    command(_leftovers, "--store")

    stream = command(_stream, "--store")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--data", help="the folder of the site profiles and subscriptions"
    )
    stream.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="input per batch"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    return parser
