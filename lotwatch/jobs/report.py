"""Publish the market report as a single HTML file."""

from __future__ import annotations

import datetime
from collections import defaultdict
from collections.abc import Iterable, Sequence
from html import escape

from pyspark.sql import DataFrame, Row

from lotwatch.jobs.merging import Merger
from lotwatch.operators import report
from lotwatch.sources import files
from lotwatch.sources.scratch import stage
from lotwatch.sources.store import ListingStore

_PAGE_TEMPLATE = """<!doctype html>
<html lang="en">
<meta charset="utf-8">
<title>Market report</title>
<style>
main {{ max-width: 48rem; margin: auto; font: 1rem/1.5 system-ui, sans-serif }}
caption {{ padding-top: 2rem; font-weight: 600; text-align: start }}
tr > * {{ padding: .2rem .8rem .2rem 0; text-align: end }}
tr > :first-child {{ text-align: start }}
</style>
<main>
<h1>Market report of <time>{generated_on}</time></h1>
{tables}
</main>
</html>
"""


def publish_report(
    cars: DataFrame,
    prices: DataFrame,
    output_path: str,
    generated_at: datetime.datetime | None = None,
) -> DataFrame:
    """Write the report to ``output_path``, overwriting any previous one, and return its metrics."""
    metrics = report.market_report(
        cars, prices, generated_at or datetime.datetime.now()
    )
    metrics = stage(metrics, "report")
    files.replace_text_atomically(
        cars.sparkSession, output_path, render_report(metrics.collect())
    )
    return metrics


def publish_store_report(store: ListingStore, output_path: str) -> None:
    """Write the report from a store's listing summaries, without scanning its price log."""
    merger = Merger(store)
    repriced_count = merger.totals.cars_with_price_changes
    now = datetime.datetime.now()
    summaries = merger.summaries(shared=report.SUMMARY_COLUMNS)
    metrics = report.build_report_from_summaries(summaries, repriced_count, now)
    files.replace_text_atomically(
        store.spark, output_path, render_report(metrics.collect())
    )


def render_report(metrics: Sequence[Row]) -> str:
    """Render ``market_report`` rows as HTML. Crawled text is untrusted, so it is all escaped."""
    sections = defaultdict(list)
    for row in sorted(metrics, key=lambda row: row["position"]):
        sections[row["section"]].append(row)
    totals = [
        ("Listings", sections[report.TOTAL_LISTINGS][0]["count"]),
        ("Listings with price changes", sections[report.REPRICED_LISTINGS][0]["count"]),
    ]
    makes = [(_format_label(row), row["count"]) for row in sections[report.TOP_MAKES]]
    drops = [
        (
            f'<a href="{escape(row["url"])}">{_format_label(row)}</a>',
            f"{row['old_price']:.2f}",
            f"{row['new_price']:.2f}",
            "" if row["change_percent"] is None else f"{row['change_percent']:.2f}%",
        )
        for row in sections[report.PRICE_DROPS]
    ]
    tables = [
        _table("The store", ["", "Number"], totals),
        _table("Most listed makes", ["Make", "Listings"], makes),
        _table(
            "Steepest price drops", ["Listing", "Was ($)", "Now ($)", "Change"], drops
        ),
    ]
    return _PAGE_TEMPLATE.format(
        generated_on=metrics[0]["generated_on"], tables="\n".join(tables)
    )


def _format_label(row: Row) -> str:
    return escape(row["label"] or "(unknown)")


def _table(
    caption: str, headers: Sequence[str], rows: Iterable[Sequence[object]]
) -> str:
    def render_row(tag: str, cells: Iterable[object]) -> str:
        return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"

    lines = [render_row("th", headers), *[render_row("td", row) for row in rows]]
    return "\n".join([f"<table><caption>{caption}</caption>", *lines, "</table>"])
