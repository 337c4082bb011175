"""Parse stored result pages into raw listing cards.

Pages are parsed in the tasks that read them, so only the far smaller cards are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from lotwatch.functions import markup
from lotwatch.session import limit_arrow_batch_size
from lotwatch.skew import broadcast_if_small
from lotwatch.sources import schemas
from lotwatch.sources.tables import estimate_input_bytes

#: Maximum number of result pages to read per search.
MAX_PAGES = 3
HTTP_OK = 200

PAGE_COLUMNS = ("page_seq", "observed_on", "website")
_SELECTORS = (
    "card_selector",
    "id_attribute",
    "title_selector",
    "link_selector",
    "price_selector",
    "detail_selector",
)
_CARD_ARRAY_TYPE = ArrayType(schemas.RAW_CARD)
_PARSED_PAGE_SCHEMA = schemas.schema(
    page_seq=schemas.LONG,
    observed_on=schemas.DATE,
    website=schemas.TEXT,
    cards=_CARD_ARRAY_TYPE,
)
_MIN_SCAN_TASK_BYTES = 4 << 20
#: Buffered cards are flushed to the JVM once this many characters of HTML have been scanned.
_CHUNK_CHARACTERS = 1 << 20
#: Maximum number of parsed page ids that a task tracks for deduplication.
_DEDUP_CACHE_SIZE = 100_000

# Serialize the scanner with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)


def is_usable(max_pages: int = MAX_PAGES) -> Column:
    """Return a predicate for successfully fetched pages in the first ``max_pages`` of a search."""
    return (F.col("status") == HTTP_OK) & F.col("page_no").between(1, max_pages)


def get_usable_pages(
    pages: DataFrame, profiles: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return the distinct usable pages of sites that have a profile, with their HTML size."""
    return (
        pages.where(is_usable(max_pages))
        .select(
            *PAGE_COLUMNS,
            "page_no",
            F.octet_length("html").cast("long").alias("html_bytes"),
        )
        .join(broadcast_if_small(profiles), "website", "semi")
        .select(*PAGE_COLUMNS, "page_no", "html_bytes")
        .distinct()
    )


def parse_pages(
    pages: DataFrame, profiles: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Parse each usable page into an array of ``cards``. Accepts batch or streaming input.

    Each task skips duplicates of pages it has recently parsed; other duplicates remain.
    """
    limit_arrow_batch_size(pages.sparkSession)
    return (
        spread(pages.where(is_usable(max_pages)))
        .join(broadcast_if_small(profiles), "website")
        .select(*PAGE_COLUMNS, "html", *_SELECTORS)
        .mapInArrow(_make_batch_parser(), _PARSED_PAGE_SCHEMA)
    )


def extract_cards(
    pages: DataFrame, profiles: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Return one row of raw fields per card, keyed by ``page_seq`` and ``card_pos``."""
    return (
        parse_pages(pages, profiles, max_pages)
        .dropDuplicates(["page_seq"])
        .select(*PAGE_COLUMNS, F.posexplode("cards").alias("card_pos", "card"))
        .select(
            "page_seq",
            F.col("card_pos").cast("long"),
            "observed_on",
            "website",
            "card.*",
        )
    )


def spread(pages: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores, as well-compressed HTML yields few scan tasks."""
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if (
        pages.isStreaming
        or estimate_input_bytes(pages) >= parallelism * _MIN_SCAN_TASK_BYTES
    ):
        return pages
    return pages.repartition(parallelism)


def _make_batch_parser() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build the ``mapInArrow`` function, which parses batches in chunks to bound Python memory.

    Scanners cache the tags they read, including inline images, so they are recreated per chunk.
    """
    cards_arrow_type = to_arrow_type(_CARD_ARRAY_TYPE)

    def with_cards(batch: pa.RecordBatch, cards: dict[int, list]) -> pa.RecordBatch:
        parsed_rows = batch.select(PAGE_COLUMNS).take(pa.array(list(cards), pa.int32()))
        return parsed_rows.append_column(
            "cards", pa.array(list(cards.values()), cards_arrow_type)
        )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_page_seqs = set()
        for batch in batches:
            columns = batch.select(["page_seq", *_SELECTORS]).to_pydict()
            html_column = batch["html"]
            cards = {}
            scanned_chars = 0
            get_scanner = cache(markup.CardScanner)
            for row_index, (page_seq, *selectors) in enumerate(zip(*columns.values())):
                if page_seq in seen_page_seqs:
                    continue
                if len(seen_page_seqs) >= _DEDUP_CACHE_SIZE:
                    seen_page_seqs.clear()
                seen_page_seqs.add(page_seq)
                html = html_column[row_index].as_py() or ""
                cards[row_index], scanned_chars = get_scanner(*selectors).scan(
                    html
                ), scanned_chars + len(html)
                if scanned_chars >= _CHUNK_CHARACTERS:
                    yield with_cards(batch, cards)
                    cards = {}
                    scanned_chars = 0
                    get_scanner = cache(markup.CardScanner)
            if cards:
                yield with_cards(batch, cards)

    return parse
