"""Test HTML parsing. The malformed markup is synthetic test data."""

import time
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.functions.markup import CardScanner
from lotwatch.operators.pages import _make_batch_parser, extract_cards
from lotwatch.plans import crawl
from tests import by_hand
from tests.builders import PROFILES, make_page, make_profile, table
from tests.comparing import assert_same_rows

SCANNER = CardScanner("div.car", "data-id", "h2", "a.go", "b.cost", "i.fact")

HTML_FRAGMENTS = [
    "<div class=car>",
    "<DIV CLASS='top car\tnew' DATA-ID=7>",
    '<div class="car" data-id="a&amp;b" title="1 > 0">',
    '<div class="car-list">',
    '<div class="Car">',
    "<div/>",
    "</div>",
    "</DIV >",
    "<h2>",
    "</h2>",
    '<a class="go" href="/x?a=1&amp;b=2">',
    "<a class=go href=/bare/>",
    "<a class = 'go' href>",
    "<a class=go>",
    "</a>",
    "<b class=cost>",
    "</b>",
    "<i class=fact>",
    "</i>",
    "<br>",
    "</br>",
    "<img src='a.png'/>",
    "</p>",
    "<!-- <div class=car> -->",
    "<!DOCTYPE html>",
    "<script>if (a < b) say('<div class=car></div>')</script>",
    "<STYLE>h2 > b {}</STYLE>",
    " Arvo\n",
    "1 < 2 ",
    "&nbsp;&#233;&#x24;&lt;b&gt;",
    "A & B ",
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_scanner_matches_reference_tree_parser(html):
    expected = [tuple(card.values()) for card in by_hand.parse_cards(html, PROFILES[0])]
    assert SCANNER.scan(html) == expected


@pytest.mark.parametrize(
    "ending", ["<b class='co", "<!-- <i class=fact>x", "<script><i class=fact>"]
)
def test_truncated_page_keeps_parsed_fields(ending):
    cards = SCANNER.scan(f"<div class=car><h2>Arvo{ending}")
    assert cards == [(None, "Arvo", False, None, None, [])]


def test_outer_card_includes_nested_card_fields():
    html = "<div class=car data-id=1><i class=fact>a</i><div class=car><h2>B</h2><i class=fact>b"
    assert SCANNER.scan(html) == [
        ("1", "B", False, None, None, ["a", "b"]),
        (None, "B", False, None, None, ["b"]),
    ]


def test_link_selector_does_not_match_card_element():
    scanner = CardScanner("a", "id", "h2", "a", "b", "i")
    assert scanner.scan("<a id=1 href=/x></a>") == [("1", None, False, None, None, [])]


def test_new_site_requires_only_a_profile(spark):
    east = {
        **make_profile("east", "unordered", "always"),
        "card_selector": "TR",
        "title_selector": "td",
    }
    pages = [
        make_page(1, 1, [], website="east", html="<tr><td>Arvo</td></tr><tr><td>Brik")
    ]
    profiles = table(spark, "site_profiles", [east])
    cards = extract_cards(table(spark, "listing_pages", pages), profiles)
    assert_same_rows(cards.select("card_pos", "title"), [(0, "Arvo"), (1, "Brik")])


@pytest.mark.parametrize("data", ["sample", "unruly"])
def test_extracted_cards_match_reference(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = [
        {
            **card,
            "details": "|".join(card["details"]),
            "detail_count": len(card["details"]),
        }
        for card in by_hand.ReferenceCrawl(folder).cards
    ]
    assert_same_rows(crawl.extract_listing_cards(spark, folder), expected)


@pytest.mark.parametrize("data", ["sample", "unruly"])
def test_crawl_health_matches_reference(spark, request, data):
    folder = request.getfixturevalue(data)
    reference = by_hand.ReferenceCrawl(folder)
    counts = defaultdict(Counter)
    cards_per_page = Counter(card["page_seq"] for card in reference.cards)
    for row in reference.pages:
        ok_state = "read" if reference.is_read(row) else "skipped"
        state = {None: "unanswered", 200: ok_state}.get(row["status"], "failed")
        n_cards = cards_per_page[row["page_seq"]]
        stats = {
            "all": 1,
            state: 1,
            "empty": int(state == "read" and not n_cards),
            "cards": n_cards,
        }
        counts[row["observed_on"], row["website"]].update(stats)
    stat_names = ["all", "unanswered", "failed", "skipped", "read", "empty", "cards"]
    expected = [
        (*key, *[count[name] for name in stat_names]) for key, count in counts.items()
    ]
    assert_same_rows(crawl.crawl_health(spark, folder), expected)


@pytest.mark.parametrize("comment", ["<!-->", "<!--->", "<!---->"])
def test_empty_comment_does_not_consume_following_markup(comment):
    html = f"<div class=car>{comment}<h2>A</h2></div><div class=car><h2>B</h2></div>"
    assert [card[1] for card in SCANNER.scan(html)] == ["A", "B"]


def test_unmatched_end_tags_inside_unclosed_tags_scan_in_linear_time():
    start_time = time.process_time()
    html = "<p>" * 60_000 + "</q>" * 60_000 + "<div class=car><h2>A</h2></div>"
    assert [card[1] for card in SCANNER.scan(html)] == ["A"]
    assert time.process_time() - start_time < 10


def test_parser_splits_large_batch_into_small_output_batches():
    north = {**make_profile("north", "positional", "always"), "card_selector": "p"}
    html = f"<p>{'x' * 1000}</p>" * 100
    rows = [
        {**make_page(number % 60, 1, [], html=html), **north} for number in range(70)
    ]
    output_batches = list(_make_batch_parser()([pa.RecordBatch.from_pylist(rows)]))
    assert max(map(len, output_batches)) <= 11
    parsed = pa.Table.from_batches(output_batches).to_pylist()
    assert [(row["page_seq"], len(row["cards"])) for row in parsed] == [
        (n, 100) for n in range(60)
    ]


@pytest.mark.parametrize("sites", [1, 100])
@pytest.mark.parametrize("pages_per_batch", [4, 400])
def test_parser_does_not_retain_scanned_tags_in_memory(sites, pages_per_batch):
    image, rows = "A" * 100_000, []
    for number in range(400):
        site = f"site{number % sites}"
        html = f"<div class={site}><img src='data:,{number}{image}'><h2>{number}</h2></div>"
        selectors = {
            **make_profile(site, "positional", "always"),
            "card_selector": f"div.{site}",
        }
        rows.append({**make_page(number, 1, [], html=html), **selectors})
    batches = pa.Table.from_pylist(rows).to_batches(pages_per_batch)
    tracemalloc.start()
    try:
        parsed = pa.Table.from_batches(list(_make_batch_parser()(batches)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    titles = [
        [card["title"] for card in cards] for cards in parsed["cards"].to_pylist()
    ]
    assert titles == [[str(number)] for number in range(400)]
    assert peak_bytes < 4 << 20


def test_extract_cards_limits_arrow_batch_size(spark):
    session = spark.newSession()
    pages = table(session, "listing_pages", [make_page(1, 1, [])])
    extract_cards(pages, table(session, "site_profiles", PROFILES))
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(
        2 << 20
    )
