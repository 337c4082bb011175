"""Test data builders. All sites, addresses, listings and malformed text are synthetic."""

import datetime
import random
from html import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lotwatch.sources.schemas import INPUT_TABLES

MAX_LONG = 2**63 - 1


def day(day_number):
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(day_number)


def make_profile(website, layout, url_mode):
    return {
        "website": website,
        "layout": layout,
        "base_url": f"https://{website}.example",
        "url_mode": url_mode,
        "card_selector": "div.car",
        "id_attribute": "data-id",
        "title_selector": "h2",
        "link_selector": "a.go",
        "price_selector": "b.cost",
        "detail_selector": "i.fact",
    }


PROFILES = [
    make_profile("north", "positional", "always"),
    make_profile("south", "unordered", "if_relative"),
]


def _make_attributes(url, title, overrides):
    make, _, model = (title or "").partition(" ")
    defaults = {"website": "north", "listing_id": "", "year": 2018, "mileage": 50_000}
    extra_defaults = {"location": "Port", "seller_type": "Unknown", "features": ""}
    return {
        **defaults,
        **extra_defaults,
        "url": url,
        "title": title,
        "make": make,
        "model": model,
        **overrides,
    }


def make_sighting(seq, on, url, price, title="Arvo Lynx", **overrides):
    received_at = datetime.datetime.combine(day(on), datetime.time(12))
    fields = {
        "seq": seq,
        "observed_on": day(on),
        "price": float(price),
        "received_at": received_at,
    }
    return {**fields, **_make_attributes(url, title, overrides)}


def car(car_id, on=1, title="Arvo Lynx", **overrides):
    return {
        "id": car_id,
        "first_seen": day(on),
        **_make_attributes(f"/car/{car_id}", title, overrides),
    }


def price(price_id, car_id, on, amount):
    return {"id": price_id, "car_id": car_id, "date": day(on), "price": float(amount)}


def card(seq, on=1, **overrides):
    return {
        "seq": seq,
        "observed_on": day(on),
        "website": "north",
        "listing_id": "x",
        "title": "Arvo Lynx",
        "has_link": True,
        "href": "/1",
        "price_text": "$1,000",
        "details": ["2018", "50.000 km", "Port"],
        **overrides,
    }


def make_page(page_seq, on, cards, **overrides):
    html = "<body>" + "".join(map(_render_card_html, cards)) + "</body>"
    fields = {"page_seq": page_seq, "observed_on": day(on), "website": "north"}
    return {**fields, "page_no": 1, "status": 200, "html": html, **overrides}


def _render_card_html(row):
    def render_element(tag, attributes, text):
        return "" if text is None else f"<{tag}{attributes}>{escape(text)}</{tag}>"

    def render_attribute(name, value):
        return "" if value is None else f' {name}="{escape(value)}"'

    parts = [
        render_element(
            "a",
            " class=go" + render_attribute("href", row["href"]),
            "" if row["has_link"] else None,
        ),
        render_element("h2", "", row["title"]),
        render_element("b", " class=cost", row["price_text"]),
        *[render_element("i", " class=fact", detail) for detail in row["details"]],
    ]
    return f"<div class=car{render_attribute('data-id', row['listing_id'])}>{''.join(parts)}</div>"


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_folder(folder, **tables):
    """Write all input tables as Parquet. Omitted tables are empty, except for the site profiles."""
    tables.setdefault("site_profiles", PROFILES)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def generate_edge_case_tables(seed):
    """Generate random edge-case tables that still satisfy their key and non-null constraints.

    Values have low cardinality, so ties are common. Dates are not ordered by ``seq`` or id, some
    stored prices are dated after the sightings, and ``seq`` spans the full 64-bit range. The data
    is skewed: one URL, one car and one duplicated row each account for much of their table.
    """
    rng = random.Random(seed)
    choice = rng.choice
    hrefs = [f"/{n}" for n in range(40)]
    urls = [
        f"https://{site}.example{href}" for href in hrefs for site in ("north", "south")
    ]
    amounts = [
        0.0,
        -0.0,
        1.0,
        12.5,
        800.0,
        900.0,
        900.0,
        1000.0,
        1000.0,
        1100.0,
        1200.0,
        9000.0,
    ]
    makes = ["Arvo"] * 30 + ["ARVO", "A\u0301rvo", "Arv", "Arvoo", "Brik", "Brik"]
    makes += ["", None, "\u0301"]
    mileages = [0, None, MAX_LONG, *[n * 500 + n % 3 for n in range(1, 25)], 1000]
    edge_case_hrefs = [None, "", " /1", "HTTP://x", "https://south.example/1"]

    def random_seqs(count):
        bounds = {-MAX_LONG - 1, MAX_LONG}
        return rng.sample(
            sorted(bounds | set(rng.sample(range(-900, 900), count))), count
        )

    def random_attributes():
        return {
            "website": choice(["north", "north", "south", "west"]),
            "listing_id": choice([None, "", *map(str, range(150))]),
            "title": choice(["Arvo Lynx"] * 6 + ["Brik Mule", "", None]),
            "make": choice(makes),
            "model": choice(["Lynx"] * 6 + ["Mule", "", None]),
            "year": choice([2018] * 6 + [2020, 2020, 2025, 0, None, 90_000]),
            "mileage": choice(mileages),
            "location": choice(["Port"] * 6 + ["Hill", "", None]),
        }

    def random_card(seq):
        details = [
            "2018",
            " 2020\xa0",
            "1949",
            "2025",
            "0" * 30 + "1999",
            "9" * 20,
            "5.000 km",
            "",
        ]
        prices = [
            "$900",
            "$900",
            "1,000",
            "1.000",
            "7.",
            ".25",
            "-40",
            "ask",
            "Neg.",
            "1.2.3",
        ]
        return card(
            seq,
            on=rng.randint(25, 35),
            website=choice(["north", "north", "south", "south", "west"]),
            listing_id=choice([None, " 7 "]),
            title=choice(
                [
                    "Arvo Lynx",
                    "\tArvo  Lynx\u3000",
                    "\u200bArvo\xa0Lynx GT\x1f",
                    "",
                    None,
                ]
            ),
            has_link=rng.random() < 0.95,
            href=choice([*edge_case_hrefs, *hrefs, *["/0"] * 20]),
            price_text=choice([*prices, "９００", None]),
            details=rng.choices([*details, "Port\n", None], k=rng.randint(0, 4)),
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        return rng.sample(rows, len(rows))

    def random_page(page_seq):
        cards = [random_card(0) for _ in range(rng.randint(0, 12))]
        fetch_metadata = {
            "status": choice([200] * 8 + [503, None]),
            "page_no": choice([1, 1, 2, 3, 3, 4]),
        }
        site = choice(["north", "north", "south", "south", "west"])
        return make_page(
            page_seq, rng.randint(28, 32), cards, website=site, **fetch_metadata
        )

    car_ids = rng.sample(range(-200, 200), 160)
    priced_car_ids = [*car_ids, 900, 901, *[car_ids[1]] * 70]
    stored_urls = ["", *urls[:50], *[f"/sold/{n}" for n in range(109)]]
    filters = [
        (None, None),
        ("", "Lynx"),
        ("Arvo", None),
        ("Arvo", ""),
        ("Arvo", "Lynx"),
    ]
    filters += [("Arvo", "Mule"), ("Brik", "Lynx"), ("Brik", None), ("arvo", None)]
    emails = [
        None,
        "",
        "A@MAIL.EXAMPLE",
        *[f"{name}@mail.example" for name in "abcdef"],
    ]
    return {
        "observations": with_duplicates(
            [
                make_sighting(
                    seq,
                    rng.randint(20, 60),
                    choice(["", *urls, *[urls[0]] * 40]),
                    choice(amounts),
                    received_at=datetime.datetime(
                        2024, 2, rng.randint(1, 28), choice([0, 23])
                    ),
                    **random_attributes(),
                )
                for seq in random_seqs(500)
            ]
        ),
        "cards": with_duplicates([random_card(seq) for seq in random_seqs(400)]),
        "listing_pages": with_duplicates(
            [
                *map(random_page, random_seqs(70)),
                make_page(5000, 33, [], html=None),
                make_page(5001, 34, [], status=404),
            ]
        ),
        "cars": [
            car(car_id, rng.randint(-40, 30), url=url, **random_attributes())
            for car_id, url in zip(car_ids, stored_urls)
        ],
        "prices": [
            price(n, choice(priced_car_ids), choice(range(-40, 32, 2)), choice(amounts))
            for n in rng.sample(range(-400, 400), 600)
        ],
        "subscriptions": [
            dict(
                zip(["make", "model"], choice(filters)),
                subscription_id=n,
                email=choice(emails),
            )
            for n in range(20)
        ],
    }
