"""Naive row-by-row reference implementation of the ingest pipeline, used to verify the jobs."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from lotwatch.functions.markup import VOID_ELEMENTS
from lotwatch.sources.schemas import ATTRIBUTES
from tests.builders import read_rows


@dataclass
class Element:
    tag: str
    attributes: dict
    children: list = field(default_factory=list)

    def select(self, selector):
        tag, _, class_name = selector.partition(".")
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                classes = child.attributes.get("class", "").split()
                if child.tag == tag and (not class_name or class_name in classes):
                    matches.append(child)
                matches += child.select(selector)
        return matches

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.path = [Element("", {})]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.path.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            self.path[-1].children.append(data)


def parse_cards(html, profile):
    for element in TreeBuilder(html).path[0].select(profile["card_selector"]):
        titles, links, prices, details = (
            element.select(profile[f"{field_name}_selector"])
            for field_name in ("title", "link", "price", "detail")
        )
        yield {
            "listing_id": element.attributes.get(profile["id_attribute"]),
            "title": titles[0].text() if titles else None,
            "has_link": bool(links),
            "href": links[0].attributes.get("href") if links else None,
            "price_text": prices[0].text() if prices else None,
            "details": [detail.text() for detail in details],
        }


def cleaned(card, profile):
    """Normalise a raw card into a sighting, or return None if it fails validation."""
    numeric_text = re.sub("[^0-9.]", "", card["price_text"] or "") or "0"
    if (
        not card["has_link"]
        or card["href"] is None
        or numeric_text.count(".") > 1
        or numeric_text == "."
    ):
        return None
    url = card["href"]
    if profile["url_mode"] == "always" or (url and url[:4] != "http"):
        url = profile["base_url"] + url
    details = [(detail or "").strip() for detail in card["details"]]
    numbers = [
        int(detail) if re.fullmatch("[0-9]+", detail) else 0 for detail in details
    ]
    if profile["layout"] == "positional":
        _, mileage_text, location = [*details, "", "", ""][:3]
        year = [*numbers, 0][0]
        mileage = int("0" + re.sub("[^0-9]", "", mileage_text))
    else:
        year = next(
            (n for n in numbers if n in range(1950, card["observed_on"].year + 1)), 0
        )
        mileage, location = 0, ["", *details][-1]
    if not url or max(year, mileage) >= 2**63:
        return None
    title = (card["title"] or "").strip()
    make, _, model = title.partition(" ")
    text_fields = {
        "listing_id": card["listing_id"] or "",
        "title": title,
        "make": make,
        "model": model,
    }
    parsed_fields = {
        "year": year,
        "mileage": mileage,
        "location": location,
        "price": float(numeric_text),
    }
    return {
        **card,
        **text_fields,
        **parsed_fields,
        "url": url,
        "seller_type": "Unknown",
        "features": "",
    }


class ReferenceCrawl:
    """Load and deduplicate the pages in a data folder, and parse their cards in crawl order."""

    def __init__(self, folder):
        self.profiles = {
            row["website"]: row for row in read_rows(folder, "site_profiles")
        }
        pages_by_seq = {
            row["page_seq"]: row for row in read_rows(folder, "listing_pages")
        }
        self.pages = [pages_by_seq[page_seq] for page_seq in sorted(pages_by_seq)]
        self.cards = [
            {**page, **card, "card_pos": position}
            for page in filter(self.is_read, self.pages)
            for position, card in enumerate(
                parse_cards(page["html"], self.profiles[page["website"]])
            )
        ]
        cleaned_cards = [
            cleaned(card, self.profiles[card["website"]]) for card in self.cards
        ]
        self.sightings = [row for row in cleaned_cards if row]

    def is_read(self, page):
        has_profile = page["website"] in self.profiles
        return has_profile and page["status"] == 200 and 1 <= page["page_no"] <= 3


class ReferenceStore:
    """In-memory store of cars and prices, initialised from the tables in a data folder."""

    def __init__(self, folder):
        self.cars = read_rows(folder, "cars")
        self.prices = read_rows(folder, "prices")
        self.next_id = 2**70

    def apply(self, sightings):
        """Apply one batch in the order given, and return its rows with their status."""
        car_id_by_url = {row["url"]: row["id"] for row in self.cars}
        sorted_prices = sorted(self.prices, key=lambda row: (row["date"], row["id"]))
        latest_prices = {row["car_id"]: row["price"] for row in sorted_prices}
        applied_rows = []
        for row in sightings:
            self.next_id += 1
            car_id = car_id_by_url.setdefault(row["url"], self.next_id)
            status = (
                "unchanged" if latest_prices.get(car_id) == row["price"] else "updated"
            )
            if car_id == self.next_id:
                status = "new"
                attributes = {name: row[name] for name in ATTRIBUTES}
                self.cars.append(
                    {**attributes, "id": car_id, "first_seen": row["observed_on"]}
                )
            if status != "unchanged":
                price_row = {
                    "car_id": car_id,
                    "price": row["price"],
                    "date": row["observed_on"],
                }
                self.prices.append({**price_row, "id": self.next_id})
            latest_prices[car_id] = row["price"]
            applied_rows.append({**row, "status": status})
        return applied_rows

    def run_days(self, crawl):
        daily_totals = []
        for run_date in sorted({page["observed_on"] for page in crawl.pages}):
            applied_rows = self.apply(
                row for row in crawl.sightings if row["observed_on"] == run_date
            )
            status_counts = Counter(row["status"] for row in applied_rows)
            n_rejected = sum(
                card["observed_on"] == run_date for card in crawl.cards
            ) - len(applied_rows)
            n_repriced = sum(
                n > 1 for n in Counter(row["car_id"] for row in self.prices).values()
            )
            counts = (
                status_counts["new"],
                status_counts["updated"],
                n_rejected,
                len(self.cars),
                n_repriced,
            )
            daily_totals.append((run_date, *counts))
        return daily_totals

    def numbered_history(self):
        cars_by_id = {row["id"]: row for row in self.cars}
        positions = Counter()
        rows = []
        for row in sorted(self.prices, key=lambda row: row["id"]):
            if row["car_id"] in cars_by_id:
                positions[row["car_id"]] += 1
                rows.append(
                    {
                        **cars_by_id[row["car_id"]],
                        **row,
                        "position": positions[row["car_id"]],
                    }
                )
        return rows
