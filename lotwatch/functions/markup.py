"""Extract listing cards from possibly malformed HTML in a single pass, without building a DOM.

An element is closed only by its own end tag, an ancestor's end tag, or the end of input. Void
elements have no content. Unmatched end tags, comments, scripts and styles are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache, partial
from html import unescape

# The elements that the HTML standard defines as having no content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Each branch also matches the end of input, so a truncated page is scanned only once.
_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|)[^>=]*+)*+>?"""
_MARKUP = re.compile(
    rf"""<(?:
        (?!(?i:script|style)[\s/>])(/?[a-zA-Z]{_TAG_REST})
      | (?i:script){_TAG_REST}.*?(?:</(?i:script)(?=[\s/>])[^>]*+>?|\Z)
      | (?i:style){_TAG_REST}.*?(?:</(?i:style)(?=[\s/>])[^>]*+>?|\Z)
      | !--(?:-?>|.*?(?:-->|\Z))
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?([^\s/>]+)")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")

_START, _END, _EMPTY = range(3)


class CardScanner:
    """Extracts cards from one site's pages. Each selector is ``tag.class`` or a bare ``tag``."""

    def __init__(
        self,
        card: str,
        id_attribute: str,
        title: str,
        link: str,
        price: str,
        detail: str,
    ):
        self._id_attribute = id_attribute.lower()
        # "card" comes last, so that an element is never a field of the card that it opens.
        selectors = {
            "title": title,
            "link": link,
            "price": price,
            "detail": detail,
            "card": card,
        }
        selectors_by_tag = defaultdict(list)
        for role, selector in selectors.items():
            tag, _, class_name = selector.partition(".")
            selectors_by_tag[tag.lower()].append((role, class_name))
        # Cache parsed tags, since most repeat verbatim on every card. Caching a bound method
        # would create a reference cycle and keep the cache alive after the scanner is discarded.
        self._read_tag = lru_cache(maxsize=4096)(partial(_parse_tag, selectors_by_tag))

    def scan(self, page: str | None) -> list[tuple]:
        """Return ``(listing_id, title, has_link, href, price_text, details)`` per card in order."""
        tokens = _MARKUP.split(page or "")
        texts = tokens[::2]
        tags = map(self._read_tag, tokens[1::2])
        cards = []
        card_stack = []
        tag_stack = []
        match_stack = []
        open_counts = defaultdict(int)
        for position, (kind, name, roles, attributes) in enumerate(tags, 1):
            if kind == _END:
                if open_counts[name]:
                    open_counts[name] -= 1
                    while (inner_name := tag_stack.pop()) != name:
                        open_counts[inner_name] -= 1
                    while match_stack and match_stack[-1][0] > len(tag_stack):
                        _, span, is_card = match_stack.pop()
                        span[1] = position
                        if is_card:
                            card_stack.pop()
                continue
            if kind == _START:
                tag_stack.append(name)
                open_counts[name] += 1
            if not roles:
                continue
            # The element's slice of ``texts``, which stays open-ended until the element is closed.
            span = [position, None if kind == _START else position]
            for role in roles:
                if role == "card":
                    cards.append(
                        {"id": attributes.get(self._id_attribute), "detail": []}
                    )
                elif role == "detail":
                    for card in card_stack:
                        card[role].append(span)
                else:
                    for card in card_stack:
                        card.setdefault(
                            role, attributes.get("href") if role == "link" else span
                        )
            if kind == _START:
                match_stack.append((len(tag_stack), span, "card" in roles))
                if "card" in roles:
                    card_stack.append(cards[-1])
        return [_card_fields(card, texts) for card in cards]


def _parse_tag(
    wanted: dict, tag: str | None
) -> tuple[int, str, list[str], dict[str, str]]:
    """Return a tag's kind, name, matched selector roles and attributes.

    Attributes are parsed only if the tag could match a selector in ``wanted``.
    """
    if tag is None or tag[-1] != ">":
        return _EMPTY, "", [], {}
    name_match = _TAG_NAME.match(tag)
    name = name_match[1].lower()
    kind = _END if tag[0] == "/" else _EMPTY if name in VOID_ELEMENTS else _START
    if kind == _END or name not in wanted:
        return kind, name, [], {}
    attributes = {
        key.lower(): unescape(double_quoted or single_quoted or unquoted)
        for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            tag, name_match.end()
        )
    }
    classes = ["", *attributes.get("class", "").split()]
    roles = [role for role, class_name in wanted[name] if class_name in classes]
    return kind, name, roles, attributes


def _card_fields(card: dict, texts: list[str]) -> tuple:
    title, price, *details = [
        span and "".join(map(unescape, texts[span[0] : span[1]]))
        for span in (card.get("title"), card.get("price"), *card["detail"])
    ]
    return card["id"], title, "link" in card, card.get("link"), price, details
