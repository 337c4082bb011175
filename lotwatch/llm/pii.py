"""Detect and redact PII using validated regex matches, plus a skip-chain tagger for other kinds."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column

from lotwatch.functions.columns import ColumnOrName, to_column
from lotwatch.llm import entities
from lotwatch.llm.entities import EntityTagger, Span
from lotwatch.llm.entity_examples import starter_tagger
from lotwatch.llm.frames import make_text_udf
from lotwatch.llm.texts import TextBatch, byte_class

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, *entities.KINDS)
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# The email and IP patterns also match their prefix alone, to avoid rescanning long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PATTERN_PREFILTER_BYTES = byte_class("@0123456789")


def detect_pii_spans(text: ColumnOrName, tagger: EntityTagger | None = None) -> Column:
    """Return a text's PII spans as ``SPANS_TYPE``, sorted by start and then by ``KINDS`` order.

    Offsets are in code points. Regex spans of different kinds may overlap; tagger spans that
    overlap a regex span are dropped. Null and empty texts have no spans. ``tagger`` defaults to
    the starter tagger. Requires no shuffle.
    """
    tagger = tagger or starter_tagger()
    return make_text_udf(lambda texts: _detect_spans(texts, tagger), SPANS_TYPE)(
        to_column(text).cast("string")
    )


def redact(text: ColumnOrName, tagger: EntityTagger | None = None) -> Column:
    """Replace each span from ``detect_pii_spans`` with a mask for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask with the first span's kind. Nulls are preserved.
    """
    tagger = tagger or starter_tagger()

    def redact_batch(texts: TextBatch, is_null: pa.Array) -> list[str | None]:
        rows = enumerate(zip(_detect_spans(texts, tagger), is_null.to_pylist()))
        return [
            None if null else _mask(_decode_text(texts, row), spans)
            for row, (spans, null) in rows
        ]

    return make_text_udf(redact_batch, "string")(
        to_column(text).cast("string"), to_column(text).isNull()
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches of each kind, skipping invalid ones."""
    if "@" in text:
        yield from (
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        )
    for match in _IP.finditer(text):
        if match[1] and all(map(_is_octet, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _detect_spans(texts: TextBatch, tagger: EntityTagger) -> list[list[Span]]:
    spans = tagger.tag(texts)
    for row in texts.count(_PATTERN_PREFILTER_BYTES).nonzero()[0]:
        pattern_spans = sorted(
            find_pattern_spans(_decode_text(texts, row)), key=_span_sort_key
        )
        starts = [span.start for span in pattern_spans]
        max_ends = list(
            accumulate((span.end for span in pattern_spans), max, initial=0)
        )
        non_overlapping = [
            span
            for span in spans[row]
            if max_ends[bisect_left(starts, span.end)] <= span.start
        ]
        spans[row] = sorted(pattern_spans + non_overlapping, key=_span_sort_key)
    return spans


def _mask(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _decode_text(texts: TextBatch, row: int) -> str:
    return texts[row].decode(errors="replace")


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, KINDS.index(span.kind)


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _passes_luhn(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
