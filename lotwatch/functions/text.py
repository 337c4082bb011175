"""Column expressions for parsing and normalizing listing card text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.columns import ColumnOrName

# Every character with the Unicode White_Space property, and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trimmed(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.btrim(null_to_empty(text), F.lit(WHITE_SPACE))


def whole_number(text: ColumnOrName) -> Column:
    """Cast trimmed text to long if it is all ASCII digits, else return 0. Overflow gives null."""
    stripped = trimmed(text)
    return F.when(stripped.rlike(r"\A[0-9]+\z"), stripped.try_cast("long")).otherwise(0)


def number_from_digits(text: ColumnOrName) -> Column:
    """Concatenate all ASCII digits into a long, or 0 if there are none. Overflow gives null."""
    return F.concat(
        F.lit("0"), F.regexp_replace(null_to_empty(text), "[^0-9]+", "")
    ).try_cast("long")


def parse_price(text: ColumnOrName) -> Column:
    """Parse a price such as 'USD 12,300', returning 0 if missing and null if malformed.

    Only ASCII digits and dots are used. A dot is always a decimal point, regardless of locale.
    """
    numeric_text = F.regexp_replace(null_to_empty(text), "[^0-9.]+", "")
    return F.when(numeric_text == "", 0.0).otherwise(numeric_text.try_cast("double"))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on whitespace and invisible characters such as zero-width spaces."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"[^\p{Z}\p{Cc}\p{Cf}]+"), 0)


def folded(text: ColumnOrName) -> Column:
    """Lowercase the text and strip accents.

    Spark has no Unicode decomposition, so this uses a pandas UDF. Apply it to distinct values.
    """

    def normalize_text(value: str) -> str:
        if not value.isascii():
            decomposed = unicodedata.normalize("NFD", value)
            value = "".join(
                char for char in decomposed if unicodedata.category(char)[0] != "M"
            )
        return value.lower()

    @F.pandas_udf("string")
    def fold_case_and_accents(values: pd.Series) -> pd.Series:
        return values.map(normalize_text, na_action="ignore")

    return fold_case_and_accents(text)
