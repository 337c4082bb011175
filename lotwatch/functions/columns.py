"""General-purpose column expressions."""

from __future__ import annotations

import datetime
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """A column, given itself or its name."""
    return F.col(value) if isinstance(value, str) else value


def all_non_empty(*names: str) -> Column:
    """A filter for rows in which none of these text columns is null or empty."""
    return reduce(operator.and_, [F.col(name) != "" for name in names])


def all_positive(*names: str) -> Column:
    """A filter for rows in which all of these numbers are above 0, that is, known."""
    return reduce(operator.and_, [F.col(name) > 0 for name in names])


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """The value, or the nearer end of the range if it lies outside."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """The change from ``old`` to ``new`` in percent of ``old``; null if ``old`` is 0."""
    return F.try_divide(to_column(new) - to_column(old), to_column(old)) * 100


def to_epoch_days(day: datetime.date) -> int:
    """The days since 1970, as ``unix_date`` gives them."""
    return (day - datetime.date(1970, 1, 1)).days


def week_start(day: ColumnOrName) -> Column:
    """The Monday of a date's week."""
    return F.trunc(day, "week")


def week_end(day: ColumnOrName) -> Column:
    """The Sunday of a date's week."""
    return F.date_add(week_start(day), 6)
