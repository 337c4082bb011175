"""Running aggregates that can be computed per slice and then merged."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwatch.functions.columns import ColumnOrName, to_column


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over the rows preceding or following the current row.

    ``running`` is the window function. ``whole`` is the equivalent group aggregate for an entire
    slice; its second argument selects the slice's non-null value closest to the current row.
    ``combine`` merges the current slice's partial result with that of the more distant slices.
    """

    value: Column
    running: Callable[[Column], Column]
    whole: Callable[[Column, Callable[[Column], Column]], Column]
    combine: Callable[[Column, Column], Column]
    ignores_copies: bool = True


def nearest(value: ColumnOrName) -> WindowAggregate:
    """Build an aggregate that returns the non-null value closest to the current row."""
    return WindowAggregate(
        to_column(value),
        running=lambda values: F.last(values, ignorenulls=True),
        whole=lambda values, select_nearest: select_nearest(values),
        combine=F.coalesce,
    )


def least(value: ColumnOrName) -> WindowAggregate:
    """Build a running minimum."""
    return WindowAggregate(
        to_column(value), F.min, lambda values, _: F.min(values), F.least
    )


def greatest(value: ColumnOrName) -> WindowAggregate:
    """Build a running maximum."""
    return WindowAggregate(
        to_column(value), F.max, lambda values, _: F.max(values), F.greatest
    )


def total(value: ColumnOrName) -> WindowAggregate:
    """Build a running sum."""
    return WindowAggregate(
        to_column(value),
        running=F.sum,
        whole=lambda values, _: F.sum(values),
        combine=lambda left, right: F.coalesce(left + right, left, right),
        ignores_copies=False,
    )
