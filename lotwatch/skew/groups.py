"""Grouped operations with a separate execution path for hot keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.skew.folds import WindowAggregate, nearest, total
from lotwatch.skew.hot_keys import HotKeys, find_hot_keys, is_small
from lotwatch.skew.slices import (
    SLICE_COLUMNS,
    assign_slices,
    aggregate_across_slices,
    build_sort_key,
    build_one_sided_window,
)
from lotwatch.sources.scratch import stage
from lotwatch.sources.tables import estimate_input_bytes

#: Maximum number of key hashes (8 bytes each) that ``narrowed`` will broadcast.
MAX_BROADCAST_KEYS = 2_000_000
_TABLE_BYTES_PER_KEY_WORTH_NARROWING = 100


@dataclass(frozen=True)
class Groups:
    """An immutable view of a DataFrame, split by key into ``ordinary`` and ``hot`` rows.

    Ordinary rows use standard windows and joins, which share one shuffle on the key. Hot rows are
    never shuffled on the key alone. Without hot keys, the plan is the standard one::

        Groups.of(sightings, "url").in_order("seq").before(previous=nearest("price")).rows()
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_keys: HotKeys | None = None
    order: tuple[str, ...] = ()
    within: tuple[str, ...] = ()
    has_copies: bool = False

    @classmethod
    def of(cls, rows: DataFrame, *keys: str, like: DataFrame | None = None) -> Groups:
        """Group ``rows`` by key. If they are expensive, pass ``like`` to sample it instead."""
        hot_keys = find_hot_keys(rows if like is None else like, keys)
        return cls(keys, rows, hot_keys=hot_keys).regroup(rows)

    @classmethod
    def of_derived(cls, rows: DataFrame, *keys: str) -> Groups:
        """Group expensive rows that have no proxy table, staging large inputs before sampling."""
        return (
            cls(keys, rows) if is_small(rows) else cls.of(stage(rows, "grouped"), *keys)
        )

    def regroup(self, rows: DataFrame) -> Groups:
        """Group another DataFrame with the same hot keys, without resampling."""
        if self.hot_keys is None:
            return Groups(self.keys, rows)
        is_hot = self.hot_keys.matches
        return Groups(
            self.keys, rows.filter(~is_hot), rows.filter(is_hot), self.hot_keys
        )

    def rows(self) -> DataFrame:
        """Union the ordinary and hot rows into one DataFrame."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop(*SLICE_COLUMNS))

    def map(self, step: Callable[[DataFrame], DataFrame]) -> Groups:
        """Apply a transform that filters rows or adds columns, preserving the grouping."""
        return self._then(step(self.ordinary), step)

    def reduce(self, aggregation: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Run a chain of aggregations that each group by the key plus additional columns.

        Ordinary rows need one shuffle for the whole chain; hot rows use map-side aggregation.
        """
        return self._then(
            aggregation(self.ordinary.repartition(*self.keys)), aggregation
        ).rows()

    def lookup(
        self, lookup_df: DataFrame, how: str = "inner", null_safe: bool = False
    ) -> Groups:
        """Join a lookup table with at most one row per key, broadcasting only its hot-key rows."""

        def join_hot(hot: DataFrame) -> DataFrame:
            hot_lookup_df = self._for_joining(lookup_df.filter(self.hot_keys.matches))
            return _join(hot, hot_lookup_df, self.keys, how, null_safe)

        return self._then(
            _join(self.ordinary, lookup_df, self.keys, how, null_safe), join_hot
        )

    def with_totals(self, **aggregates: Column) -> Groups:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
        return self._then(
            self.ordinary.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            ),
            lambda hot: self._attach(hot, hot.groupBy(*self.keys).agg(*agg_exprs)),
        )

    def with_median(self, value_col: str, weight: Column | None = None) -> Groups:
        """Add each group's exact ``median`` of ``value_col`` and its ``group_size``.

        ``weight`` is the row's frequency. Hot groups are ranked in slices, not held in memory.
        """
        weight = F.lit(1).cast("long") if weight is None else weight
        window = Window.partitionBy(*self.keys)
        window_exprs = {
            "median": F.percentile(value_col, 0.5, weight).over(window),
            "group_size": F.sum(weight).over(window),
        }
        return self._then(
            self.ordinary.withColumns(window_exprs),
            lambda hot: self._attach(hot, self._hot_medians(value_col, weight)),
        )

    def in_order(
        self, *order: str, within: Sequence[str] = (), copies: bool = False
    ) -> Groups:
        """Set the sort order for ``before``, ``after`` and ``numbered``.

        ``within`` adds window partition columns. With ``copies``, rows that tie on the order
        columns are assumed to be exact duplicates, and the next window aggregation keeps only one.
        """
        hot = self.hot
        if hot is not None:
            hot = stage(hot.drop(*SLICE_COLUMNS), "hot-rows")
            hot = assign_slices(
                hot, (*self.keys, *within), order, self.hot_keys, copies
            )
        return replace(
            self, hot=hot, order=order, within=tuple(within), has_copies=copies
        )

    def before(self, **aggregates: WindowAggregate) -> Groups:
        """Add aggregates over the group's preceding rows; they are null on its first row."""
        return self._fold(aggregates, before=True)

    def after(self, **aggregates: WindowAggregate) -> Groups:
        """Add aggregates over the group's following rows; they are null on its last row."""
        return self._fold(aggregates, before=False)

    def numbered(self, name: str) -> Groups:
        """Add a 1-based row number within each group."""
        counted = self.before(**{name: total(F.lit(1))})
        return counted.map(
            lambda rows: rows.withColumn(name, F.coalesce(name, F.lit(0)) + 1)
        )

    def _then(
        self, ordinary: DataFrame, hot_step: Callable[[DataFrame], DataFrame]
    ) -> Groups:
        hot = None if self.hot is None else hot_step(self.hot)
        return replace(self, ordinary=ordinary, hot=hot)

    def _attach(self, hot: DataFrame, hot_lookup_df: DataFrame) -> DataFrame:
        return _join(
            hot, self._for_joining(hot_lookup_df), self.keys, "left", null_safe=True
        )

    def _for_joining(self, hot_lookup_df: DataFrame) -> DataFrame:
        """Broadcast one row per hot key or, if too many, stage them so AQE can split the join."""
        if self.hot_keys.few:
            return F.broadcast(hot_lookup_df)
        return stage(hot_lookup_df, "hot-keys")

    def _fold(self, aggregates: Mapping[str, WindowAggregate], before: bool) -> Groups:
        if not self.order:
            raise ValueError("call in_order first")
        if self.has_copies:
            return replace(self, has_copies=False)._fold_without_copies(
                aggregates, before
            )
        window = build_one_sided_window((*self.keys, *self.within), self.order, before)
        window_exprs = {
            name: agg.running(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        return self._then(
            self.ordinary.withColumns(window_exprs),
            lambda hot: aggregate_across_slices(
                hot, self.order, self.hot_keys, aggregates, before
            ),
        )

    def _fold_without_copies(
        self, aggregates: Mapping[str, WindowAggregate], before: bool
    ) -> Groups:
        """Deduplicate and aggregate. Sorting makes duplicates adjacent, so one pass can do both."""
        if not all(agg.ignores_copies for agg in aggregates.values()):
            return self._fold_without_copies({}, before)._fold(aggregates, before)
        sort_key = build_sort_key(self.order)
        is_first = ~sort_key.eqNullSafe(F.col("_neighbour"))
        aggregated = self._fold({**aggregates, "_neighbour": nearest(sort_key)}, before)
        return aggregated.map(lambda rows: rows.filter(is_first).drop("_neighbour"))

    def _hot_medians(self, value_col: str, weight: Column) -> DataFrame:
        histogram_df = self.hot.groupBy(*self.keys, value_col).agg(
            F.sum(weight).alias("_count")
        )
        histogram_df = stage(histogram_df, "hot-values")
        sliced_df = assign_slices(histogram_df, self.keys, [value_col], self.hot_keys)
        sizes_df = histogram_df.groupBy(*self.keys).agg(
            F.sum("_count").alias("group_size")
        )
        ranked_df = aggregate_across_slices(
            sliced_df, [value_col], self.hot_keys, {"_below": total("_count")}
        )
        count_below = F.coalesce("_below", F.lit(0))
        is_middle = F.col("group_size").between(
            2 * count_below, 2 * (count_below + F.col("_count"))
        )
        middle_df = self._attach(ranked_df, sizes_df).filter(is_middle)
        return middle_df.groupBy(*self.keys, "group_size").agg(
            F.avg(value_col).alias("median")
        )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "inner",
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with at most one row per key."""
    if is_small(lookup_df):
        return _join(rows, F.broadcast(lookup_df), keys, how, null_safe)
    return Groups.of(rows, *keys, like=like).lookup(lookup_df, how, null_safe).rows()


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number by ``order``. A large table is sliced as a single hot key."""
    global_group = Groups.of(rows.withColumn("_all", F.lit(0)), "_all")
    return global_group.in_order(*order).numbered(name).rows().drop("_all")


def narrowed(
    df: DataFrame, key: str, keys_df: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Pre-filter ``df`` for a later join with ``keys_df`` on ``key``.

    If there are few keys and ``df`` is large, a broadcast semi join on the key hashes filters it
    during the scan, so a small batch does not shuffle a large table. Otherwise ``df`` is returned
    unchanged. The keys are counted unless ``at_most`` provides an upper bound.
    """
    if is_small(df):
        return df
    max_keys = min(
        MAX_BROADCAST_KEYS,
        estimate_input_bytes(df) / _TABLE_BYTES_PER_KEY_WORTH_NARROWING,
    )
    hashes_df = keys_df.select(F.xxhash64(key).alias("_wanted")).distinct()
    if at_most is None:
        at_most = (
            row_count
            if (row_count := keys_df.count()) <= max_keys
            else hashes_df.count()
        )
    if at_most > max_keys:
        return df
    return df.join(F.broadcast(hashes_df), F.xxhash64(key) == F.col("_wanted"), "semi")


def stage_narrowed(
    df: DataFrame, key: str, keys_df: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Stage the ``narrowed`` result so consumers share one scan. Unfiltered input is not staged."""
    filtered_df = narrowed(df, key, keys_df, at_most)
    return df if filtered_df is df else stage(filtered_df, "narrowed")


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    if not null_safe:
        return rows.join(lookup_df, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
