"""Range-partition hot-key rows into slices and compute running aggregates across them.

Each slice is a separate window partition. Contributions from other slices come from one summary
row per slice, which is aggregated map-side and joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from lotwatch.skew.folds import WindowAggregate
from lotwatch.skew.hot_keys import HotKeys

#: Caps the sample used to choose slice boundaries. Beyond this limit, slices get larger instead.
MAX_CUTS = 20_000

SLICE_COLUMNS = ("_slice", "_group")

_DRAWS_PER_CUT = 8
#: Integers below this magnitude are represented exactly as doubles.
_EXACT_AS_DOUBLE = 2.0**53


def build_sort_key(order: Sequence[str]) -> Column:
    """Combine the order columns into a single sort key."""
    return F.struct(*order) if len(order) > 1 else F.col(order[0])


def build_one_sided_window(
    keys: Sequence[str], order: Sequence[str], before: bool
) -> WindowSpec:
    """Build a window over all preceding or all following rows with the same key.

    Following rows use a reversed sort, because Spark evaluates a growing frame incrementally but
    recomputes a shrinking one.
    """
    direction = F.asc if before else F.desc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def assign_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot_keys: HotKeys,
    copies: bool = False,
) -> DataFrame:
    """Add ``SLICE_COLUMNS``, with ``_slice`` non-decreasing in ``order`` (numeric or date columns).

    Boundaries are sample quantiles, so slices are balanced for any distribution. A value of the
    first order column that is frequent enough to fill a slice is split further by the second.
    Duplicates cannot be split, so with ``copies``, rows are deduplicated first if one row's
    duplicates would fill a slice. Boundaries are constants in the plan, which keeps slice
    assignment deterministic across task retries.
    """
    first_col = _as_double(rows, order[0])
    second_col = _as_double(rows, order[1]) if len(order) > 1 else F.lit(0.0)
    samples_per_slice = min(_DRAWS_PER_CUT, hot_keys.slice_rows)
    sample = (
        rows.select(first_col.alias("first"), second_col.alias("second"))
        .sample(samples_per_slice / hot_keys.slice_rows, seed=0)
        .orderBy(F.rand(1))
        .limit(MAX_CUTS * samples_per_slice)
        .groupBy("first", "second")
        .count()
        .toArrow()
    )
    pair_counts = sample["count"].to_numpy()
    first_values, second_values = (
        np.sort(np.repeat(sample[name].to_numpy(), pair_counts))
        for name in ("first", "second")
    )
    if copies and (pair_counts >= _DRAWS_PER_CUT).any():
        rows = rows.distinct()

    values, counts = np.unique(first_values, return_counts=True)
    hot_values = values[
        (counts >= samples_per_slice) & (abs(values) < _EXACT_AS_DOUBLE)
    ]
    boundaries = np.concatenate(
        [
            first_values[::samples_per_slice],
            hot_values,
            np.nextafter(hot_values, np.inf),
        ]
    )
    rows = _with_bucket(rows, "_slice", first_col, boundaries)
    if len(order) > 1 and hot_values.size:
        subslice = F.when(
            first_col.isin(hot_values.tolist()), F.col("_part")
        ).otherwise(0)
        rows = _with_bucket(
            rows, "_part", second_col, second_values[::samples_per_slice]
        )
        rows = rows.withColumn("_slice", F.shiftleft("_slice", 32) + subslice).drop(
            "_part"
        )
    # Struct equality is null-safe for fields, so null keys still match in the joins.
    return rows.withColumn("_group", F.struct(*keys))


def aggregate_across_slices(
    sliced_df: DataFrame,
    order: Sequence[str],
    hot_keys: HotKeys,
    aggregates: Mapping[str, WindowAggregate],
    before: bool = True,
) -> DataFrame:
    """Add each aggregate over all preceding or all following rows of the key, across slices."""

    def select_nearest(values: Column) -> Column:
        select_by = F.max_by if before else F.min_by
        return select_by(values, F.when(values.isNotNull(), build_sort_key(order)))

    summary_df = sliced_df.groupBy(*SLICE_COLUMNS).agg(
        *[
            agg.whole(agg.value, select_nearest).alias(f"_far_{name}")
            for name, agg in aggregates.items()
        ]
    )
    cross_slice_window = build_one_sided_window(["_group"], ["_slice"], before)
    cross_slice_exprs = {
        f"_far_{name}": agg.running(F.col(f"_far_{name}")).over(cross_slice_window)
        for name, agg in aggregates.items()
    }
    slice_window = build_one_sided_window(SLICE_COLUMNS, order, before)
    result_exprs = {
        name: agg.combine(
            agg.running(agg.value).over(slice_window), F.col(f"_far_{name}")
        )
        for name, agg in aggregates.items()
    }
    # Set the partition count explicitly. Rows with the same key compress so well that AQE, which
    # sizes partitions by bytes, would coalesce the slices back into a single task.
    repartitioned_df = sliced_df.repartition(hot_keys.partitions, *SLICE_COLUMNS)
    joined_df = repartitioned_df.join(
        summary_df.withColumns(cross_slice_exprs), list(SLICE_COLUMNS), "left"
    )
    return joined_df.withColumns(result_exprs).drop(*cross_slice_exprs)


def _as_double(rows: DataFrame, name: str) -> Column:
    value = (
        F.unix_date(name) if rows.schema[name].dataType == DateType() else F.col(name)
    )
    # Adding 0 normalizes -0.0 to 0.0: they sort as equal, but a bucket boundary would split them.
    return value.cast("double") + 0.0


def _with_bucket(
    rows: DataFrame, name: str, value: Column, boundaries: np.ndarray
) -> DataFrame:
    splits = np.unique(boundaries[np.isfinite(boundaries)]).tolist() or [0.0]
    bucketizer = Bucketizer(
        splits=[-np.inf, *splits, np.inf],
        inputCol="_value",
        outputCol=name,
        handleInvalid="keep",
    )
    bucketed_df = bucketizer.transform(rows.withColumn("_value", value)).drop("_value")
    return bucketed_df.withColumn(name, F.col(name).cast("long"))
