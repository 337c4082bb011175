"""Estimate the effect of location on price, controlling for car segment.

The model is ``log price = segment level + location effect``, with a ridge penalty of 1 on the
effects. Eliminating the segment levels leaves one linear system in the effects::

    (diag(listings + 1) - C' diag(1 / segment size) C) effect = excess

``C`` holds car counts by segment and location, and ``excess`` sums each location's log-price
residuals from the segment means. Location is free text with unbounded cardinality, so the vectors
stay distributed. The conjugate gradient solver collects only a few aggregates per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_non_empty
from lotwatch.models.training import (
    MAX_ITERATIONS,
    NotConvergedError,
    get_plausible_cars,
)
from lotwatch.skew import Groups, broadcast_if_small
from lotwatch.sources.schemas import SEGMENT_KEYS
from lotwatch.sources.scratch import cached, stage, stage_with_metrics

_RELATIVE_RESIDUAL = 1e-10
#: A squared residual this small is floating-point noise, e.g. when location has no effect.
_ROUNDING_ERROR = 1e-22


def location_price_effects(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each location's ``listings`` count and ``price_factor``, where 1 is average."""
    cells = (
        get_plausible_cars(cars, prices)
        .filter(all_non_empty("location"))
        .groupBy(*SEGMENT_KEYS, "location")
        .agg(F.count("*").alias("cars"), F.sum("log_price").alias("amount"))
    )
    cells = stage(cells, "location-cells")
    by_location = Groups.of(cells, "location")
    by_segment = Groups.of(cells, *SEGMENT_KEYS)
    with cached(cells) as cached_cells:
        solution = _solve_conjugate_gradient(
            by_location.regroup(cached_cells), by_segment.regroup(cached_cells)
        )
    return solution.select(
        "location", "listings", F.exp("effect").alias("price_factor")
    )


def _solve_conjugate_gradient(by_location: Groups, by_segment: Groups) -> DataFrame:
    """Run conjugate gradient, preconditioned by listing counts, with one job per iteration.

    The effects sum to 0. Centering each search direction to match removes the system's only
    slowly converging mode.
    """
    effect, residual, direction, matvec = map(
        F.col, ["effect", "residual", "direction", "image"]
    )
    preconditioner = F.col("listings") + 1
    initial_state = _sum_segment_residuals(by_segment).withColumnRenamed(
        "excess", "residual"
    )
    mean = F.avg(residual / preconditioner).alias("mean")
    state, metrics = stage_with_metrics(initial_state, "location-effects", mean)
    centered = residual / preconditioner - F.lit(metrics["mean"])
    state = state.withColumns({"effect": F.lit(0.0), "direction": centered})
    tolerance = None
    for _ in range(MAX_ITERATIONS):
        vectors = state.select("location", effect, residual, direction)
        cells = by_location.lookup(broadcast_if_small(vectors)).rows()
        cells = by_segment.regroup(
            cells.withColumn("amount", F.col("cars") * direction)
        )
        location_totals = _sum_segment_residuals(
            cells, "effect", "residual", "direction"
        )
        state, metrics = stage_with_metrics(
            location_totals.withColumn("image", F.col("excess") + direction),
            "location-effects",
            F.sum(residual * residual / preconditioner).alias("error"),
            F.sum(residual * matvec / preconditioner).alias("cross"),
            F.sum(matvec * matvec / preconditioner).alias("square"),
            F.sum(direction * matvec).alias("curvature"),
            mean,
            F.avg(matvec / preconditioner).alias("mean_image"),
        )
        error = metrics["error"] or 0.0
        tolerance = error * _RELATIVE_RESIDUAL**2 if tolerance is None else tolerance
        if not (error > max(tolerance, _ROUNDING_ERROR) and metrics["curvature"] > 0):
            return state
        alpha = error / metrics["curvature"]
        beta = (
            max(
                error - 2 * alpha * metrics["cross"] + alpha**2 * metrics["square"], 0.0
            )
            / error
        )
        centered = (residual - alpha * matvec) / preconditioner - (
            metrics["mean"] - alpha * metrics["mean_image"]
        )
        state = state.withColumns(
            {
                "effect": effect + alpha * direction,
                "residual": residual - alpha * matvec,
                "direction": centered + beta * direction,
            }
        )
    raise NotConvergedError("the location effects")


def _sum_segment_residuals(cells: Groups, *location_cols: str) -> DataFrame:
    """Sum the residuals of ``amount`` from the segment means per location, as ``excess``."""
    with_segment_totals = cells.with_totals(
        segment_amount=F.sum("amount"), segment_cars=F.sum("cars")
    )
    expected = F.col("cars") * F.col("segment_amount") / F.col("segment_cars")
    totals = F.sum("cars").alias("listings"), F.sum(F.col("amount") - expected).alias(
        "excess"
    )
    return with_segment_totals.rows().groupBy("location", *location_cols).agg(*totals)
