"""Find forest roots and connected components in a logarithmic number of iterations.

Each iteration is staged in shared storage to truncate lineage, so query plans stay small and
losing an executor requires recomputing only one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.skew import lookup
from lotwatch.sources.scratch import stage


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and depth (``steps``) of each forest ``node`` that has a ``parent``.

    Uses pointer jumping, which doubles the distance covered in each iteration. Resolved nodes are
    written once and then used only for lookups.
    """
    pending = parents.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("steps"),
        F.lit(False).alias("arrived"),
    )
    resolved: list[DataFrame] = []
    while True:
        next_hops = reduce(DataFrame.union, resolved, pending).select(
            F.col("node").alias("root"),
            F.struct("root", "steps", "arrived").alias("onward"),
        )
        pointers = lookup(pending, next_hops, "root", how="left").select(
            "node",
            F.coalesce("onward.root", "root").alias("root"),
            (F.col("steps") + F.coalesce("onward.steps", F.lit(0))).alias("steps"),
            F.coalesce("onward.arrived", F.lit(True)).alias("arrived"),
        )
        pointers = stage(pointers, "pointers")
        resolved.append(pointers.filter("arrived"))
        pending = pointers.filter("NOT arrived")
        if pending.isEmpty():
            return reduce(DataFrame.union, resolved).drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``.

    Edges run from ``high`` to ``low``. The minimum nodes themselves are omitted from the result.
    Each node is linked to its smallest neighbour, the resulting trees are contracted to their
    roots, and the contracted graph is solved recursively.
    """
    parents = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("parent")
    )
    trees = find_roots(stage(parents, "hooks")).select(
        "node", F.col("root").alias("component")
    )
    contracted_edges = (
        relabel(relabel(edges, "high", trees), "low", trees, like=edges)
        .filter(F.col("high") != F.col("low"))
        .select(
            F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")
        )
    )
    remaining_edges = stage(contracted_edges.distinct(), "edges")
    if remaining_edges.isEmpty():
        return trees
    components = connected_components(remaining_edges)
    return stage(
        relabel(trees, "component", components).unionByName(components), "components"
    )


def relabel(
    df: DataFrame, node_col: str, components: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace node IDs in ``node_col`` with component IDs, leaving unmatched nodes unchanged."""
    labels = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined = lookup(df, labels, node_col, how="left", like=like)
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )
