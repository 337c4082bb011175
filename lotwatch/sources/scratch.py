"""Intermediate tables in the cluster's shared checkpoint directory.

A staged table survives executor loss, truncates lineage, and gives the planner an exact size for
choosing join strategies. All data is under ``<spark.checkpoint.dir>/lotwatch-<application id>``,
which can be deleted once the application has ended.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lotwatch.sources import files
from lotwatch.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    app_dir = f"lotwatch-{spark.sparkContext.applicationId}"
    return files.join(_get_scratch_root(spark), app_dir, f"{label}-{uuid.uuid4().hex}")


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to a scratch table that later steps can reuse without recomputation."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


def stage_with_metrics(
    rows: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage ``rows`` and collect named aggregate metrics in the same scan."""
    observation = Observation()
    return stage(rows.observe(observation, *metrics), label), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a block. Leaves no files, and lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotwatch-"))
    return sc.getCheckpointDir()
