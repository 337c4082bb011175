"""Streaming Parquet file sources, either live or replayed from a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lotwatch.sources import files
from lotwatch.sources.scratch import new_scratch_path

StreamJob = Callable[[DataFrame], DataStreamWriter]

BATCH_BYTES = 16 << 30


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files discovered recursively under ``path``, oldest first.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file. Remaining files are
    deferred to later batches.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.schema(schema).parquet(path)


def replay(
    df: DataFrame,
    schema: StructType,
    order_col: str,
    job: StreamJob,
    batches_per_run: Sequence[int] = (2, 1),
) -> None:
    """Replay stored rows through a streaming job as micro-batches in ascending ``order_col``.

    ``batches_per_run`` gives the number of micro-batches in each run. Between runs, the job is
    stopped, rebuilt and restarted from its persisted state.
    """
    spark = df.sparkSession
    total_batches = sum(batches_per_run)
    staging_dir = new_scratch_path(spark, "deliveries")
    input_dir = new_scratch_path(spark, "inbox")
    bounds = df.agg(
        F.percentile_approx(
            order_col, [i / total_batches for i in range(total_batches)], 100
        )
    ).scalar()
    batch_col = sum(
        [(F.col(order_col) > bounds[i]).cast("int") for i in range(1, total_batches)],
        F.lit(0),
    )
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        staging_dir
    )
    files.make_folder(spark, input_dir)

    batch_offset = 0
    for num_batches in batches_per_run:
        query = job(read_parquet_stream(spark, input_dir, schema)).start()
        try:
            for batch_index in range(batch_offset, batch_offset + num_batches):
                partition_dir = files.join(staging_dir, f"delivery={batch_index}")
                if files.exists(spark, partition_dir):
                    files.rename(
                        spark, partition_dir, files.join(input_dir, str(batch_index))
                    )
                    query.processAllAvailable()
        finally:
            query.stop()
        batch_offset += num_batches
