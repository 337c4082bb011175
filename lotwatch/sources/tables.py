"""Read and write Parquet tables and estimate input sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotwatch.sources import files
from lotwatch.sources.schemas import INPUT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet data with ``schema``, preserving its order even for partition columns."""
    df = spark.read.schema(schema).parquet(*paths)
    return df if df.columns == schema.names else df.select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, INPUT_TABLES[name], table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total stored size of the sources of ``df`` without running a job.

    Spark reports the maximum possible size for a source without statistics.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
