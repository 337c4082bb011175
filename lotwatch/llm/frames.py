"""Spark helpers for the corpus operators: Arrow batch UDFs, staging tables and lookup joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from lotwatch.llm.texts import CHUNK_BYTES, TextBatch, iter_chunks
from lotwatch.session import limit_arrow_batch_size
from lotwatch.skew import broadcast_if_small
from lotwatch.sources import scratch

_STAGING_CONF = {
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed partitions in every join, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a table in the shared directory, so that it survives executor loss."""
    limit_arrow_batch_size(df.sparkSession)
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name, None) for name in _STAGING_CONF}
    try:
        for name, value in _STAGING_CONF.items():
            conf.set(name, value)
        return scratch.stage(df, label)
    finally:
        for name, value in original_conf.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from the documents with a non-null id."""
    texts_df = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    return texts_df.where(F.col("doc_id").isNotNull())


def document_keys() -> dict[str, Column]:
    """Return the composite key that identifies a document, even if different texts share an id."""
    return {
        "doc_id": F.col("doc_id"),
        "text_hash": F.xxhash64(F.col("text").cast("string")),
    }


def add_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add ``build_columns(match)``, avoiding ambiguous column names.

    ``match`` is a struct of the ``lookup_df`` row that matches ``join_keys``, or null if none does.
    """
    key_col, match_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "match"))
    # Compute the join keys first, so a text column that the caller drops is never shuffled.
    keyed_df = df.withColumn(
        key_col, F.struct(*(expr.alias(name) for name, expr in join_keys.items()))
    )
    packed_df = broadcast_if_small(lookup_df.select(F.struct("*").alias(match_col)))
    join_conditions = [
        F.col(key_col)[name].eqNullSafe(F.col(match_col)[name]) for name in join_keys
    ]
    joined_df = keyed_df.join(packed_df, join_conditions, "left")
    return joined_df.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )


def make_text_udf(
    func: Callable[..., object], return_type: str, portion_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func(texts, *other_columns)``, which returns a value per text."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_texts(*columns: pa.Array) -> pa.Array:
        texts, *other_columns = columns
        results = (
            func(
                TextBatch(texts[row_slice]),
                *(column[row_slice] for column in other_columns),
            )
            for row_slice in iter_chunks(texts, portion_bytes)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return F.arrow_udf(process_texts, spark_type)


def map_texts(
    df: DataFrame,
    func: Callable[
        [TextBatch, pa.RecordBatch], Mapping[str, np.ndarray | pa.Array | list]
    ],
    output_schema: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func(texts, rows)``, which returns columns by name, to each chunk of ``df``."""
    return flat_map_texts(df, lambda *args: [func(*args)], output_schema, portion_bytes)


def flat_map_texts(
    df: DataFrame,
    func: Callable[[TextBatch, pa.RecordBatch], Iterable[Mapping]],
    output_schema: str,
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_texts``, but ``func`` yields batches, for output far larger than the input."""
    schema = DataType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunks(batch["text"], portion_bytes):
                chunk = batch[row_slice]
                for columns in func(TextBatch(chunk["text"]), chunk):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)
