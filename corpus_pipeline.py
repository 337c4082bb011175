"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the previous
stage's materialized output, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.frames import stage
from lotwatch.llm.jaccard import drop_near_duplicates
from lotwatch.llm.packing import pack_documents
from lotwatch.llm.passages import remove_repeated_passages
from lotwatch.llm.pii import redact
from lotwatch.llm.quality import QualityClassifier
from lotwatch.llm.queries import SEPARATOR_ID, TOKENIZER_FILE, read
from lotwatch.llm.vocabulary import tokenizer_file
from lotwatch.session import build_session


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``sf_dir`` labels. Null text counts as empty."""
    classifier = QualityClassifier.fit(docs, read(spark, sf_dir, "labels"))
    return docs.filter(classifier.chance_of_good("text") >= 0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster.

    Documents match at a Jaccard threshold of 0.8 on five-word shingles. All blank texts are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents left blank as a result."""
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    remaining = deduped.filter(
        (F.col("removed_words") == 0) | F.col("text").rlike(r"\S")
    )
    updated = remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return _update_char_count(updated.select("row.*"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with entity type placeholders, preserving all rows and null values."""
    return _update_char_count(docs.withColumn("text", redact("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack chunks of related texts into 2048-token sequences."""
    return pack_documents(docs, tokenizer_file(TOKENIZER_FILE), SEPARATOR_ID)


STAGES = [
    ("quality", keep_good_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    char_count = F.length("text").cast("long")
    return docs.withColumn("n_chars", char_count) if "n_chars" in docs.columns else docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
