"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwatch.llm.bpe import ByteBpe, token_count
from lotwatch.llm.jaccard import jaccard_components
from lotwatch.llm.packing import pack_documents
from lotwatch.llm.passages import remove_repeated_passages
from lotwatch.llm.pii import PATTERN_KINDS, detect_pii_spans
from lotwatch.llm.quality import QualityClassifier
from lotwatch.llm.top_k import quantize, top_k_inner_products
from lotwatch.llm.toxicity import SeverityModel
from lotwatch.llm.vocabulary import tokenizer_file
from lotwatch.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SEPARATOR_ID = 1


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to test the classifiers."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality prose."""
    documents = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    scored = QualityClassifier.fit(documents, labels).score(documents)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    bpe = ByteBpe.from_ranks(tokenizer_file(RANKS_FILE))
    encoded = read(spark, data_dir, "documents").select(
        "doc_id", bpe.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity, from 0 (harmless) to 3, and whether it is toxic."""
    documents = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").filter(~is_held_out())
    model = SeverityModel.fit(
        documents, labels.withColumn("grade", F.col("toxic")), top_grades=3
    )
    is_toxic = (F.col("toxicity") >= 0.5).alias("toxic")
    return model.score(documents).select("doc_id", "severity", "toxicity", is_toxic)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate text in an earlier document."""
    cleaned = remove_repeated_passages(read(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        F.size("passages").cast("long").alias("n_passages"),
        "removed_words",
        F.to_json("passages").alias("passages"),
        "text",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.85 on 4-word shingles."""
    documents = read(spark, data_dir, "documents")
    components = jaccard_components(documents, shingle_words=4, threshold=0.85)
    return components.select("doc_id", "n_shingles", "component_id")


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex spans."""

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    documents = read(spark, data_dir, "documents")
    return documents.select("doc_id", detect_pii_spans("text").alias("spans")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment's position and checksum."""
    documents = read(spark, data_dir, "documents")
    segments = pack_documents(documents, tokenizer_file(TOKENIZER_FILE), SEPARATOR_ID)
    return segments.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )
