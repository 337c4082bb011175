"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Whether a shingle is sampled depends only on its hash. As a result, unlike with a fixed-size sketch,
a fingerprint grows with its text, a collection's fingerprint is the union of its documents'
fingerprints, and a short text can be searched for in a very long one. Implemented entirely in
native Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import ColumnOrName, to_column

_HASH_RANGE = 1 << 63


def fingerprint(
    text: ColumnOrName, fraction: float = 1 / 8, shingle_words: int = 5
) -> Column:
    """Return the distinct sampled hashes of the full text's word shingles, in ascending order.

    Words are split on ASCII whitespace and compared exactly. A text shorter than one shingle is
    treated as a single shingle. A null or blank text has an empty fingerprint, and a short text
    may too. Fingerprints can be compared or merged only if built with the same parameters.
    """
    if not 0 < fraction <= 1 or shingle_words < 1:
        raise ValueError("fraction must be in (0, 1] and shingle_words at least 1")
    max_hash = int(fraction * _HASH_RANGE) - 1

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: _hash(F.slice(words, start, shingle_words))
        )
        return F.when(F.size(words) > 0, hashes).otherwise(
            F.array().cast("array<long>")
        )

    words = F.regexp_extract_all(to_column(text).cast("string"), F.lit(r"\S+"), 0)
    hashes = _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_shingles
    )
    return F.sort_array(F.array_distinct(F.filter(hashes, lambda x: x <= max_hash)))


def merge(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the union of two fingerprints, or null if either is null."""
    return F.sort_array(F.array_union(first, second))


def estimate_jaccard(
    first: ColumnOrName, second: ColumnOrName, same_text: Column | bool = True
) -> Column:
    """Estimate the Jaccard similarity of two texts from their fingerprints.

    If both fingerprints are empty, which is common for short texts, the result is 1 where
    ``same_text`` is true and 0 otherwise. Pass an equality check on the texts or their hashes to
    distinguish different short texts from duplicates.
    """
    union_size = F.size(F.array_union(first, second))
    similarity_if_empty = F.when(F.lit(same_text), 1.0).otherwise(0.0)
    intersection_size = F.size(F.array_intersect(first, second))
    return F.when(union_size == 0, similarity_if_empty).otherwise(
        intersection_size / union_size
    )


def containment(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Estimate the fraction of ``part``'s shingles found in ``whole``; null for empty ``part``."""
    return F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))


def to_hex_string(hashes: ColumnOrName) -> Column:
    """Format a fingerprint as comma-separated hexadecimal values."""
    return F.array_join(F.transform(hashes, lambda x: F.hex(x)), ",")


def merge_fingerprints(fingerprints_df: DataFrame, *group_cols: str) -> DataFrame:
    """Merge the ``fingerprint`` column across a table or per group, into one row per ``hash``.

    A collection's fingerprint is unbounded, so it is never aggregated into a single value.
    """
    return fingerprints_df.select(
        *group_cols, F.explode("fingerprint").alias("hash")
    ).distinct()


def containment_in_collection(
    fingerprints_df: DataFrame, merged_df: DataFrame
) -> DataFrame:
    """Estimate each ``doc_id``'s ``containment`` in a collection merged by ``merge_fingerprints``.

    Rows with the same id are treated as one text. An empty fingerprint yields null.
    """
    known_hashes_df = merged_df.select("hash", F.lit(True).alias("known")).distinct()
    return (
        fingerprints_df.select("doc_id", F.explode_outer("fingerprint").alias("hash"))
        .distinct()
        .join(known_hashes_df, "hash", "left")
        .groupBy("doc_id")
        .agg(F.try_divide(F.count("known"), F.count("hash")).alias("containment"))
    )


def _hash(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 1)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise recompute ``value`` for every element when it is used inside a lambda.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
