"""An exact Jaccard self-join on word shingles, using the pigeonhole scheme in ``segments``.

1. Link texts with identical shingle sets, and keep one canonical text per set.
2. Index the segment subsets of all texts. Most texts have enough unique subsets to rule out any
   match, and are pruned.
3. Also index the one-deletion neighbourhoods of the remaining candidates. Each candidate allocates
   its probes to the shortest posting lists, which avoids boilerplate.
4. Merge the probed lists by their minimum ``doc_id``; ``linking`` verifies them against the words.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.llm.arrays import RaggedArray
from lotwatch.llm.frames import (
    add_lookup_columns,
    document_keys,
    select_texts_with_id,
    map_texts,
    stage,
)
from lotwatch.llm.linking import find_similarity_components
from lotwatch.llm.segments import BAND_UPPER_BOUNDS, PartitionScheme
from lotwatch.llm.texts import TextBatch
from lotwatch.skew import broadcast_if_small, narrowed

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_POSTING_LIST_KEYS = ["signature", "shortened"]


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    slice_shingles: int = 1 << 18,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. A text's set consists of its
    distinct shingles, or its whole word sequence if that is shorter than one shingle. Two texts are
    linked if their Jaccard similarity is at least ``threshold``. No link is missed, regardless of
    group size; ``slice_shingles`` only controls how much of a group each task compares.

    A null or blank text has an empty set and matches nothing. Duplicate rows get identical results,
    and different texts with the same id are connected through that id. Rows with no id get nulls.
    """
    if not 0.001 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be from 0.001 to 1 and shingle_words at least 1"
        )
    scheme = PartitionScheme(
        shingle_words, Fraction(threshold).limit_denominator(10_000)
    )
    texts_df = select_texts_with_id(documents).withColumns(document_keys())
    sets_df = _profile_shingle_sets(texts_df, scheme)
    profiles_df = _with_canonical_ids(sets_df)
    candidates_df = _find_candidates(texts_df, profiles_df, scheme)
    neighbourhoods_df = _build_neighbourhoods(
        _build_inverted_index(candidates_df, scheme), scheme
    )
    duplicates_df = profiles_df.filter("original < doc_id").select("doc_id", "original")
    components_df = find_similarity_components(
        neighbourhoods_df, candidates_df, duplicates_df, scheme, slice_shingles
    )

    labels_df = broadcast_if_small(components_df.toDF("doc_id", "component"))
    component = F.coalesce("component", "doc_id").alias("component")
    results_df = sets_df.join(labels_df, "doc_id", "left").select(
        *_DOCUMENT_KEYS, "size", component
    )

    def build_columns(result: Column) -> dict[str, Column]:
        return {"n_shingles": result["size"], "component_id": result["component"]}

    return add_lookup_columns(
        documents,
        stage(results_df.distinct(), "components"),
        document_keys(),
        build_columns,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate each component to one row with its minimum id. Rows with a null id are kept."""
    labelled_df = jaccard_components(
        select_texts_with_id(documents), shingle_words, threshold
    )
    canonical_df = (
        labelled_df.filter(F.col("doc_id") == F.col("component_id"))
        .groupBy("doc_id")
        .count()
    )
    canonical_df = stage(canonical_df, "kept-documents")

    def filter_by_ids(ids_df: DataFrame) -> DataFrame:
        return documents.join(
            broadcast_if_small(ids_df.select("doc_id")), "doc_id", "semi"
        )

    deduped_df = documents.filter("doc_id IS NULL").unionByName(
        filter_by_ids(canonical_df.filter("count = 1"))
    )
    duplicate_ids_df = canonical_df.filter("count > 1")
    if duplicate_ids_df.isEmpty():
        return deduped_df
    first_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    return deduped_df.unionByName(
        filter_by_ids(duplicate_ids_df).groupBy("doc_id").agg(first_row).select("row.*")
    )


def _profile_shingle_sets(texts_df: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Compute each shingle set's ``size``, ``digest`` and required probe steps per band."""

    def profile_batch(batch: TextBatch, rows: pa.RecordBatch) -> dict:
        sets = scheme.sets(batch)
        bands = scheme.bands(sets.sizes)
        size = sets.sizes[bands.rows]
        max_match_size = np.minimum(
            scheme.largest_partner(size), BAND_UPPER_BOUNDS[bands.values]
        )
        return {
            **{name: rows[name] for name in _DOCUMENT_KEYS},
            "size": sets.sizes,
            "digest": [xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))],
            "band": bands.to_lists(),
            "needed": RaggedArray(
                scheme.steps_needed(size, max_match_size), bands.offsets
            ).to_lists(),
        }

    base_schema = "doc_id long, text_hash long, size long, digest binary"
    profiles_df = map_texts(
        texts_df, profile_batch, f"{base_schema}, band array<long>, needed array<long>"
    )
    return stage(profiles_df, "shingle-sets")


def _with_canonical_ids(sets_df: DataFrame) -> DataFrame:
    """Add ``original``, the minimum ``doc_id`` among texts with an identical shingle set."""
    duplicate_sets_df = (
        sets_df.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter("original < last")
    )
    canonical_df = broadcast_if_small(
        stage(duplicate_sets_df.drop("last"), "equal-sets")
    )
    labelled_df = sets_df.join(canonical_df, "digest", "left")
    return labelled_df.withColumn("original", F.coalesce("original", "doc_id"))


def _find_candidates(
    texts_df: DataFrame, profiles_df: DataFrame, scheme: PartitionScheme
) -> DataFrame:
    """Return the canonical texts that may have a match, with their candidate ``bands``."""

    def compute_signatures(batch: TextBatch, rows: pa.RecordBatch) -> dict:
        sets = scheme.sets(batch)
        signatures = scheme.signatures(sets, scheme.bands(sets.sizes))
        doc_ids = rows["doc_id"].to_numpy()[signatures.row]
        return {
            "signature": signatures.signature,
            "doc_id": doc_ids,
            "band": signatures.band,
        }

    unique_counts_df = (
        map_texts(
            texts_df.drop("text_hash"),
            compute_signatures,
            "signature long, doc_id long, band long",
        )
        .groupBy("signature")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("band").alias("band"),
            F.count("*").alias("n"),
        )
        .filter("n = 1")
        .groupBy("doc_id", "band")
        .agg(F.count("*").alias("private"))
    )
    candidate_bands_df = (
        profiles_df.select("doc_id", F.inline(F.arrays_zip("band", "needed")))
        .groupBy("doc_id", "band")
        .agg(F.max("needed").alias("needed"), F.count("*").alias("rows"))
        .join(unique_counts_df, ["doc_id", "band"], "left")
        .filter("rows > 1 OR coalesce(private, 0) < needed")
        .groupBy("doc_id")
        .agg(F.collect_list("band").alias("bands"))
    )
    canonical_df = (
        profiles_df.filter("doc_id = original AND size > 0")
        .select(*_DOCUMENT_KEYS)
        .distinct()
    )
    ids_df = stage(canonical_df.join(candidate_bands_df, "doc_id"), "contender-ids")
    candidates_df = narrowed(texts_df, "doc_id", ids_df).join(
        broadcast_if_small(ids_df), _DOCUMENT_KEYS
    )
    return stage(candidates_df.dropDuplicates(_DOCUMENT_KEYS), "contenders")


def _build_inverted_index(
    candidates_df: DataFrame, scheme: PartitionScheme
) -> DataFrame:
    """Index the full and ``shortened`` subsets that have a match, with both posting list lengths.

    Two shortened (one-deletion) subsets never need to match each other, so a shortened subset is
    kept only if it equals a full one.
    """

    def build_postings(shortened: bool) -> DataFrame:
        def compute_signatures(batch: TextBatch, rows: pa.RecordBatch) -> dict:
            sets = scheme.sets(batch)
            signatures = scheme.signatures(
                sets, RaggedArray.from_lists(rows["bands"]), shortened
            )
            is_own_band = (
                np.searchsorted(BAND_UPPER_BOUNDS, sets.sizes)[signatures.row]
                == signatures.band
            )
            return {
                "signature": signatures.signature,
                "doc_id": rows["doc_id"].to_numpy()[signatures.row],
                "size": sets.sizes[signatures.row],
                "segment": pa.array(signatures.segment, mask=~is_own_band),
            }

        schema = "signature long, doc_id long, size long, segment long"
        return map_texts(candidates_df, compute_signatures, schema).withColumn(
            "shortened", F.lit(shortened)
        )

    full_df = stage(build_postings(shortened=False), "subsets")
    signatures_df = stage(full_df.select("signature").distinct(), "signatures").hint(
        "shuffle_hash"
    )
    postings_df = full_df.union(
        stage(
            build_postings(shortened=True).join(signatures_df, "signature", "semi"),
            "deletions",
        )
    )
    list_stats_df = postings_df.groupBy("signature").agg(
        F.count_if(~F.col("shortened")).alias("n_whole"),
        F.count_if("shortened").alias("n_shortened"),
        F.min("doc_id").alias("leader"),
    )
    list_stats_df = stage(
        list_stats_df.filter("n_whole + n_shortened > 1"), "list-lengths"
    )
    return stage(
        postings_df.join(list_stats_df.hint("shuffle_hash"), "signature"), "index"
    )


def _build_neighbourhoods(index_df: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Return, per ``leader``, the documents that probe its posting lists or are on a probed list."""
    probes_df = stage(_allocate_probes(index_df, scheme), "asked-lists")
    probed_lists_df = stage(
        probes_df.select(*_POSTING_LIST_KEYS).distinct(), "distinct-lists"
    )
    postings_df = index_df.join(
        probed_lists_df.hint("shuffle_hash"), _POSTING_LIST_KEYS, "semi"
    )
    member_cols = ["leader", "doc_id", "size"]
    members_df = probes_df.select(*member_cols, F.lit(True).alias("asks"))
    members_df = members_df.union(postings_df.select(*member_cols, F.lit(False)))
    return stage(
        members_df.groupBy(*member_cols).agg(F.max("asks").alias("asks")),
        "neighbourhoods",
    )


def _allocate_probes(index_df: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """Select the posting lists each document probes in its own band, skipping its costliest steps.

    A step's cost is the total length of its posting lists and those of the segment's previous step.
    Zero-cost steps are always taken, so they need no rows.
    """

    def make_probe(step: int, shortened: bool, cost: Column) -> Column:
        fields = {"step": F.lit(step), "shortened": F.lit(shortened), "cost": cost}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    full_probes = F.array(
        make_probe(1, False, F.col("n_whole") - 1),
        make_probe(2, True, F.col("n_shortened")),
    )
    shortened_probes = F.array(make_probe(2, False, F.col("n_whole")))
    probes = F.when(F.col("shortened"), shortened_probes).otherwise(full_probes)
    doc_cols = ["doc_id", "size"]
    cumulative_window = Window.partitionBy(*doc_cols, "segment").orderBy("step")
    cost_rank_window = Window.partitionBy(*doc_cols).orderBy(
        *map(F.desc, ["total", "segment", "step"])
    )
    return (
        index_df.filter(F.col("segment").isNotNull())
        .repartition(*doc_cols)
        .select(*doc_cols, "segment", "signature", "leader", F.inline(probes))
        .withColumn("total", F.sum("cost").over(cumulative_window))
        .filter(F.col("total") > 0)
        .withColumn("rank", F.dense_rank().over(cost_rank_window))
        .filter(
            (F.col("rank") > scheme.spare_steps(F.col("size"))) & (F.col("cost") > 0)
        )
        .select(*doc_cols, *_POSTING_LIST_KEYS, "leader")
    )
