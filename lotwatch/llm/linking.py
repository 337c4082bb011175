"""Verify Jaccard similarity join candidates exactly, without materializing candidate pairs.

Candidates are grouped by leader. Each task compares a bounded tile of texts with a single matrix
multiplication and returns only a spanning forest of the resulting similarity edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.llm.arrays import RaggedArray
from lotwatch.llm.frames import stage
from lotwatch.llm.segments import PartitionScheme
from lotwatch.llm.texts import TextBatch, pad_for_shingles
from lotwatch.operators.graph import connected_components
from lotwatch.skew import broadcast_if_small

_EDGE_SCHEMA = "high long, low long"
#: Approximate maximum texts per slice, enforced by giving short texts a minimum weight.
_TEXTS_PER_SLICE = 768
_MATRIX_CELLS = 1 << 22
_EDGES_PER_TASK = 1_000_000


def find_similarity_components(
    candidates: DataFrame,
    texts: DataFrame,
    known_edges: DataFrame,
    scheme: PartitionScheme,
    shingles_per_slice: int,
) -> DataFrame:
    """Return ``node`` and ``component`` for similar texts, omitting each component's minimum id.

    ``candidates`` has the columns ``leader`` (group key), ``doc_id``, ``size`` (shingle count) and
    ``asks`` (whether the document is a probe). Only pairs that share a group and include at least
    one probe need to be compared.

    Large groups are split into slices. The first pass compares the documents in each slice with
    each other and with the leader, which connects a cluster of near-duplicates in linear time. The
    second pass compares across slices, only for documents outside the group's largest component.
    """
    weight = F.greatest(F.col("size") / shingles_per_slice, F.lit(1 / _TEXTS_PER_SLICE))
    members = candidates.withColumn("weight", weight)
    sliced = _assign_slices(members, "leader")
    leaders = sliced.select("leader", "slice", F.col("leader").alias("doc_id"))
    assignments = sliced.select(*leaders.columns).union(leaders).distinct()
    edges = _verify_candidates(
        _collect_members(assignments, texts, "leader", "slice"), scheme
    )
    components = _find_components(edges.union(known_edges))

    large_groups = sliced.filter(F.col("slices") > 1).drop("slice", "slices")
    if large_groups.isEmpty():
        return components
    cross_slice_edges = _verify_candidates(
        _build_cross_slice_tiles(_with_core_flag(large_groups, components), texts),
        scheme,
    )
    return _find_components(components.toDF("high", "low").union(cross_slice_edges))


def exact_shingles(texts: TextBatch, width: int) -> RaggedArray:
    """Return each text's distinct shingle ids, dictionary-encoded to avoid hash collisions."""
    words = texts.words()
    bounds = np.append(np.column_stack([words.starts, words.ends]), len(texts.data))
    words_and_gaps = RaggedArray(
        np.frombuffer(texts.data.lower(), np.uint8), bounds
    ).to_binary()
    word_ids = (
        _dictionary_encode(words_and_gaps.take(2 * np.arange(len(words.starts)))) + 1
    )
    padded, starts = pad_for_shingles(RaggedArray(word_ids, words.offsets), width)
    ngrams = padded[starts.values[:, None] + np.arange(width)]
    shingles = RaggedArray(
        ngrams.ravel(), np.arange(len(ngrams) + 1) * width
    ).to_binary()
    return RaggedArray(_dictionary_encode(shingles), starts.offsets).distinct()


def pairwise_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Return pairwise intersection sizes for sets of small integers. The diagonal is not valid."""
    is_shared = np.bincount(sets.values) > 1
    shared_mask = is_shared[sets.values]
    rows = sets.rows[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[sets.values[shared_mask]]
    num_shared = int(is_shared.sum())
    chunk_size = _MATRIX_CELLS // len(sets)
    counts = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Contract edges to a 2 x N array mapping each non-root id to its component's minimum id."""
    ids, edges = np.unique([src, dst], return_inverse=True)
    parents = np.arange(len(ids))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.array([ids, ids[parents]])[:, ids != ids[parents]]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _verify_candidates(tiles: DataFrame, scheme: PartitionScheme) -> DataFrame:
    numerator, denominator = scheme.threshold.as_integer_ratio()

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((2, 0), np.int64)]
            for tile in batch["members"]:
                ids, texts = (
                    pc.struct_field(tile.values, name) for name in ("doc_id", "text")
                )
                sets = exact_shingles(TextBatch(texts), scheme.shingle_words)
                scaled = pairwise_intersection_sizes(sets) * np.int64(
                    denominator + numerator
                )
                scaled -= numerator * sets.sizes
                similar_pairs = np.nonzero(
                    np.triu(scaled >= numerator * sets.sizes[:, None], 1)
                )
                edges.append(
                    contract_to_stars(*ids.to_numpy()[np.array(similar_pairs)])
                )
            yield pa.record_batch(list(np.hstack(edges)), names=["high", "low"])

    return stage(tiles.select("members").mapInArrow(find_edges, _EDGE_SCHEMA), "links")


def _find_components(edges: DataFrame) -> DataFrame:
    """Find connected components, contracting each partition first to reduce global iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [np.empty((2, 0), np.int64), *(batch.columns for batch in batches)]
        )
        yield pa.record_batch(
            list(contract_to_stars(*endpoints)), names=["high", "low"]
        )

    partitioned = edges.repartition(edges.count() // _EDGES_PER_TASK + 1)
    return connected_components(
        stage(partitioned.mapInArrow(contract_partition, _EDGE_SCHEMA), "stars")
    )


def _assign_slices(members: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``slices`` (the group's total weight, rounded up) and a hash-assigned ``slice`` index."""
    slice_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.sum("weight")).alias("slices")
    )
    large_groups = stage(slice_counts.filter(F.col("slices") > 1), "slice-counts")
    with_counts = members.join(
        broadcast_if_small(large_groups), list(group_cols), "left"
    ).fillna({"slices": 1})
    return with_counts.withColumn(
        "slice", F.pmod(F.xxhash64("leader", "doc_id"), F.col("slices"))
    )


def _collect_members(assignments: DataFrame, texts: DataFrame, *key: str) -> DataFrame:
    with_text = assignments.select(*key, "doc_id").join(
        texts.select("doc_id", "text"), "doc_id"
    )
    members = F.collect_list(F.struct("doc_id", "text")).alias("members")
    return with_text.repartition(*key).groupBy(*key).agg(members)


def _with_core_flag(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``core`` flag marking members of each candidate group's largest component."""
    labels = broadcast_if_small(components.toDF("doc_id", "component"))
    labelled = members.join(labels, "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    component_sizes = labelled.groupBy("leader", "component").count()
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    core_components = stage(component_sizes.groupBy("leader").agg(largest), "cores")
    is_core = F.col("component") == F.col("largest")
    return labelled.join(broadcast_if_small(core_components), "leader").withColumn(
        "core", is_core
    )


def _build_cross_slice_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Build a tile for each pair of slices in a group that could still yield a new edge."""
    sliced = _assign_slices(members, "leader", "core", "asks")
    sliced = sliced.withColumn("place", F.struct("core", "asks", "slice"))
    slices = stage(_collect_members(sliced, texts, "leader", "place"), "slices")
    left, right = (
        slices.toDF("leader", name, f"in_{name}") for name in ("one", "other")
    )
    pair_filter = (
        "one <= other AND (one.asks OR other.asks) AND NOT (one.core AND other.core)"
    )
    slice_pairs = (
        left.drop("in_one").join(right.drop("in_other"), "leader").filter(pair_filter)
    )
    slice_pairs = stage(slice_pairs, "meetings")
    tiles = slice_pairs.join(left, ["leader", "one"]).join(right, ["leader", "other"])
    return tiles.selectExpr(
        "IF(one = other, in_one, concat(in_one, in_other)) AS members"
    )
