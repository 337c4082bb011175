"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Join each seed only to its first occurrence in the corpus, so the number of matches is linear
   rather than quadratic in the number of documents that share a passage.
2. Seeds are dense enough that a passage shares several with its source, wherever the edits fall.
   In regions with that many matches, chain the matches per source, even if a source has only one.
3. Use text outlines to filter out spurious matches, which account for most short chains. Align the
   remaining chains against an excerpt of their source to get the exact passage boundaries.
   If an alignment reaches the edge of its excerpt, retry it against the full source.
4. A passage's seeds may all first occur in documents that contain only fragments of it, so match
   the remaining text again by spans: seed pairs one passage length apart, too long for a fragment.
   Align each span against the first document that contains it. If that does not remove the span,
   fall back to every earlier document that contains it and passes the outline filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lotwatch.llm.arrays import RaggedArray, mix64, sizes_to_offsets, concat_ranges
from lotwatch.llm.chaining import (
    MAX_GAP,
    Match,
    align,
    find_best_passages,
    chains,
    may_contain_passage,
    max_passage_edits,
)
from lotwatch.llm.frames import (
    add_lookup_columns,
    document_keys,
    flat_map_texts,
    select_texts_with_id,
    map_texts,
    stage,
    make_text_udf,
)
from lotwatch.llm.holders import shared_spans, find_span_anchors
from lotwatch.llm.outlines import TOLERANCE, may_contain_passages, outline
from lotwatch.llm.parcels import SHUFFLE_BLOCK_SCHEMA, map_buckets, to_shuffle_blocks
from lotwatch.llm.seeds import (
    max_score_gains,
    find_seeds,
    merge_spans,
    may_lie_in_passage,
    seeding_for,
)
from lotwatch.llm.texts import CHUNK_BYTES, TextBatch, iter_chunks, shingle_hashes
from lotwatch.skew import broadcast_if_small, narrowed

PASSAGES_TYPE = (
    "array<struct<start: long, end: long, source_id: long, identity: double>>"
)

_MIN_PASSAGE_WORDS = 13
#: Bytes of text per batch when shuffling seeds, and per bucket when matching them.
_PARCEL_BYTES, _BUCKET_BYTES = 2 << 20, 6 << 20
#: The seeds are larger in total than the texts, so they are shuffled in multiple passes.
_SEED_PASSES = 2
#: A chain margin large enough to cover any source document in full.
_WHOLE = 1 << 31
#: Approximate number of chains attached to each copy of a text.
_CHAINS_PER_SLICE = 256
_CHAIN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "matches": pa.list_(pa.list_(pa.int64())),
    }
)


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, min_identity: float = 0.8
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a smaller ``doc_id``.

    A passage has at least ``min_words`` words, and matching words make up more than ``min_identity``
    of its alignment. Matching ignores whitespace and ASCII case. Adds ``removed_words`` and
    ``passages``, whose ``start`` and exclusive ``end`` are word offsets into the original text.

    First occurrences and repeats within a document are kept. Texts with no duplicate passage
    (including null and empty texts) and rows with a null id are returned unchanged. A full
    duplicate becomes an empty string. Rows that share an id are not deduplicated against each other.
    """
    if min_words < _MIN_PASSAGE_WORDS or not 0.5 <= min_identity < 1:
        raise ValueError(
            f"min_words must be {_MIN_PASSAGE_WORDS} or more, min_identity in [0.5, 1)"
        )
    passages_by_doc = (
        _find_passages(select_texts_with_id(documents), min_words, min_identity)
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("passage")).alias("passages"))
    )
    remove_udf = make_text_udf(
        _remove_passages,
        f"array<struct<text: string, words: long, passages: {PASSAGES_TYPE}>>",
    )

    def build_columns(match: Column) -> dict[str, Column]:
        text = F.col("text").cast("string")
        result = F.get(
            remove_udf(F.when(match.isNotNull(), text), match["passages"]), 0
        )
        return {
            "text": F.coalesce(result["text"], text),
            "removed_words": F.coalesce(result["words"], F.lit(0)),
            "passages": F.coalesce(result["passages"], F.array().cast(PASSAGES_TYPE)),
        }

    return add_lookup_columns(
        documents, stage(passages_by_doc, "passages"), document_keys(), build_columns
    )


def _find_passages(texts: DataFrame, min_words: int, min_identity: float) -> DataFrame:
    """Return one row per duplicate ``passage``, with its document keys. Passages may overlap."""
    seeding = seeding_for(min_words, min_identity)

    def explode_passages(aligned: DataFrame) -> DataFrame:
        return aligned.select(
            "doc_id", "text_hash", F.explode("passages").alias("passage")
        )

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chains_df = _build_seed_chains(texts, total_bytes, min_words, min_identity)
    margin = min_words + max_passage_edits(min_words, min_identity)
    outlines = _compute_outlines(texts)
    candidates = _prefilter_chains(
        chains_df, outlines, total_bytes, margin, min_words, min_identity
    )
    aligned = _align(
        texts, candidates, margin, min_words, min_identity, matched=chains_df
    )
    passages = explode_passages(aligned)
    unfinished = aligned.select("doc_id", F.inline("unfinished"))

    occurrences = shared_spans(aligned, outlines)
    first_occurrences = occurrences.where("first_id = doc_id")
    remaining = occurrences.where("is_left AND first_id < doc_id")
    is_covered = "doc_id = cut_id AND text_hash = cut_hash AND cut.start <= start AND `end` <= cut.end"
    for sources in (first_occurrences, occurrences):
        if sources is not first_occurrences:
            removals = broadcast_if_small(passages.toDF("cut_id", "cut_hash", "cut"))
            remaining = stage(
                remaining.where("holders > 2").join(
                    removals, F.expr(is_covered), "anti"
                ),
                "left-spans",
            )
            if remaining.isEmpty():
                break
        anchors = find_span_anchors(remaining, sources, min_identity)
        chains_df = _build_span_chains(anchors, seeding.width)
        chains_df = stage(
            chains_df.union(unfinished) if sources is first_occurrences else chains_df,
            "span-chains",
        )
        if not chains_df.isEmpty():
            aligned = _align(texts, chains_df, _WHOLE, min_words, min_identity)
            passages = passages.union(explode_passages(aligned))
    return passages


def _build_seed_chains(
    texts: DataFrame, total_bytes: int, min_words: int, min_identity: float
) -> DataFrame:
    """Build chains in regions that share enough seeds with earlier documents to form a passage."""
    seeding = seeding_for(min_words, min_identity)
    num_buckets = total_bytes // _BUCKET_BYTES + 1
    num_seed_buckets = num_buckets // _SEED_PASSES + 1

    def extract_seeds(pass_index: int, batch: TextBatch, rows: pa.RecordBatch) -> dict:
        words = batch.hashes()
        ids = rows["doc_id"].to_numpy()
        seed_sets = (
            find_seeds(
                words, width, seeding.window, min_words, pass_index, _SEED_PASSES
            )
            for width in seeding.widths
        )
        tables = [
            [seeds["seed"], ids[seeds["row"]], seeds["position"], seeds["reach"]]
            for seeds in seed_sets
        ]
        return to_shuffle_blocks(np.concatenate(tables, axis=1), num_seed_buckets)

    def build_anchor_blocks(seeds: np.ndarray) -> pa.Table:
        return pa.table(to_shuffle_blocks(_find_anchors(seeds), num_buckets))

    def build_chains(anchors: np.ndarray) -> pa.Table:
        ids, _, start, _, reach = anchors
        *_, region = merge_spans([ids], start, start + reach, max(MAX_GAP, min_words))
        is_candidate = np.bincount(region, reach)[region] >= seeding.least_shared
        ids, _, start, _, reach = anchors = anchors[:, is_candidate]
        is_dense = may_lie_in_passage(
            ids, start, start + reach, seeding, min_words, min_identity
        )
        return _chain_anchors(anchors[:, is_dense], seeding.width)

    def run_seed_pass(pass_index: int) -> DataFrame:
        seeds = map_texts(
            texts,
            partial(extract_seeds, pass_index),
            SHUFFLE_BLOCK_SCHEMA,
            _PARCEL_BYTES,
        )
        return stage(
            map_buckets(
                seeds, num_seed_buckets, 4, build_anchor_blocks, SHUFFLE_BLOCK_SCHEMA
            ),
            "anchors",
        )

    anchors = reduce(DataFrame.union, map(run_seed_pass, range(_SEED_PASSES)))
    return stage(
        map_buckets(
            anchors, num_buckets, 5, build_chains, from_arrow_schema(_CHAIN_SCHEMA)
        ),
        "chains",
    )


def _compute_outlines(texts: DataFrame) -> DataFrame:
    """Return the ``outline`` of each text, with its document keys."""

    def compute_batch_outlines(batch: TextBatch, rows: pa.RecordBatch) -> dict:
        words = batch.hashes()
        keys = {name: rows[name] for name in ("doc_id", "text_hash")}
        return {**keys, "outline": outline(words).to_binary()}

    schema = "doc_id long, text_hash long, outline binary"
    return stage(
        map_texts(texts.withColumns(document_keys()), compute_batch_outlines, schema),
        "outlines",
    )


def _prefilter_chains(
    chains_df: DataFrame,
    outlines: DataFrame,
    total_bytes: int,
    margin: int,
    min_words: int,
    min_identity: float,
) -> DataFrame:
    """Drop short chains whose surrounding outlines are too dissimilar to contain a passage.

    Spurious matches grow superlinearly with corpus size. Filtering runs in passes that each shuffle
    about half of ``total_bytes``, so disk usage is independent of the number of matches.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_context, source_context = (
                RaggedArray.from_binary(batch[name]) for name in ("own", "other")
            )
            is_candidate = may_contain_passages(
                doc_context, source_context, min_words, min_identity
            )
            yield batch.select(_CHAIN_SCHEMA.names).filter(pa.array(is_candidate))

    def with_context(
        rows: DataFrame, outline_lookup: DataFrame, side: int, name: str
    ) -> DataFrame:
        key = _CHAIN_SCHEMA.names[side]
        start = f"greatest(matches[0][{side}] - {margin}, 0)"
        end = f"{last_match}[{side}] + {last_match}[2] + {margin}"
        context = F.expr(f"substring(outline, int({start} + 1), int({end} - {start}))")
        return (
            rows.join(outline_lookup.toDF(key, "outline"), key)
            .withColumn(name, context)
            .drop("outline")
        )

    last_match = "element_at(matches, -1)"
    is_short = F.expr(
        f"{last_match}[0] + {last_match}[2] - matches[0][0] < {min_words}"
    )
    short_chains = chains_df.where(is_short)
    candidates = chains_df.where(~is_short)
    outlines = outlines.drop("text_hash")
    num_passes = (
        chains_df.count() * 2 * margin // max(total_bytes // 2, _BUCKET_BYTES) + 1
    )
    for pass_index in range(num_passes):
        in_pass = F.pmod(F.xxhash64("doc_id"), F.lit(num_passes)) == pass_index
        rows = with_context(short_chains.where(in_pass), outlines, 1, "other")
        rows = with_context(rows, outlines.where(in_pass), 0, "own")
        candidates = candidates.union(
            stage(rows.mapInArrow(filter_batches, chains_df.schema), "promising")
        )
    return candidates


def _build_span_chains(anchors: DataFrame, width: int) -> DataFrame:
    """Deduplicate span anchors and chain them per document."""

    def build_chains(rows: pa.Table) -> pa.Table:
        return _chain_anchors(
            np.stack([column.to_numpy() for column in rows.columns]), width
        )

    return (
        anchors.distinct()
        .groupBy("doc_id")
        .applyInArrow(build_chains, from_arrow_schema(_CHAIN_SCHEMA))
    )


def _find_anchors(seeds: np.ndarray) -> np.ndarray:
    """Return (id, source id, position, shift to source, reach) for seeds in an earlier document."""
    order = np.argsort(seeds[0])
    is_group_start = np.append(True, np.diff(seeds[0, order]) != 0)
    is_shared = ~(is_group_start & np.roll(is_group_start, -1))
    order = order[is_shared]
    is_group_start = is_group_start[is_shared]
    ids, position, reach = seeds[1:].take(order, axis=1)
    group_starts = np.flatnonzero(is_group_start)
    group = np.cumsum(is_group_start) - 1
    source_ids = np.minimum.reduceat(ids, group_starts)[group]
    source_position = np.where(ids == source_ids, position, np.iinfo(np.int64).max)
    shift = np.minimum.reduceat(source_position, group_starts)[group] - position
    duplicates = np.flatnonzero(source_ids < ids)
    # Restore text order for better compression.
    duplicates = duplicates[np.argsort(order[duplicates])]
    return np.stack(
        [column[duplicates] for column in (ids, source_ids, position, shift, reach)]
    )


def _chain_anchors(anchors: np.ndarray, width: int) -> pa.Table:
    """Chain the anchors of each (document, source) pair."""
    ids, source_ids, start, shift, reach = anchors
    # Merge adjacent anchors on the same diagonal into a single match before chaining.
    first_idx, ends, _ = merge_spans(
        [ids, source_ids, shift], start, start + reach, width
    )
    start = start[first_idx]
    table = np.column_stack(
        [
            ids[first_idx],
            source_ids[first_idx],
            start,
            start + shift[first_idx],
            ends - start,
        ]
    )
    chain_rows = [
        (*pair, list(map(list, chain)))
        for pair, rows in groupby(table.tolist(), lambda row: row[:2])
        for chain in chains([Match(*row[2:]) for row in rows], bonus=width - 1)
    ]
    return pa.table(
        pa.RecordBatch.from_struct_array(pa.array(chain_rows, pa.struct(_CHAIN_SCHEMA)))
    )


def _with_chains(
    texts: DataFrame, chains_df: DataFrame, key: str, salted: bool = True
) -> DataFrame:
    """Join each text to the rows whose ``key`` column matches its id, collected as ``chains``.

    The join is skewed: the first document with a common phrase is the source for a fraction of the
    whole corpus. If ``salted``, such texts are replicated across tasks, each with a slice of chains.
    """
    num_slices = (
        F.ceil(F.count("*") / _CHAINS_PER_SLICE) if salted else F.lit(1).cast("long")
    )
    slice_counts = stage(
        chains_df.groupBy(key).agg(num_slices.alias("slices")), "chain-slices"
    )
    doc_slices = slice_counts.toDF("doc_id", "slices")
    matched_texts = narrowed(texts, "doc_id", doc_slices).join(
        broadcast_if_small(doc_slices), "doc_id"
    )
    matched_texts = matched_texts.selectExpr(
        "doc_id", "text", "explode(sequence(0L, slices - 1)) AS slice"
    )
    salt = F.pmod(F.xxhash64("doc_id", "source_id"), F.coalesce("slices", F.lit(1)))
    chains_by_slice = (
        chains_df.join(
            broadcast_if_small(slice_counts.where("slices > 1")), key, "left"
        )
        .withColumn("slice", salt)
        .repartition(key, "slice")
        .groupBy(key, "slice")
        .agg(F.collect_set(F.struct(*chains_df.drop(key).columns)))
        .toDF("doc_id", "slice", "chains")
    )
    return matched_texts.join(chains_by_slice.hint("merge"), ["doc_id", "slice"]).drop(
        "slice"
    )


def _with_excerpts(texts: DataFrame, chains_df: DataFrame, margin: int) -> DataFrame:
    """Add a source ``excerpt`` to each chain, with ``margin`` words of context on either side."""

    def extract_excerpts(batch: TextBatch, rows: pa.RecordBatch) -> Iterator[dict]:
        doc_ids, matches = rows["chains"].flatten().flatten()
        row = np.arange(len(batch)).repeat(rows["chains"].value_lengths())
        _, source_start, length = (
            matches.flatten().flatten().to_numpy().reshape(-1, 3).T
        )
        match_offsets = sizes_to_offsets(matches.value_lengths())
        words = batch.words()
        excerpt_start = np.maximum(source_start[match_offsets[:-1]] - margin, 0)
        excerpt_end = (source_start + length)[match_offsets[1:] - 1] + margin
        excerpt_end = np.minimum(excerpt_end, np.diff(words.offsets)[row])
        spans = zip(
            excerpt_start + words.offsets[row], excerpt_end + words.offsets[row]
        )
        data = batch.data
        byte_ranges = [
            (
                slice(words.starts[start], words.ends[stop - 1])
                if start < stop
                else slice(0, 0)
            )
            for start, stop in spans
        ]
        keys = {
            "doc_id": doc_ids,
            "source_id": rows["doc_id"].take(row),
            "matches": matches,
        }
        chunk_ids = (
            sizes_to_offsets([bounds.stop - bounds.start for bounds in byte_ranges])[
                :-1
            ]
            // CHUNK_BYTES
        )
        for low, high in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(byte_ranges)]
        ):
            yield {
                **{name: column[low:high] for name, column in keys.items()},
                "excerpt_start": excerpt_start[low:high],
                "excerpt": [data[bounds] for bounds in byte_ranges[low:high]],
            }

    schema = (
        "doc_id long, source_id long, matches array<array<long>>, "
        "excerpt_start long, excerpt binary"
    )
    sources = _with_chains(texts, chains_df, "source_id")
    return stage(flat_map_texts(sources, extract_excerpts, schema), "excerpts")


def _align(
    texts: DataFrame,
    chains_df: DataFrame,
    margin: int,
    min_words: int,
    min_identity: float,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Align chains and return each document's ``passages`` and ``unfinished`` chains.

    Also returns the ``spans`` built from the seeds in ``matched`` that no passage covers.
    """

    def align_batch(batch: TextBatch, rows: pa.RecordBatch) -> dict:
        *fields, excerpt_texts = rows["chains"].flatten().flatten()
        chunk_hashes = [
            TextBatch(excerpt_texts[chunk]).hashes()
            for chunk in iter_chunks(excerpt_texts)
        ]
        doc_hashes = batch.hashes()
        excerpt_hashes = RaggedArray.joined(chunk_hashes)
        excerpts = [excerpt_hashes[row] for row in range(len(excerpt_hashes))]
        chain_rows = list(zip(*(field.to_pylist() for field in fields), excerpts))
        seed_matches = rows["seeded"].flatten().to_numpy().reshape(-1, 3)
        match_offsets = sizes_to_offsets(rows["seeded"].value_lengths()) // 3
        passages, unfinished, spans = [], [], []
        for row, (start, end) in enumerate(
            pairwise(sizes_to_offsets(rows["chains"].value_lengths()))
        ):
            doc_passages, doc_unfinished = _find_document_passages(
                doc_hashes[row], chain_rows[start:end], margin, min_words, min_identity
            )
            matches = seed_matches[match_offsets[row] : match_offsets[row + 1]].tolist()
            passages.append(doc_passages)
            unfinished.append(doc_unfinished)
            spans.append(
                matches
                and _build_spans(
                    doc_hashes[row], matches, doc_passages, min_words, min_identity
                )
            )
        keys = {name: rows[name] for name in ("doc_id", "text_hash")}
        return {**keys, "passages": passages, "unfinished": unfinished, "spans": spans}

    schema = (
        f"doc_id long, text_hash long, passages {PASSAGES_TYPE}, "
        "unfinished array<struct<source_id: long, matches: array<array<long>>>>, "
        "spans array<struct<span: long, start: long, end: long, is_left: boolean, credit: double>>"
    )
    excerpts = _with_excerpts(texts, chains_df, margin)
    if matched is None:
        # Each seed adds at most one chain to a document, but spans can add any number of sources.
        candidates = _with_chains(texts, excerpts, "doc_id")
        candidates = candidates.withColumn("seeded", F.array().cast("array<long>"))
    else:
        candidates = _with_seeds(texts, matched, excerpts)
    return stage(
        map_texts(candidates.withColumns(document_keys()), align_batch, schema),
        "aligned",
    )


def _with_seeds(
    texts: DataFrame, matched: DataFrame, chains_df: DataFrame
) -> DataFrame:
    """Return the texts in ``matched`` with their flattened matches (``seeded``) and ``chains``."""
    chain = F.struct(*chains_df.drop("doc_id").columns).alias("chain")
    matches_by_doc = (
        matched.select("doc_id", F.flatten("matches").alias("seeded"))
        .unionByName(chains_df.select("doc_id", chain), allowMissingColumns=True)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("seeded")), F.collect_set("chain"))
        .toDF("doc_id", "seeded", "chains")
    )
    ids = stage(matched.select("doc_id").distinct(), "suspects")
    matched_texts = narrowed(texts, "doc_id", ids).join(
        broadcast_if_small(ids), "doc_id", "semi"
    )
    return matched_texts.join(matches_by_doc.hint("merge"), "doc_id")


def _find_document_passages(
    words: np.ndarray,
    chain_rows: list[tuple],
    margin: int,
    min_words: int,
    min_identity: float,
) -> tuple[list[tuple], list[tuple]]:
    """Return a document's passages and the chains whose alignment reaches the excerpt boundary."""
    is_removed = np.zeros(len(words), bool)
    passages = []
    unfinished = []
    max_edits = max_passage_edits(min_words, min_identity)
    longest_first = sorted(
        chain_rows, key=lambda row: (-sum(match[2] for match in row[1]), row[:2])
    )
    for source_id, matches, excerpt_start, source in longest_first:
        chain = [
            Match(pos, source_pos - excerpt_start, length)
            for pos, source_pos, length in matches
        ]
        start, end = chain[0].start, chain[-1].end
        # With duplicate ids, the chain may belong to a different, longer text.
        if start >= len(words) or chain[0].source_start >= len(source):
            continue
        if _slice_with_margin(is_removed, start, end, margin).all():
            continue
        doc_context = _slice_with_margin(words, start, end, min_words + max_edits)
        source_context = _slice_with_margin(
            source, chain[0].source_start, chain[-1].source_end, min_words + max_edits
        )
        if not may_contain_passage(
            doc_context.tolist(), source_context.tolist(), min_words, min_identity
        ):
            continue
        if not (runs := list(align(words, source, chain, min_identity, max_edits))):
            continue
        for passage in find_best_passages(runs, min_words, min_identity):
            if not is_removed[passage.start : passage.end].all():
                passages.append(
                    (passage.start, passage.end, source_id, passage.identity)
                )
                is_removed[passage.start : passage.end] = True
        left_extension = chain[0].source_start - runs[0].source_start
        right_extension = runs[-1].source_end - chain[-1].source_end
        if max(left_extension, right_extension) >= margin - max_edits:
            unfinished.append((source_id, matches))
    return passages, [] if is_removed.all() else unfinished


def _slice_with_margin(
    values: np.ndarray, start: int, end: int, margin: int
) -> np.ndarray:
    return values[max(start - margin, 0) : end + margin]


def _build_spans(
    words: np.ndarray,
    matches: list[list[int]],
    passages: list[tuple],
    min_words: int,
    min_identity: float,
) -> list[tuple]:
    """Pair matched k-mers about one passage length apart, unless a single passage covers both.

    Returns ``(hash, start, end, is_left, credit)`` tuples. ``is_left`` marks spans that are still
    candidates for removal. The rest serve only as sources, where edits may have changed the distance
    between the k-mers. ``credit`` is an upper bound on what the surrounding words can add to the
    score of a passage containing the span.
    """
    seeding = seeding_for(min_words, min_identity)
    max_edits = max_passage_edits(min_words, min_identity)
    is_matched = np.zeros(max(len(words) - seeding.widths[-1] + 1, 0), bool)
    for start, _, length in matches:
        is_matched[
            max(start - seeding.window + 1, 0) : start + length + seeding.window - 1
        ] = True
    passage_ends = np.zeros(len(words), np.int64)
    for start, end, *_ in sorted(passages, key=lambda passage: passage[1]):
        passage_ends[start:end] = end
    starts = np.flatnonzero(is_matched)
    ends = starts + seeding.widths[-1]
    first_end_idx = np.searchsorted(
        ends, np.maximum(starts + min_words - max_edits, passage_ends[starts] + 1)
    )
    counts = np.maximum(
        np.searchsorted(ends, starts + min_words + 2 * max_edits, "right")
        - first_end_idx,
        0,
    )
    if not counts.any():
        return []
    start, end_idx = starts.repeat(counts), concat_ranges(first_end_idx, counts)
    # Trailing words do not start a k-mer, so treat them all as possible matches.
    may_match = np.append(is_matched, np.ones(len(words) - len(is_matched), bool))
    prefix_scores = np.append(
        0, np.cumsum(max_score_gains(may_match, seeding, min_identity))
    )
    prefix_scores = prefix_scores[: len(prefix_scores) - seeding.sure_run + 1]
    left_gain = prefix_scores - np.minimum.accumulate(prefix_scores)
    right_gain = np.maximum.accumulate(prefix_scores[::-1])[::-1] - prefix_scores
    stop = ends[end_idx] - seeding.sure_run + 1
    low, high = (np.clip(bound, 0, len(prefix_scores) - 1) for bound in (start, stop))
    credit = left_gain[low] + right_gain[high]
    score = (
        prefix_scores[high]
        - prefix_scores[low]
        + (seeding.sure_run - 1) * (1 - min_identity)
    )
    is_feasible = score + credit > TOLERANCE
    start, end_idx, credit = (
        start[is_feasible],
        end_idx[is_feasible],
        credit[is_feasible],
    )
    # Allow for matching runs next to the span that are too short to produce a seed.
    credit = np.round(credit + 2 * (seeding.window - 1) * (1 - min_identity), 7)
    kmers = shingle_hashes(
        RaggedArray(words, np.array([0, len(words)])), seeding.widths[-1]
    ).values
    span_hash, end = (mix64(kmers[start]) + kmers[starts[end_idx]]).view(
        np.int64
    ), ends[end_idx]
    retained_counts = sizes_to_offsets(passage_ends == 0)
    size = end - start
    is_pending = (
        (retained_counts[end] > retained_counts[start])
        & (min_words <= size)
        & (size <= min_words + max_edits)
    )
    # Deduplicate consecutive repeats of a span, since its alignment covers the whole run.
    order = np.lexsort([start, is_pending, span_hash])
    is_run_start = np.ones(len(span_hash), bool)
    is_run_start[1:] = (np.diff(span_hash[order]) != 0) | np.diff(is_pending[order])
    is_run_start[1:] |= np.diff(start[order]) >= min_words
    return list(
        zip(
            *(
                column[order[is_run_start]].tolist()
                for column in (span_hash, start, end, is_pending, credit)
            )
        )
    )


def _remove_passages(texts: TextBatch, found: pa.Array) -> list[list[tuple]]:
    """Return (remaining text, removed word count, merged passages) for each text with passages."""
    words, results = texts.words(), []
    for row, passages in enumerate(found.to_pylist()):
        merged: list[dict] = []
        for passage in passages or []:
            if merged and passage["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], passage["end"])
                merged[-1]["identity"] = min(
                    merged[-1]["identity"], passage["identity"]
                )
            else:
                merged.append(passage)
        word_range = slice(words.offsets[row], words.offsets[row + 1])
        starts = np.append(words.starts[word_range], texts.offsets[row + 1])
        passage_offsets = [
            starts[passage[field]] for passage in merged for field in ("start", "end")
        ]
        bounds = [texts.offsets[row], *passage_offsets, starts[-1]]
        remaining = b"".join(
            texts.data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        removed_words = sum(passage["end"] - passage["start"] for passage in merged)
        results.append(
            [(remaining.decode(errors="replace"), removed_words, merged)]
            if merged
            else []
        )
    return results
