import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm import holders, passages, queries
from lotwatch.llm.arrays import RaggedArray, sizes_to_offsets
from lotwatch.llm.chaining import GAP_COST, Match, score_chains, may_contain_passage
from lotwatch.llm.outlines import BitParallelPatterns, may_contain_passages
from lotwatch.llm.passages import remove_repeated_passages
from lotwatch.llm.seeds import minimizers
from lotwatch.sources import scratch
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    make_edge_case_documents,
    words,
)

POSITIONS = st.integers(0, 300)
OUTLINES = st.lists(st.integers(0, 5), max_size=64)


@settings(deadline=None)
@given(
    st.lists(st.builds(Match, POSITIONS, POSITIONS, st.integers(1, 20)), max_size=25)
)
def test_fenwick_tree_chaining_matches_quadratic_recurrence(matches):
    best = {}
    for match in sorted(matches):
        gains = [
            score
            - GAP_COST
            * (match.start - other.end + match.source_start - other.source_end)
            for other, score in best.items()
            if other.end <= match.start and other.source_end <= match.source_start
        ]
        best[match] = match.length + 5 + max([0, *gains])
    assert score_chains(matches, bonus=5)[0] == pytest.approx(
        [best[match] for match in matches]
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 9), max_size=12), max_size=4))
def test_minimizers_select_minima_of_full_windows(rows):
    kmers = RaggedArray(
        np.array(sum(rows, []), np.uint64), sizes_to_offsets(list(map(len, rows)))
    )
    expected = {
        offset + pos
        for offset, row in zip(kmers.offsets, rows)
        for start in range(len(row) - 3)
        for pos in range(start, start + 4)
        if row[pos] == min(row[start : start + 4])
    }
    assert set(minimizers(kmers, 4)) == expected


@pytest.fixture(scope="module")
def planted(spark):
    """Map each test case name to its input words and its row after passage deduplication."""
    rng = random.Random(5)
    word_ids = iter(range(10**6))

    def unique_words(count=30):
        return [f"w{next(word_ids)}" for _ in range(count)]

    passage = words(rng, 120)
    other = words(rng, 60)
    fragmented = unique_words(60)
    periodic = unique_words(7) * 40
    fuzzy = [
        f"edit{i}" if i % 17 == 8 else word for i, word in enumerate(passage) if i != 70
    ]
    cases = {
        "first": unique_words() + passage + unique_words(200) + other + unique_words(),
        "exact": unique_words() + [word.upper() for word in passage] + unique_words(),
        "fuzzy": unique_words() + fuzzy + unique_words(),
        "fifty": unique_words() + passage[10:60] + unique_words(),
        "forty-nine": unique_words() + passage[10:59] + unique_words(),
        "swapped": other + unique_words(3) + passage,
        "twice": passage + unique_words(70) + passage,
        "repeats itself": unique_words(80) * 2,
        "has the head": unique_words() + fragmented[:45],
        "has the tail": fragmented[15:] + unique_words(),
        "first whole": unique_words() + fragmented + unique_words(),
        "second whole": unique_words() + fragmented + unique_words(),
        "chant": periodic,
        "chant again": periodic,
        **{f"crowd {i}": unique_words(5) + other for i in range(300)},
    }
    cases["copy"] = cases["first"]
    rows = index_by_doc_id(
        remove_repeated_passages(documents(spark, list(map(" ".join, cases.values()))))
    )
    return {
        name: (tokens, rows[doc_id])
        for doc_id, (name, tokens) in enumerate(cases.items())
    }


@pytest.mark.parametrize(
    ("name", "spans"),
    [
        ("exact", [(30, 150)]),
        ("fuzzy", [(30, 149)]),
        ("fifty", [(30, 80)]),
        ("swapped", [(0, 60), (63, 183)]),
        ("twice", [(0, 120), (190, 310)]),
        ("second whole", [(30, 90)]),
        ("chant again", [(0, 280)]),
        ("crowd 299", [(5, 65)]),
        ("copy", [(0, 440)]),
        *(
            (name, [])
            for name in (
                "first",
                "forty-nine",
                "repeats itself",
                "first whole",
                "chant",
            )
        ),
    ],
)
def test_removes_exactly_the_duplicate_spans(planted, name, spans):
    tokens, row = planted[name]
    assert [(passage.start, passage.end) for passage in row.passages] == spans
    expected = [
        word for i, word in enumerate(tokens) if not any(a <= i < b for a, b in spans)
    ]
    assert row.text.split() == expected and row.removed_words == len(tokens) - len(
        expected
    )


def test_passage_reports_source_id_and_identity(planted):
    (passage,) = planted["fuzzy"][1].passages
    assert (passage.source_id, passage.identity) == (0, 112 / 120)


def make_near_duplicate_pairs(seed, copies):
    """Yield text pairs sharing 50 to 100 words, with sequence identity just above 0.8 up to 0.9."""
    # The words and edits are synthetic test data.
    rng = random.Random(seed)
    word_ids = iter(range(10**9))

    def unique_words(count=30):
        return [f"w{next(word_ids)}" for _ in range(count)]

    for size, step, kind, _ in product(
        (50, 54, 60, 79, 100),
        (5, 6, 7, 8, 10),
        ("even", "scattered", "mixed"),
        range(copies),
    ):
        passage = words(rng, size)
        edit_positions = range(step - 1, size - 1, step)
        if kind != "even":
            edit_positions = rng.sample(range(1, size - 1), len(edit_positions))
        source = list(passage)
        for pos in sorted(edit_positions, reverse=True):
            removed, added = (
                rng.choice([(1, 1), (0, 1), (1, 0)]) if kind == "mixed" else (1, 1)
            )
            source[pos : pos + removed] = unique_words(added)
        yield (
            size,
            step,
            kind,
        ), unique_words() + source + unique_words(), unique_words() + passage + unique_words()


def test_removes_near_duplicate_passages_above_min_identity(spark):
    cases = list(make_near_duplicate_pairs(seed=7, copies=4))
    texts = [" ".join(text) for _, *pair in cases for text in pair]
    rows = index_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    for i, ((size, step, kind), _, _) in enumerate(cases):
        assert rows[2 * i].removed_words == 0
        assert 50 <= rows[2 * i + 1].removed_words <= size, (size, step, kind)
        assert all(passage.identity > 0.8 for passage in rows[2 * i + 1].passages)


@pytest.mark.parametrize(
    ("step", "min_identity", "removed"), [(4, 0.8, 0), (4, 0.7, 83), (25, 0.95, 83)]
)
def test_seeding_adapts_to_min_identity(spark, step, min_identity, removed):
    # The words and edits are synthetic test data.
    passage = [f"w{i}" for i in range(83)]
    edited = [word if i % step else "edit" for i, word in enumerate(passage, 1)]
    df = documents(spark, [" ".join(passage), " ".join(edited)])
    assert (
        index_by_doc_id(remove_repeated_passages(df, 50, min_identity))[1].removed_words
        == removed
    )


def make_fragmented_duplicates():
    """Yield cases with partial or heavily edited copies, then the full passage and a duplicate."""
    # The words and edits are synthetic test data.
    first, second, third = ([f"{prefix}{i}" for i in range(100)] for prefix in "abc")
    yield [first[:45], first[15:60], first[:60], [*first[:30], "edit", *first[31:60]]]
    yield [second[:45], second[35:80], second, second]
    heavily_edited = [*third[:15], *(f"d{i}" for i in range(22)), *third[37:52]]
    yield [
        third[:45],
        third[10:52],
        heavily_edited,
        third[:52],
        [*third[:25], "edit", *third[26:52]],
    ]


def test_removes_full_duplicate_when_fragments_appear_earlier(spark):
    cases = list(make_fragmented_duplicates())
    texts = [" ".join(text) for case in cases for text in case]
    rows = index_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    expected = [
        count
        for *retained, duplicate in cases
        for count in [0] * len(retained) + [len(duplicate)]
    ]
    assert [rows[doc_id].removed_words for doc_id in range(len(texts))] == expected


def test_deduplicates_long_ngrams_and_preserves_unique_documents_on_sample(
    spark, sample
):
    def hash_ngrams(text, length):
        tokens = text.lower().split()
        return {
            hash(tuple(tokens[i : i + length])) for i in range(len(tokens) - length + 1)
        }

    cleaned = index_by_doc_id(queries.passages_removed(spark, sample))
    long_ngrams = set()
    short_ngrams = set()
    for doc_id, row in sorted(
        index_by_doc_id(queries.read(spark, sample, "documents")).items()
    ):
        assert not hash_ngrams(cleaned[doc_id].text, 50) & long_ngrams
        assert (
            cleaned[doc_id].text == row.text or hash_ngrams(row.text, 6) & short_ngrams
        )
        long_ngrams |= hash_ngrams(row.text, 50)
        short_ngrams |= hash_ngrams(row.text, 6)


def test_edge_case_rows_are_unchanged(spark):
    df = make_edge_case_documents(spark, "text_hash", "source_id")
    cleaned_df = remove_repeated_passages(df.selectExpr("*", "1 AS passages"))
    assert {(row.removed_words, len(row.passages)) for row in cleaned_df.collect()} == {
        (0, 0)
    }
    assert Counter(cleaned_df.select(df.columns).collect()) == Counter(df.collect())


def test_rows_sharing_a_doc_id_are_cleaned_independently(spark):
    passage = " ".join(words(random.Random(6), 80))
    df = documents(
        spark, [passage, f"so {passage}", f"so {passage}", "short"], [1, 2, 2, 2]
    )
    cleaned = remove_repeated_passages(df).collect()
    assert sorted(row.text for row in cleaned if row.doc_id == 2) == [
        "short",
        "so ",
        "so ",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_chains_for_skewed_source_are_split_across_rows(spark):
    chains_df = spark.range(1, 5001).selectExpr(
        "id AS doc_id", "0L AS source_id", "array(array(0L, 0L, 1L)) AS matches"
    )
    texts_df = documents(spark, ["one common little phrase"]).select("doc_id", "text")
    rows = passages._with_chains(texts_df, chains_df, "source_id").collect()
    assert max(len(row.chains) for row in rows) < 500
    assert sorted(chain.doc_id for row in rows for chain in row.chains) == list(
        range(1, 5001)
    )


@settings(deadline=None)
@given(st.lists(st.tuples(OUTLINES, OUTLINES), min_size=1, max_size=5))
def test_vectorized_outline_comparison_matches_scalar_reference(pairs):
    def lcs_length(left, right):
        row = [0] * (len(right) + 1)
        for left_word in left:
            prev_row, row = row, [0]
            for i, right_word in enumerate(right):
                row.append(
                    max(
                        prev_row[i] + (left_word == right_word), prev_row[i + 1], row[i]
                    )
                )
        return row[-1]

    left, right = (
        RaggedArray(
            np.array(sum(side, []), np.uint8), sizes_to_offsets(list(map(len, side)))
        )
        for side in zip(*pairs)
    )
    rows = np.arange(len(pairs))
    scores = [lcs_length(*pair) - 0.8 * max(map(len, pair)) for pair in pairs]
    assert BitParallelPatterns(left).best_scores(
        rows, right, rows, 0.8
    ) == pytest.approx(scores)
    expected_mask = [may_contain_passage(*pair, 5, 0.801) for pair in pairs]
    assert may_contain_passages(left, right, 5, 0.801).tolist() == expected_mask


@pytest.mark.parametrize("tile_rows", [4096, 16])
def test_shared_header_and_footer_do_not_stage_an_excerpt_per_pair(
    spark, monkeypatch, tile_rows
):
    def make_templated_text(index):
        # The words are synthetic test data.
        parts = ("head", 7), (f"own{index}x", 42), ("foot", 7)
        return " ".join(f"{prefix}{i}" for prefix, count in parts for i in range(count))

    def stage_and_count(df, label, stage=scratch.stage):
        staged_df = stage(df, label)
        staged_counts[label] += staged_df.count()
        return staged_df

    staged_counts = Counter()
    monkeypatch.setattr(scratch, "stage", stage_and_count)
    monkeypatch.setattr(holders, "_TILE_ROWS", tile_rows)
    tokens = make_templated_text(100).split()
    texts = [
        *map(make_templated_text, range(100)),
        " ".join(tokens[:45]),
        " ".join(tokens[10:]),
        *[make_templated_text(100)] * 2,
    ]
    rows = index_by_doc_id(remove_repeated_passages(documents(spark, texts)))
    assert [rows[doc_id].removed_words for doc_id in range(104)] == [0] * 103 + [56]
    assert staged_counts["excerpts"] < 20
