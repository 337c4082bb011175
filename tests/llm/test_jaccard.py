import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lotwatch.llm.jaccard import drop_near_duplicates, jaccard_components
from lotwatch.llm.linking import contract_to_stars
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    words,
)


def cluster_by_brute_force(texts, width, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    shingle_sets = [
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in ((text or "").encode().lower().split() for text in texts)
    ]
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and denominator * overlap >= numerator * (
            len(left) + len(right) - overlap
        ):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id])
        for doc_id in range(len(texts))
    ]


def make_near_threshold_corpus(rng):
    """Generate near-threshold pairs and chains, shared boilerplate and one large, loose cluster."""
    texts = []
    boilerplate = words(rng, 60)
    cluster_base = words(rng, 90)
    for _ in range(90):
        text = words(
            rng, rng.choice([1, 3, 6, 12, 20, 45, 100, 300]) + rng.randrange(9)
        )
        texts += [
            text,
            text + words(rng, len(text) // 6),
            text[: -(len(text) // 6) or None],
        ]
        for _ in range(3):
            texts.append(
                text := apply_random_edits(
                    rng, text, rng.randint(0, len(text) // 25 + 1)
                )
            )
    texts += [boilerplate + words(rng, rng.randint(0, 25)) for _ in range(80)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 4)) for _ in range(250)
    ]
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@pytest.mark.parametrize(
    ("width", "threshold", "slice_shingles"),
    [(4, 0.85, 1500), (5, 0.8, 1 << 18), (1, 0.5, 4000)],
)
def test_components_match_brute_force(spark, width, threshold, slice_shingles):
    texts = make_near_threshold_corpus(random.Random(width))
    components_df = jaccard_components(
        documents(spark, texts), width, threshold, slice_shingles
    )
    assert sorted(components_df.drop("text").collect()) == cluster_by_brute_force(
        texts, width, threshold
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = [
        " ".join(f"{size}-{case_name}-{i}" for i in range(n_words))
        for size in range(20, 420, 20)
        for case_name, subset_size in (
            ("at", size * 17 // 20),
            ("below", size * 17 // 20 - 1),
        )
        for n_words in (size, subset_size)
    ]
    rows = jaccard_components(
        documents(spark, texts), shingle_words=1, threshold=0.85
    ).collect()
    assert all(row.component_id == row.doc_id - (row.doc_id % 4 == 1) for row in rows)


def test_components_handle_edge_case_rows(spark):
    rows = jaccard_components(
        make_edge_case_documents(spark, "size", "text_hash", "component_id")
    ).collect()
    assert len(rows) == 12 and {(row.size, row.text_hash) for row in rows} == {
        ("kept", "kept")
    }
    results = {row.doc_id: (row.n_shingles, row.component_id) for row in rows}
    assert [results[doc_id] for doc_id in range(6)] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 3),
        (1, 4),
        (1, 4),
    ]
    assert results[8] == (1, 8) and results[None] == (None, None)


def test_duplicate_doc_id_links_through_every_text_except_blanks(spark):
    first, second, third, fourth = (
        " ".join(words(random.Random(seed), 60)) for seed in range(4)
    )
    rows = [(1, first), (2, second), (3, f"{first} more"), (3, second)]
    rows += [(4, third), (4, third), (4, ""), (5, f"{third} {fourth[:110]}"), (5, "")]
    ids, texts = zip(*rows)
    components_df = jaccard_components(documents(spark, texts, ids)).select(
        "doc_id", "component_id"
    )
    assert sorted(components_df.collect()) == [
        (doc_id, 1 if doc_id < 4 else doc_id) for doc_id in ids
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    docs_df = make_edge_case_documents(spark, "count", "row")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        *"012346789",
        "None",
    ]


def test_empty_input_has_no_components(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_long_path_graph_contracts_to_single_star():
    path = np.random.default_rng(0).permutation(1000)
    nodes, roots = contract_to_stars(path[:-1], path[1:])
    assert nodes.tolist() == list(range(1, 1000)) and not roots.any()
