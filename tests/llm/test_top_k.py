import math

import numpy as np
import pytest

from lotwatch.llm.top_k import (
    contenders,
    quantize,
    scan_sorted_lists,
    top_k_inner_products,
)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def top_k_by_brute_force(queries, candidates, k):
    for query_id, query in queries:
        others = [(id_, vector) for id_, vector in candidates if id_ != query_id]
        ranked = sorted(
            (-sum(map(int.__mul__, query, vector)), id_) for id_, vector in others
        )
        yield from (
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("spread", [2, 40, 10**5, 10**9])
def test_results_match_brute_force_across_shards_and_ties(spark, spread):
    matrix = np.random.default_rng(spread).integers(-spread, spread, (300, 8))
    matrix[100:200], matrix[20] = matrix[0], 0
    rows = list(enumerate(matrix.tolist(), -50))
    result_df = top_k_inner_products(
        vectors(spark, rows[::4]), vectors(spark, rows), 7, block_rows=64
    )
    assert sorted(map(tuple, result_df.collect())) == list(
        top_k_by_brute_force(rows[::4], rows, 7)
    )


def test_partial_scan_prunes_all_but_dominant_candidates():
    matrix = np.random.default_rng(0).integers(-3, 4, (200, 6)).astype(float)
    matrix[[5, 50, 150]] = 100
    first_scan = next(scan_sorted_lists(matrix))
    assert (abs(matrix - first_scan.known) <= first_scan.doubt).all()
    assert first_scan.doubt.any()
    candidate_mask = contenders(np.ones((1, 6)), [first_scan, None], k=3)
    assert np.flatnonzero(candidate_mask).tolist() == [5, 50, 150]


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    rows = [(1, [1.0, -0.01])] * 2 + [
        (2, [0.5]),
        (3, []),
        (None, [1.0, 1.0]),
        (4, None),
    ]
    rows += [
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [1e30, 1.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    df = df.select("*", quantize("embedding", 64).alias("vector"))
    df = df.selectExpr("*", "'x' AS shard", "'x' AS score")
    valid_rows = [(1, [64, -1]), (2, [32]), (3, [])]
    actual = top_k_inner_products(df, df, 20).collect()
    assert sorted(map(tuple, actual)) == list(
        top_k_by_brute_force(valid_rows, valid_rows, 20)
    )


def test_allows_self_matches_and_handles_empty_input(spark):
    df = vectors(spark, [(1, [2]), (2, [1])])
    empty_df = vectors(spark, [])
    actual = top_k_inner_products(df, df, 1, exclude_own_id=False).collect()
    assert sorted(map(tuple, actual)) == [(1, 1, 1, 4), (2, 1, 1, 2)]
    assert top_k_inner_products(df, empty_df, 3).collect() == []
    assert top_k_inner_products(empty_df, df, 3).collect() == []
