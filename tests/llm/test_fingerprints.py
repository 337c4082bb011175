import random

import pytest

from lotwatch.llm import fingerprints
from lotwatch.llm.fingerprints import containment, fingerprint, merge, estimate_jaccard
from tests.llm.corpora import (
    index_by_doc_id,
    documents,
    make_edge_case_documents,
    words,
)


def test_fingerprint_keeps_exactly_the_hashes_below_sampling_threshold(spark):
    prose_df = documents(spark, [" ".join(words(random.Random(0), 2000))])
    docs_df = make_edge_case_documents(spark, "kept").unionByName(
        prose_df, allowMissingColumns=True
    )
    docs_df = docs_df.withColumns(
        {"all": fingerprint("text", 1), "kept": fingerprint("text", 0.25)}
    )
    assert "Python" not in docs_df._jdf.queryExecution().executedPlan().toString()
    for row in docs_df.collect():
        tokens = (row.text or "").encode().split()
        shingles = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
        assert len(row.all) == len(shingles) and row.all == sorted(set(row.all))
        assert row.kept == [value for value in row.all if value < 2**61]


def test_containment_detects_overlap_with_100x_longer_text(spark):
    rng = random.Random(1)
    long_doc = words(rng, 100_000)
    short_doc = long_doc[5000:5500] + words(rng, 500)
    pair_df = spark.createDataFrame(
        [(" ".join(long_doc), " ".join(short_doc))], ["text", "it"]
    )
    pair_df = pair_df.select(
        fingerprint("it").alias("short"), fingerprint("text").alias("long")
    )
    containment_score, jaccard_score, merged_containment = pair_df.select(
        containment("short", "long"),
        estimate_jaccard("short", "long"),
        containment("short", merge("short", "long")),
    ).first()
    assert containment_score == pytest.approx(0.5, abs=0.12)
    assert jaccard_score == pytest.approx(0.005, abs=0.002)
    assert merged_containment == 1


def test_containment_in_merged_collection(spark):
    rng = random.Random(2)
    first, second, unrelated = (" ".join(words(rng, 100)) for _ in range(3))

    def make_fingerprint_df(texts):
        return documents(spark, texts).withColumn("fingerprint", fingerprint("text", 1))

    merged_df = fingerprints.merge_fingerprints(
        make_fingerprint_df([first, second, first, None])
    )
    query_df = make_fingerprint_df([f"{first} {second}", unrelated, None])
    results_by_id = index_by_doc_id(
        fingerprints.containment_in_collection(query_df, merged_df)
    )
    assert [results_by_id[doc_id].containment for doc_id in range(3)] == [
        192 / 196,
        0,
        None,
    ]
    assert (
        fingerprints.containment_in_collection(
            make_fingerprint_df([]), merged_df
        ).collect()
        == []
    )


def test_empty_fingerprints_have_jaccard_one_and_null_containment(spark):
    empty_fp = fingerprint("text")
    columns = (
        estimate_jaccard(empty_fp, empty_fp),
        containment(empty_fp, empty_fp),
        fingerprints.to_hex_string(empty_fp),
    )
    assert tuple(documents(spark, [None]).select(*columns).first()) == (1, None, "")
