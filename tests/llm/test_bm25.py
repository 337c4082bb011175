import numpy as np
import pytest

from lotwatch.llm import bm25
from lotwatch.llm.texts import TextBatch


def test_every_term_of_long_seed_document_contributes_to_scores():
    vocabulary = [f"w{i}" for i in range(200)]
    texts = [" ".join(vocabulary), *vocabulary, "unrelated"]
    terms, counts = bm25.hash_terms(TextBatch.of(texts)).counted()
    idf = bm25.compute_idf(np.bincount(terms.values), len(texts))
    _, *matching_scores, unrelated_score = bm25.ShardIndex.build(
        terms, counts, idf, mean_length=1
    ).scores(0)
    assert matching_scores == pytest.approx([np.log1p(200.5 / 2.5)] * 200, rel=2e-3)
    assert unrelated_score == 0
