import random

import numpy as np
import pytest

import corpus_pipeline
from lotwatch.llm import queries
from lotwatch.llm.frames import stage
from lotwatch.llm.vocabulary import read_ranks, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    apply_random_edits,
)


@pytest.fixture(scope="module")
def outputs(spark, sample):
    """Return each stage's output for the sample plus edge-case rows and synthetic test cases."""
    docs_df = queries.read(spark, sample, "documents")
    high_quality_df = docs_df.join(
        queries.read(spark, sample, "labels"), "doc_id"
    ).filter("quality = 1")
    word_pool = " ".join(
        row.text
        for row in high_quality_df.filter("lang = 'en'").orderBy("doc_id").take(40)
    )
    rng, word_pool = random.Random(8), [
        word for word in word_pool.split(" ") if "@" not in word
    ]
    word_pool = [word for word in word_pool if not any(map(str.isdigit, word))]
    original, other, third = (rng.sample(word_pool, 300) for _ in range(3))
    cases = {
        5000: original,
        5001: apply_random_edits(rng, original, 2),
        5002: other + original[100:170],
        5003: [*third, "made.up@mail.example.com"],
        5004: ["BUY!!", "NOW!!"] * 100,
    }
    texts = [*map(" ".join, cases.values()), *EDGE_CASE_TEXTS, " ".join(original)]
    synthetic_df = documents(spark, texts, [*cases, *range(6000, 6009), None, 5000])
    docs_df = docs_df.unionByName(synthetic_df, allowMissingColumns=True)
    docs_df = docs_df.selectExpr(
        "*", "1 AS score", "2 AS component_id", "3 AS passages", "4 AS row"
    )
    outputs = {"input": docs_df}
    for name, transform in corpus_pipeline.STAGES:
        outputs[name] = docs_df = stage(transform(spark, docs_df, sample), name)
    return outputs


def test_all_stages_except_last_preserve_input_columns(outputs):
    assert all(
        df.dtypes == outputs["input"].dtypes for df in list(outputs.values())[:-1]
    )
    passthrough_df = outputs["personal_data"].select(
        "score", "component_id", "passages", "row"
    )
    assert passthrough_df.distinct().collect() == [(1, 2, 3, 4)]


def test_each_stage_affects_only_its_target_case(outputs):
    _, filtered, deduplicated, trimmed, redacted, _ = (
        index_by_doc_id(df.filter("doc_id BETWEEN 5000 AND 5999"))
        for df in outputs.values()
    )
    assert sorted(filtered) == [5000, 5001, 5002, 5003]
    assert sorted(deduplicated) == sorted(redacted) == [5000, 5002, 5003]
    assert redacted[5000].text == filtered[5000].text
    assert trimmed[5002].text.split(" ") == [*filtered[5002].text.split(" ")[:300], ""]
    assert redacted[5003].text.endswith(" [EMAIL]")
    assert all(row.n_chars == len(row.text) for row in redacted.values())


def test_packed_token_ids_decode_to_cleaned_texts(outputs):
    tokens = read_ranks(tokenizer_file(queries.RANKS_FILE))
    decoded = {}
    for segment in outputs["packing"].orderBy("start").collect():
        data = b"".join(tokens[rank] for rank in np.frombuffer(segment.ids, "<u4"))
        decoded[segment.doc_id] = decoded.get(segment.doc_id, b"") + data
    cleaned = outputs["personal_data"].collect()
    assert decoded == {
        row.doc_id: (row.text or "").encode() + tokens[1] for row in cleaned
    }


def test_pipeline_handles_empty_input(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        queries.read(spark, sample, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
