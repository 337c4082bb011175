import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotwatch.llm import bm25, queries
from lotwatch.llm.packing import pack_documents
from lotwatch.llm.texts import TextBatch
from lotwatch.llm.vocabulary import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    words,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assemble_sequences(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_packs_each_token_once_and_fills_all_but_last_sequence_per_shard(
    spark, path, ids_of
):
    rng = random.Random(2)
    texts = [" ".join(words(rng, rng.randint(1, 150))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[texts[0]] * 80,
        "one <|endoftext|>two <word end> three",
    ]
    docs_df = documents(spark, texts)
    chunks = pack_documents(docs_df, path, 1, window=256, shard_bytes=30_000).collect()

    ids_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(ids_by_doc[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length > 0
        )
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert ids_by_doc == dict(enumerate(map(ids_of, texts)))
    assert all(chunk.doc_tokens == len(ids_by_doc[chunk.doc_id]) for chunk in chunks)
    seq_lengths = {
        seq_id: sum(chunk.length for chunk in seq)
        for seq_id, seq in assemble_sequences(chunks).items()
    }
    assert all(
        n == 256 or (n < 256 and seq_id + 1 not in seq_lengths)
        for seq_id, n in seq_lengths.items()
    )
    assert len({seq_id >> 32 for seq_id in seq_lengths}) > 4
    repacked_df = pack_documents(
        docs_df.repartition(5), path, 1, window=256, shard_bytes=30_000
    )
    assert sorted(repacked_df.collect()) == sorted(chunks)


def test_sequences_group_documents_by_topic(spark, path):
    rng = random.Random(3)
    topics = [words(rng, 40) for _ in range(6)]
    texts = [" ".join(rng.sample(topics[doc_id % 6], 15)) for doc_id in range(240)]
    sequences = assemble_sequences(
        pack_documents(documents(spark, texts), path, 1, window=200).collect()
    )
    mixed_sequences = [
        seq
        for seq in sequences.values()
        if len({chunk.doc_id % 6 for chunk in seq}) > 1
    ]
    assert len(mixed_sequences) <= 8 < len(sequences) / 4


def test_duplicates_share_a_shard_despite_minhash_skew(spark, path):
    rng = random.Random(5)
    common_prefix = words(rng, 120)
    texts = [" ".join(common_prefix + words(rng, 40)) for _ in range(150)]
    chunks = pack_documents(
        documents(spark, texts * 2), path, 1, shard_bytes=30_000
    ).collect()
    shard_by_doc = {chunk.doc_id: chunk.sequence_id >> 32 for chunk in chunks}
    assert len(set(shard_by_doc.values())) > 10
    assert (
        sum(shard_by_doc[doc_id] == shard_by_doc[doc_id + 150] for doc_id in range(150))
        >= 120
    )


def test_index_scores_match_bm25_formula():
    rng = random.Random(4)
    vocabulary = words(rng, 25)
    texts = [rng.choices(vocabulary, k=rng.randint(0, 20)) for _ in range(30)]
    terms, counts = bm25.hash_terms(TextBatch.of(list(map(" ".join, texts)))).counted()
    idf = bm25.compute_idf(np.bincount(terms.values), len(texts))
    index = bm25.ShardIndex.build(terms, counts, idf, mean_length=10)
    doc_freq = Counter(term for text in texts for term in set(text))

    def score_term(term, text):
        term_idf = math.log(
            1 + (len(texts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            term_idf
            * text.count(term)
            * 2.2
            / (text.count(term) + 0.3 + 0.09 * len(text))
        )

    for query_idx, query in enumerate(texts):
        expected = [
            sum(score_term(term, text) for term in set(query)) for text in texts
        ]
        assert index.scores(query_idx) == pytest.approx(expected, rel=2e-3)


def test_packs_duplicate_rows_and_rows_with_null_id(spark, path, ids_of):
    docs_df = make_edge_case_documents(spark, "shard", "route", "offset")
    n_packed_tokens = sum(
        chunk.length for chunk in pack_documents(docs_df, path, 1).collect()
    )
    assert n_packed_tokens == sum(len(ids_of(row.text)) for row in docs_df.collect())


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_null_or_empty_texts(spark, path, texts):
    chunks = pack_documents(documents(spark, texts), path, 1).collect()
    assert [chunk.length for chunk in chunks] == [1] * len(texts)


def test_packs_a_million_consecutive_spaces(spark, path):
    chunks_df = pack_documents(documents(spark, [" " * 1_100_000 + "x"]), path, 1).drop(
        "ids"
    )
    assert sum(chunk.length for chunk in chunks_df.collect()) == 1_100_001


def test_packed_sequences_query_returns_checksum_per_chunk(spark, small_sample, ids_of):
    doc_rows = queries.read(spark, small_sample, "documents").collect()
    ids_by_doc = {row.doc_id: np.array(ids_of(row.text), "<u4") for row in doc_rows}
    chunks = queries.packed_sequences(spark, small_sample).collect()
    assert len(assemble_sequences(chunks)) == math.ceil(
        sum(map(len, ids_by_doc.values())) / 2048
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
