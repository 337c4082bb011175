import hashlib
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken

from lotwatch.llm import queries
from lotwatch.llm.bpe import ByteBpe, serialize_model, token_count
from lotwatch.llm.vocabulary import (
    SPLIT_PATTERN,
    read_ranks,
    to_letters,
    tokenizer_file,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    make_edge_case_documents,
)

SINGLE_BYTES = [bytes([value]) for value in range(256)]


def make_tiktoken_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def make_edge_case_texts():
    rng = random.Random(0)
    fragments = [
        *" \n\t\r'sdtaé9.",
        "  ",
        "'ll",
        "\u00a0",
        "\u2028",
        "\x85",
        "\x1c",
        "\u3000",
        "▁",
        "²",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(500)
    ]
    unicode_text = " a".join(map(chr, [*range(0x800), *range(0x2000, 0x3100)]))
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        unicode_text,
        "<|endoftext|> <unk> <s> <unknown token>",
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    tokens = read_ranks(tokenizer_file(name))
    texts = make_edge_case_texts()
    bpe = ByteBpe(tokens)
    reference_encode = make_tiktoken_encoder(tokens)
    encoded_df = documents(spark, texts).withColumn("ids", bpe.encode("text"))
    rows = encoded_df.select(
        "text", "ids", token_count("ids"), bpe.decode("ids")
    ).collect()
    assert len(rows) == len(texts)
    for text, ids, count, decoded in rows:
        assert (ids, 4 * count, decoded) == (
            reference_encode(text),
            len(ids),
            (text or "").encode(),
        )


def test_serialized_model_loads_in_sentencepiece_and_merges_by_rank():
    model = serialize_model([*SINGLE_BYTES, b"bc", b"ab", b" a"])
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert processor.get_score(257) == -257
    assert processor.encode(to_letters(b" abc")) == [258, 256]


def test_whole_word_matches_token_unreachable_by_merges(spark):
    ids_col = ByteBpe([*SINGLE_BYTES, b"xyz"]).encode("text")
    assert documents(spark, ["xyz"]).select(ids_col).first()[0] == (256).to_bytes(
        4, "little"
    )


def test_encode_preserves_duplicate_rows_and_handles_empty_input(spark):
    ids_col = ByteBpe(SINGLE_BYTES).encode("text")
    assert (
        len(make_edge_case_documents(spark, "ids").withColumn("ids", ids_col).collect())
        == 12
    )
    assert documents(spark, []).select(ids_col).collect() == []


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        ByteBpe.from_ranks(tmp_path / "short.tiktoken")


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, small_sample):
    reference_encode = make_tiktoken_encoder(
        read_ranks(tokenizer_file(queries.RANKS_FILE))
    )
    results_by_id = index_by_doc_id(queries.bpe_round_trip(spark, small_sample))
    for row in queries.read(spark, small_sample, "documents").collect():
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (reference_encode(row.text), row.text.encode())
        ]
        assert list(results_by_id[row.doc_id][1:]) == [
            len(reference_encode(row.text)) // 4,
            *digests,
        ]
