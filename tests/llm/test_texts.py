from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm.texts import TextBatch, iter_chunks, shingle_hashes

BATCHES = st.lists(st.none() | st.text("abAB é\x00\t\n", max_size=40), max_size=6)


def split(text):
    return (text or "").encode().lower().split()


@settings(deadline=None)
@given(BATCHES, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(batch, width):
    hashes = shingle_hashes(TextBatch.of(batch).hashes(), width)
    expected = [
        [
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(split, batch)
    ]
    assert hashes.sizes.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


@settings(deadline=None)
@given(BATCHES)
def test_values_are_counted_per_row(batch):
    hashes = TextBatch.of(batch).hashes()
    distinct, counts = hashes.counted()
    actual = dict(zip(zip(distinct.rows, distinct.values), counts))
    assert actual == Counter(zip(hashes.rows, hashes.values))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * pos + "y" + "x" * (99 - pos) for pos in range(100)]
    assert len(np.unique(TextBatch.of(variants).hashes().values)) == 100


def test_chunks_cover_column_without_splitting_rows():
    column = pa.array(["ab", None, "c" * 50, "", "de", "f"])
    chunks = [TextBatch(column[rows]) for rows in iter_chunks(column, size=4)]
    assert [chunk.data for chunk in chunks] == [b"ab" + b"c" * 50, b"def"]
    assert sum(map(len, chunks)) == len(column)
