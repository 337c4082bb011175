"""Small synthetic text corpora for tests."""

import random

import pyarrow as pa

#: Texts that every operator must handle: null, blank, short, non-ASCII, repetitive and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Tiny tied text",
    "tiny  TIED\ttext",
    "naïve 東京 \U0001f697\u00a0no-break\u2003wide \x00 nul \x1c\x85 é\u0301 it's  \n\n done  ",
    "a" * 20_000,
    "again " * 30_000,
    "9" * 6_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, about a quarter of which are stop words."""
    return [
        (
            rng.choice(["the", "of", "and", "in"])
            if rng.random() < 0.25
            else "".join(rng.choices("abdeghilmnoprstu", k=rng.randint(3, 10)))
        )
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        edited[position : position + n_removed] = words(rng, n_added)
    return edited


def documents(spark, texts, ids=None):
    """Create a documents DataFrame. Ids default to consecutive integers from 0."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def make_edge_case_documents(spark, *extra_columns):
    """Create a DataFrame of ``EDGE_CASE_TEXTS`` plus a duplicate row and a row with a null id.

    ``extra_columns`` are added as constant columns to test for column name collisions.
    """
    ids = [*range(len(EDGE_CASE_TEXTS)), 4, None]
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[4], "a text without an id"], ids
    )
    extra_exprs = [f"'kept' AS `{name}`" for name in extra_columns]
    return docs_df.selectExpr("*", "CAST(NULL AS string) AS lang", *extra_exprs)


def index_by_doc_id(df):
    """Collect a DataFrame into a dict of rows keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}
