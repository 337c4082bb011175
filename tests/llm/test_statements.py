import duckdb
import pytest

from lotwatch.llm import queries, queries_sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS, "embeddings"),
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS, "documents"),
    ],
    ids=["nearest_vectors", "similar_documents"],
)
def test_query_matches_reference_sql_on_sample(spark, sample, query, statement, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    actual = query(spark, sample)
    expected = connection.sql(statement)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())
