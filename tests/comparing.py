"""Order-insensitive row comparisons, with a tolerance for floating-point summation order."""

import math
from pathlib import Path

import duckdb

from lotwatch.sources.schemas import INPUT_TABLES


def connect_duckdb(data_dir):
    """Return a DuckDB connection with each input table registered as a view."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(
            name
        )
    return connection


def assert_same_rows(actual_df, expected):
    """Assert that ``actual_df`` contains exactly the expected rows, in any order.

    ``expected`` holds tuples, or dicts that include every column of ``actual_df``.
    """
    expected = [
        (
            tuple(row[name] for name in actual_df.columns)
            if isinstance(row, dict)
            else tuple(row)
        )
        for row in expected
    ]
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual_df, query, data_dir):
    relation = connect_duckdb(data_dir).sql(query)
    assert actual_df.columns == relation.columns
    assert_same_rows(actual_df, relation.fetchall())


def _row_sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
