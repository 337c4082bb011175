"""Test each query against its reference SQL and check the invariants shared by all queries."""

import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from lotwatch.plans.registry import get_all_queries, get_all_statements
from tests.comparing import assert_matches_sql

QUERIES = get_all_queries()
STATEMENTS = get_all_statements()

SKEW_HANDLING_QUERIES = [
    "approx_promoted_listings",
    "backfill_late_sightings",
    "classify_observations",
    "comparable_listings",
    "cross_site_duplicates",
    "find_deals",
    "latest_prices",
    "listing_lifetimes",
    "listing_price_summary",
    "match_known_listings",
    "merge_observation_batch",
    "persist_history",
    "price_outliers",
    "refresh_average_prices",
    "relisting_chains",
    "repair_store",
    "store_integrity_audit",
    "stream_average_prices",
    "stream_price_drop_alerts",
    "stream_price_tracking",
    "vehicle_clusters",
    "weekly_market_trend",
]
SLOW_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")
EMPTY_INPUT_ROW_COUNTS = {
    "total_listings": 1,
    "repriced_listing_count": 1,
    "market_report": 2,
}


@pytest.fixture(scope="module")
def finished():
    return {}


@pytest.fixture
def result_on(request, spark, finished, name):
    """Return a function that gets the query's result for an input folder.

    Small queries spend most of their time waiting, so all cases of a test run concurrently.
    """

    def run_query(query_name, folder):
        result = QUERIES[query_name](spark, folder)
        rows = result.collect()
        plan = result._jdf.queryExecution().executedPlan().toString()
        return SimpleNamespace(columns=result.columns, collect=lambda: rows, plan=plan)

    def get_result(folder):
        if request.function not in finished:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            queries = [case.callspec.params["name"] for case in reversed(cases)]
            with ThreadPoolExecutor(6) as pool:
                finished[request.function] = {
                    q: pool.submit(run_query, q, folder) for q in queries
                }
        return finished[request.function][name].result()

    return get_result


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_data(result_on, sample, name, monkeypatch):
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args):
        assert not SLOW_OPERATOR_PATTERN.search(
            writer._df._jdf.queryExecution().sparkPlan().toString()
        )
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
    result = result_on(sample)
    assert_matches_sql(result, STATEMENTS[name], sample)
    assert not SLOW_OPERATOR_PATTERN.search(result.plan)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_dirty_data(result_on, unruly, name):
    assert_matches_sql(result_on(unruly), STATEMENTS[name], unruly)


@pytest.mark.parametrize("name", SKEW_HANDLING_QUERIES)
def test_hot_key_splitting_preserves_results(result_on, unruly, split_hot_keys, name):
    assert_matches_sql(result_on(unruly), STATEMENTS[name], unruly)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(result_on, no_rows, name):
    assert len(result_on(no_rows).collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
