"""Test that sketch estimates stay within their stated error bounds."""

import math

import pytest

from lotwatch.operators.sketches import QUANTILES, estimate_distinct_listings
from lotwatch.plans import supply, supply_sql
from tests.comparing import connect_duckdb


@pytest.mark.parametrize("data", ["sample", "unruly"])
def test_distinct_listing_estimates_within_tolerance(spark, request, data):
    input_dir = request.getfixturevalue(data)
    exact_rows = (
        connect_duckdb(input_dir).sql(supply_sql.EXACT_DISTINCT_LISTINGS).fetchall()
    )
    approx_rows = supply.approx_distinct_listings(spark, input_dir).collect()
    estimates = {row[:3]: row[3] for row in approx_rows}
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_rows}, rel=0.05, abs=2
    )


def test_distinct_listing_estimates_at_high_cardinality(spark):
    sightings_df = spark.range(600_000).selectExpr(
        "concat('/car/', id % 300000) AS url",
        "'north' AS website",
        "date_add(DATE '2024-01-01', int(id DIV 300000) * 7) AS observed_on",
    )
    estimates = [
        row.listings for row in estimate_distinct_listings(sightings_df).collect()
    ]
    assert estimates == pytest.approx([300_000] * 6, rel=0.02)


@pytest.mark.parametrize("data", ["sample", "unruly"])
def test_price_quantiles_within_rank_tolerance(spark, request, data):
    input_dir = request.getfixturevalue(data)
    rows = connect_duckdb(input_dir).sql(supply_sql.WEEKLY_SORTED_PRICES).fetchall()
    prices_by_group = {(week, make): prices for week, make, prices in rows}
    for row in supply.approx_price_quantiles(spark, input_dir).collect():
        prices = prices_by_group.pop((row.week_start, row.make))
        assert row.listings == len(prices)
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * len(prices)), 1)
            assert (
                row[name]
                in prices[min_rank - 1 : math.ceil((quantile + 0.01) * len(prices))]
            )
    assert not prices_by_group
