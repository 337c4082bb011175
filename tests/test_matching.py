"""Test graph algorithms and listing matching on edge cases that are rare in the sample data."""

import random

import pytest

from lotwatch.operators import graph, market
from lotwatch.plans import market_sql, vehicles, vehicles_sql
from lotwatch.sources.tables import read_tables
from tests.builders import car, price, write_folder
from tests.comparing import assert_matches_sql, assert_same_rows


def test_find_roots_resolves_long_chain(spark):
    parents = spark.range(1, 200).selectExpr("id AS node", "id - 1 AS parent")
    assert_same_rows(
        graph.find_roots(parents), [(node, 0, node) for node in range(1, 200)]
    )


def test_connected_components_on_long_paths_with_random_ids(spark):
    nodes = random.Random(3).sample(range(-500, 500), 120)
    paths = [nodes[:100], nodes[100:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    result = graph.connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert_same_rows(
        result, [(n, min(path)) for path in paths for n in path if n != min(path)]
    )


def test_relisting_chains_at_day_and_mileage_boundaries(spark, tmp_path):
    cases = [
        (mileage, mileage_delta, gap_days)
        for mileage in (1, 1000, 1001, 1002, 2001, 2002)
        for mileage_delta in (-1, 0, 999, 1000, 1001)
        for gap_days in (2, 3, 30, 31)
    ]
    cars = []
    for n, (mileage, mileage_delta, gap_days) in enumerate(cases):
        cars.append(car(2 * n, 0, f"Arvo {n}", mileage=mileage))
        cars.append(
            car(2 * n + 1, gap_days, f"Arvo {n}", mileage=mileage + mileage_delta)
        )
    chains = vehicles.relisting_chains(spark, write_folder(tmp_path, cars=cars))
    expected = [
        (2 * n + 1, 2 * n, 2 * n, 1, gap_days)
        for n, (_, mileage_delta, gap_days) in enumerate(cases)
        if 0 <= mileage_delta <= 1000 and 3 <= gap_days <= 30
    ]
    assert_same_rows(chains, expected)


@pytest.mark.parametrize("mileages", [3, 400])
def test_comparables_across_ties_and_block_boundaries(
    spark, tmp_path, monkeypatch, mileages
):
    monkeypatch.setattr(market, "_MILEAGES_PER_BLOCK", 12)
    rng = random.Random(mileages)
    cars = [car(n, mileage=rng.randint(1, mileages)) for n in range(150)]
    folder = write_folder(
        tmp_path, cars=cars, prices=[price(n, n, 1, n + 1) for n in range(150)]
    )
    result = market.comparable_listings(*read_tables(spark, folder, "cars", "prices"))
    assert_matches_sql(result, market_sql.COMPARABLE_LISTINGS, folder)


def test_unify_make_spellings(spark, tmp_path):
    # The misspelt makes are synthetic test data.
    cases = {
        "Zéla": (95, "Zéla"),
        "ZE\u0301LA": (5, "Zéla"),
        "Zelo": (10, "Zéla"),
        "Zelox": (1, "Zelo"),
        "Zel": (1, "Zéla"),
        "\U0001f697Zela": (1, "Zéla"),
        "Zlea": (1, "Zlea"),
        "Zelu": (11, "Zelu"),
        "Z" * 3000: (1, "Z" * 3000),
    }
    makes = [make for make, (count, _) in cases.items() for _ in range(count)]
    folder = write_folder(
        tmp_path, cars=[car(n, make=make) for n, make in enumerate(makes)]
    )
    result = vehicles.unify_make_spellings(spark, folder)
    assert_same_rows(result, [(make, *expected) for make, expected in cases.items()])
    assert_matches_sql(result, vehicles_sql.UNIFY_MAKE_SPELLINGS, folder)
