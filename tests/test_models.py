"""Test fitted models against dense linear algebra solutions or by accuracy on held-out cars."""

import math
import re
import unicodedata

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwatch.models import catalog, fair_price, location_effects, price_cuts, training
from lotwatch.plans import valuation, valuation_sql, vehicles
from lotwatch.sources.tables import read_tables
from tests.builders import car, price, read_rows, table, write_folder
from tests.comparing import assert_same_rows, connect_duckdb


def load_plausible_cars(folder):
    return connect_duckdb(folder).sql(valuation_sql.PLAUSIBLE_CARS).df().set_index("id")


def to_pandas_by_id(df):
    return pd.DataFrame(df.collect(), columns=df.columns).set_index("id").sort_index()


@pytest.mark.parametrize("data", ["sample", "unruly"])
def test_location_effects_match_ridge_solution(spark, request, data):
    folder = request.getfixturevalue(data)
    if data == "unruly":
        request.getfixturevalue("split_hot_keys")
    cars = load_plausible_cars(folder).dropna(subset="location").query("location != ''")
    segments = pd.get_dummies(
        cars.groupby(["make", "model", "year"]).ngroup(), dtype=float
    )
    locations = pd.get_dummies(cars.location, dtype=float)
    num_locations = locations.shape[1]
    design = np.hstack([locations, segments])
    design = np.vstack([design, np.eye(num_locations, design.shape[1])])
    targets = np.concatenate([cars.log_price, np.zeros(num_locations)])
    effects = np.linalg.solve(design.T @ design, design.T @ targets)[:num_locations]

    tables = read_tables(spark, folder, "cars", "prices")
    result = location_effects.location_price_effects(*tables)
    assert_same_rows(
        result,
        zip(locations.columns, map(int, locations.sum()), np.exp(effects).tolist()),
    )


def test_fair_price_model_halves_baseline_error_without_leakage(spark, sample):
    plausible_cars = load_plausible_cars(sample)
    latest_date = max(row["first_seen"] for row in read_rows(sample, "cars"))
    is_recent = (pd.Timestamp(latest_date) - plausible_cars.first_seen).dt.days < 28
    scored = to_pandas_by_id(valuation.fair_price_model(spark, sample))
    assert (
        scored.first_price.to_dict() == plausible_cars.first_price[is_recent].to_dict()
    )

    def error(predicted):
        return (abs(predicted - scored.first_price) / scored.first_price).median()

    assert (
        error(scored.fair_price)
        <= error(plausible_cars.first_price[~is_recent].median()) / 2
    )

    cars, prices = read_tables(spark, sample, "cars", "prices")
    tripled = F.when(F.col("car_id").isin(scored.index.tolist()), 3).otherwise(
        1
    ) * F.col("price")
    rescored = to_pandas_by_id(
        fair_price.predict_recent_fair_prices(cars, prices.withColumn("price", tripled))
    )
    assert np.allclose(rescored.fair_price, scored.fair_price, rtol=1e-9)


def test_price_model_keeps_input_columns_and_requires_convergence(
    spark, small_sample, monkeypatch
):
    cars = training.get_plausible_cars(
        *read_tables(spark, small_sample, "cars", "prices")
    )
    scored = fair_price.PriceModel.fit(cars, text_slots=1024).appraise(cars)
    assert (
        scored.columns == [*cars.columns, "fair_price"]
        and scored.first().fair_price > 0
    )
    monkeypatch.setattr(training, "MAX_ITERATIONS", 3)
    with pytest.raises(training.NotConvergedError):
        fair_price.PriceModel.fit(cars, text_slots=1024)


def test_price_cut_model_meets_auc_threshold_without_leakage(spark, sample):
    labels = (
        connect_duckdb(sample).sql(valuation_sql.EARLY_PRICE_CUTS).df().set_index("id")
    )
    scored = to_pandas_by_id(valuation.price_cut_model(spark, sample))
    assert (
        scored.was_cut.to_dict()
        == labels.query("14 <= days_listed <= 41").was_cut.to_dict()
    )
    pos, neg = (
        scored.cut_probability[scored.was_cut == y].to_numpy() for y in (True, False)
    )
    assert (pos[:, None] > neg).mean() >= 0.62

    first_price_ids = {}
    for row in sorted(
        read_rows(sample, "prices"), key=lambda row: (row["date"], row["id"])
    ):
        first_price_ids.setdefault(row["car_id"], row["id"])
    uncut_prices = [
        (
            {**row, "price": 1e6}
            if row["car_id"] in scored.index
            and row["id"] != first_price_ids[row["car_id"]]
            else row
        )
        for row in read_rows(sample, "prices")
    ]
    [cars] = read_tables(spark, sample, "cars")
    rescored = to_pandas_by_id(
        price_cuts.predict_price_cuts(cars, table(spark, "prices", uncut_prices))
    )
    assert not rescored.was_cut.any()
    assert np.allclose(rescored.cut_probability, scored.cut_probability, atol=1e-6)


def test_predictions_stay_in_valid_range_on_dirty_data(spark, unruly):
    fair_prices = [
        row.fair_price for row in valuation.fair_price_model(spark, unruly).collect()
    ]
    assert fair_prices and all(0 < value < math.inf for value in fair_prices)
    probs = [
        row.cut_probability
        for row in valuation.price_cut_model(spark, unruly).collect()
    ]
    assert probs and all(0 <= value <= 1 for value in probs)


def test_models_handle_zero_variance_features(spark, tmp_path):
    days = [1, 1, 30, 50]
    folder = write_folder(
        tmp_path,
        cars=[car(n, day_number) for n, day_number in enumerate(days)],
        prices=[price(n, n, day_number, 9000) for n, day_number in enumerate(days)],
    )
    assert_same_rows(
        valuation.fair_price_model(spark, folder), [(2, 9e3, 9e3), (3, 9e3, 9e3)]
    )
    assert_same_rows(valuation.price_cut_model(spark, folder), [(2, False, 0.0)])
    assert_same_rows(valuation.market_tiers(spark, folder), [(n, 1) for n in range(4)])


def test_tiers_are_compact_and_ordered_by_price(spark, sample):
    cars = (
        load_plausible_cars(sample).dropna(subset="mileage").astype({"mileage": float})
    )
    cars = cars[cars.mileage.between(1, 1_000_000)].sort_index()
    tier = to_pandas_by_id(valuation.market_tiers(spark, sample)).tier
    assert tier.index.tolist() == cars.index.tolist()
    mean_prices = cars.first_price.groupby(tier).mean()
    assert (
        mean_prices.index.tolist() == [1, 2, 3, 4, 5]
        and mean_prices.is_monotonic_increasing
    )

    points = cars[["log_price", "year", "mileage"]].astype(float)
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(tier).mean().to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(cars)), tier - 1]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.4 * points.size


def test_catalog_names_match_url_slugs(spark, sample):
    """Use the make and model in two sample sites' URLs as labels; the catalog never reads URLs."""

    def slugify(name):
        ascii_name = (
            unicodedata.normalize("NFD", name).encode("ascii", "ignore").decode()
        )
        return ascii_name.lower().replace(" ", "-")

    learned = {
        row.id: row for row in vehicles.learn_model_catalog(spark, sample).collect()
    }
    cars = read_rows(sample, "cars")
    assert learned.keys() == {row["id"] for row in cars}
    is_correct = [
        slugify(f"{learned[row['id']].make} {learned[row['id']].model}") == url_match[1]
        for row in cars
        if row["model"]
        and (url_match := re.search(r"/([a-z-]+-[a-z]+)(/|-n)\d", row["url"]))
    ]
    assert len(is_correct) > 2000 and np.mean(is_correct) >= 0.99


def test_catalog_handles_typos_and_promotional_text(spark):
    # The makes, typos and promotional text are synthetic test data.
    models = {
        "Arvo": ["Lynx", "Otter", "Heron"],
        "Grand Brik": ["Mule", "Bison", "Camel"],
    }
    entries = [
        (make, model, trim)
        for make, names in models.items()
        for model in names
        for trim in ("Sport", "2.0 4x4", None)
    ]
    cases = {
        "Selling Arvo Lynx Sport": ("Arvo", "Lynx", "Sport"),
        "For sale: ARVO\xa0OTTER  sport like new": ("Arvo", "Otter", "Sport"),
        "\u200bÁrvo Heron one owner": ("Arvo", "Heron", None),
        "Grnd Brik Mule 2.0 4x4 "
        + "must go " * 2000: ("Grand Brik", "Mule", "2.0 4x4"),
        **{
            f"Grand {typo} {model}": ("Grand Brik", model, None)
            for typo in ("Brek", "Brk", "Briik")
            for model in models["Grand Brik"]
        },
        "Grand Brik Bisson Sport": ("Grand Brik", "Bison", "Sport"),
        "Grand Brik": ("Grand Brik", None, None),
        "Rarity One": ("Rarity", "One", None),
        " ": (None, None, None),
        None: (None, None, None),
    }
    examples = [(" ".join(filter(None, entry)), entry) for entry in entries] * 40
    examples += cases.items()
    cars = table(
        spark, "cars", [car(n, title=title) for n, (title, _) in enumerate(examples)]
    )
    expected = [(n, title, *entry) for n, (title, entry) in enumerate(examples)]
    assert_same_rows(catalog.assign_to_catalog(cars), expected)


def test_catalog_learns_multiword_names(spark):
    # The names are synthetic test data.
    models = {
        "Arvo": ["Land Runner", "Grand Vista", "Lynx"],
        "Brik": ["Camel", "Grand Mule", "Grand Bison"],
        "Van Der Holt": ["Petrel", "Sea King Tourer", "Skua"],
        "Nord Star": ["Fjord Cruiser", "Elk"],
    }
    entries = [
        (make, model, trim)
        for make, names in models.items()
        for model in names
        for trim in (
            ["Sport"] if make in ("Arvo", "Brik") else ["Sport", "Long Range", None]
        )
    ] * 40
    titles = [" ".join(filter(None, entry)) for entry in entries]
    cars = table(spark, "cars", [car(n, title=title) for n, title in enumerate(titles)])
    expected = [
        (n, title, *entry) for n, (title, entry) in enumerate(zip(titles, entries))
    ]
    assert_same_rows(catalog.assign_to_catalog(cars), expected)
