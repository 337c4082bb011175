"""Test that hot keys are detected and distributed across tasks without changing results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from lotwatch.skew import Groups, hot_keys, lookup, narrowed, slices
from lotwatch.skew.folds import greatest, least, nearest, total
from lotwatch.sources.scratch import stage
from tests.comparing import assert_same_rows


def make_skewed_rows():
    rng = random.Random(5)
    keys = ["hot"] * 120 + [None] * 40 + [f"cold {n % 20}" for n in range(60)]
    sort_values = rng.sample(range(-(2**62), 2**62, 2**50), len(keys))
    values = [rng.choice([None, None, 1, 2, 3, 50]) for _ in keys]
    return list(zip(keys, sort_values, values))


SKEWED_ROWS = make_skewed_rows()


@pytest.fixture(scope="module")
def lopsided(spark):
    return stage(
        spark.createDataFrame(SKEWED_ROWS, "key string, place long, value long"),
        "lopsided",
    )


@pytest.fixture(scope="module")
def one_third_hot(spark):
    """Return rows whose hot key has skewed sort values, so equal-width slices would be unbalanced."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    sort_value = (F.col("id") ** 3).cast("long")
    df = spark.range(150_000).select(key.alias("key"), sort_value.alias("place"))
    return stage(df, "one-third-hot")


@pytest.fixture
def cluster_like(settings):
    settings(
        {
            hot_keys.MIN_HOT_ROWS: 1000,
            hot_keys.SMALL_INPUT_BYTES: 0,
            "spark.sql.shuffle.partitions": 12,
        }
    )


@pytest.mark.parametrize("side", ["before", "after"])
@pytest.mark.parametrize("max_cuts", [3, slices.MAX_CUTS])
def test_running_aggregates_span_slice_boundaries(
    lopsided, split_hot_keys, monkeypatch, side, max_cuts
):
    monkeypatch.setattr(slices, "MAX_CUTS", max_cuts)
    groups = Groups.of(lopsided.union(lopsided), "key").in_order("place", copies=True)
    aggregates = {
        agg_fn.__name__: agg_fn("value") for agg_fn in (nearest, least, greatest, total)
    }
    expected, seen_by_key = [], {}
    for key, sort_value, value in sorted(
        SKEWED_ROWS, key=lambda row: row[1], reverse=side == "after"
    ):
        values = seen_by_key.setdefault(key, [])
        results = (
            (values[-1], min(values), max(values), sum(values))
            if values
            else [None] * 4
        )
        expected.append((key, sort_value, value, *results))
        values += [] if value is None else [value]
    assert_same_rows(getattr(groups, side)(**aggregates).rows(), expected)


def test_weighted_medians(lopsided, split_hot_keys):
    weighted_df = lopsided.dropna(subset="value").withColumn(
        "place", F.col("place").cast("double")
    )
    actual_df = (
        Groups.of(weighted_df, "key").with_median("place", F.col("value")).rows()
    )
    expanded_by_key = {}
    for key, value, weight in SKEWED_ROWS:
        expanded_by_key.setdefault(key, []).extend([float(value)] * (weight or 0))
    expected = [
        (key, statistics.median(values), len(values))
        for key, values in expanded_by_key.items()
        if values
    ]
    assert_same_rows(
        actual_df.select("key", "median", "group_size").distinct(), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_standard_join(spark, lopsided, split_hot_keys, how):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('cold 3', 2), (NULL, 3) AS names(key, label)"
    )
    expected = lopsided.join(lookup_df, "key", how).collect()
    assert_same_rows(lookup(lopsided, lookup_df, "key", how=how), expected)


def test_keys_beyond_hot_key_limit_are_also_split(
    lopsided, split_hot_keys, monkeypatch
):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 1)
    groups = Groups.of(lopsided, "key").with_totals(size=F.count("*"))
    assert groups.hot.count() == len(SKEWED_ROWS)
    sizes_df = groups.rows().filter("size > 3").groupBy("key", "size").count()
    assert_same_rows(sizes_df, [("hot", 120, 120), (None, 40, 40)])


@pytest.mark.parametrize(
    "lead",
    [
        "4611686018427387904 + place % 5",
        "array(-0.0D, 0.0D, double('nan'), double('inf'), double('-inf'))[int(pmod(place, 5))]",
    ],
)
def test_preserves_order_of_large_longs_and_special_doubles(
    lopsided, split_hot_keys, lead
):
    df = lopsided.withColumn("lead", F.expr(lead))
    numbered_df = (
        Groups.of(df, "key").in_order("lead", "place").numbered("position").rows()
    )
    expected_df = df.selectExpr(
        "key", "place", "rank() OVER (PARTITION BY key ORDER BY lead, place)"
    )
    assert_same_rows(
        numbered_df.select("key", "place", "position"), expected_df.collect()
    )


@pytest.mark.parametrize("order", [["place"], ["day", "place"]])
def test_hot_key_is_distributed_across_tasks(one_third_hot, cluster_like, order):
    single_day_df = one_third_hot.withColumn("day", F.expr("DATE '2024-01-01'"))
    numbered_df = (
        Groups.of(single_day_df, "key").in_order(*order).numbered("position").rows()
    )
    by_task = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .filter("key = -1")
        .groupBy("task")
    )
    tasks = by_task.agg(
        F.count("*").alias("rows"), F.sum("position").alias("positions")
    ).collect()
    assert sum(task.positions for task in tasks) == sum(range(50_001))
    assert max(task.rows for task in tasks) < 50_000 / 4


def test_deduplicates_rows_before_shuffle(one_third_hot, cluster_like):
    duplicates_df = one_third_hot.withColumn("place", F.expr("if(key = -1, 7, place)"))
    assert (
        Groups.of(duplicates_df, "key").in_order("place", copies=True).hot.count() == 1
    )


def test_uniform_keys_skip_skew_handling(one_third_hot, cluster_like):
    assert Groups.of(one_third_hot.filter("key >= 0"), "key").hot is None


def test_prefilter_broadcasts_only_small_key_sets(spark, one_third_hot, cluster_like):
    keys_df = spark.range(1, 3).toDF("key")
    assert {row.key for row in narrowed(one_third_hot, "key", keys_df).collect()} == {
        1,
        2,
    }
    assert narrowed(one_third_hot, "key", keys_df, at_most=10**9) is one_third_hot


def test_splits_all_keys_when_hot_key_limit_is_exceeded(
    lopsided, split_hot_keys, monkeypatch
):
    def build_query():
        groups = Groups.of(lopsided.dropna(subset="value"), "key")
        sizes_df = lopsided.groupBy("key").count()
        enriched_groups = (
            groups.with_median("value")
            .in_order("place")
            .numbered("n")
            .lookup(sizes_df, "left")
        )
        return groups, enriched_groups.rows()

    expected = build_query()[1].collect()
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 1)
    groups, actual_df = build_query()
    assert groups.ordinary.isEmpty() and not groups.hot_keys.few
    assert_same_rows(actual_df, expected)
