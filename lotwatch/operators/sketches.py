"""Crawl aggregations that can tolerate a bounded approximation error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_positive, week_start
from lotwatch.operators.history import filter_with_url
from lotwatch.skew import Groups

#: 2^15 registers give a standard error of 0.6%.
HLL_PRECISION = 15
#: A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_distinct_listings(sightings: DataFrame) -> DataFrame:
    """Estimate distinct URL counts per site and week, per site, per week and overall.

    Only HyperLogLog sketches are shuffled. The three coarser levels merge the site-week sketches.
    """
    sketches = (
        filter_with_url(sightings)
        .groupBy("website", week_start("observed_on").alias("week_start"))
        .agg(F.hll_sketch_agg("url", HLL_PRECISION).alias("sketch"))
    )
    estimates = sketches.cube("website", "week_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listings")
    )
    has_site = F.isnotnull("website")
    has_week = F.isnotnull("week_start")
    scope = (
        F.when(has_site & has_week, "site_week")
        .when(has_site, "site")
        .when(has_week, "week")
        .otherwise("all")
    )
    return estimates.select(scope.alias("scope"), "*")


def estimate_price_quantiles(sightings: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 per week and make from each URL's last known price that week."""
    weekly_prices = (
        filter_with_url(sightings)
        .filter(all_positive("price"))
        .groupBy(
            F.xxhash64("url"), "url", week_start("observed_on").alias("week_start")
        )
        .agg(F.max_by(F.struct("make", "price"), "seq").alias("last"))
        .select("week_start", "last.*")
    )
    estimates = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return weekly_prices.groupBy("week_start", "make").agg(
        F.count("*").alias("listings"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def find_promoted_listings(
    sightings: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Return the URLs that make up at least ``1 / share_denominator`` of their site's sightings.

    The exact total already requires a shuffle to deduplicate. Counting by URL reuses that
    shuffle, so a sketch would save nothing and the counts are exact.
    """
    counts = Groups.of(
        filter_with_url(sightings).select("website", "url", "seq"), "url"
    ).reduce(
        lambda df: df.distinct()
        .groupBy("website", "url")
        .agg(F.count("*").alias("sightings"))
    )
    site_totals = counts.groupBy("website").agg(
        F.sum("sightings").alias("site_sightings")
    )
    with_totals = counts.join(F.broadcast(site_totals), "website")
    return with_totals.filter(
        F.col("sightings") * share_denominator >= F.col("site_sightings")
    )
