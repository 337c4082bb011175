"""Entity resolution: identify listings that refer to the same physical vehicle.

Many listings can share the same match keys, so these operators avoid pairwise comparisons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_non_empty, all_positive
from lotwatch.operators import graph
from lotwatch.operators.prices import with_first_price
from lotwatch.skew import Groups, greatest, least, lookup, total
from lotwatch.sources.scratch import stage

#: Blocking keys: listings with equal values in these columns are match candidates.
MATCH_KEYS = ("title", "year", "location")


def cross_site_duplicates(
    cars: DataFrame, prices: DataFrame, max_days_apart: int = 3
) -> DataFrame:
    """Find each car's closest-priced match per other site, first seen within ``max_days_apart``.

    Each car emits a probe row per other site for its first-seen day, and a candidate row
    (``is_offer``) for every day in range. Probes and candidates are sorted together by price per
    day and site, so the best match is the nearest candidate before or after each probe.
    """
    valid_cars = cars.filter(all_non_empty("title", "location") & all_positive("year"))
    priced_cars = (
        with_first_price(valid_cars, prices)
        .filter(all_positive("first_price"))
        .select("id", "website", *MATCH_KEYS, "first_seen", "first_price")
    )
    is_candidate = F.col("is_offer")
    price = F.col("first_price")

    def build_candidate(tie_break: Column) -> Column:
        return F.when(
            is_candidate, F.struct(price.alias("price"), tie_break.alias("tie"), "id")
        )

    def score_match(side: str) -> Column:
        gap = F.abs(F.col(f"{side}.price") - price).alias("gap")
        return F.when(F.isnotnull(side), F.struct(gap, f"{side}.id", f"{side}.price"))

    candidate_count = total(is_candidate.cast("long"))
    matched = (
        Groups.of(priced_cars, *MATCH_KEYS, like=valid_cars)
        .with_totals(sites=F.collect_set("website"))
        .map(lambda df: _build_match_candidates(df, max_days_apart))
        .in_order("first_price", "id", within=["day", "site"])
        .before(
            below=greatest(build_candidate(F.bitwise_not("id"))),
            offers_below=candidate_count,
        )
        .after(above=least(build_candidate(F.col("id"))), offers_above=candidate_count)
        .rows()
        .filter(~is_candidate & (F.isnotnull("below") | F.isnotnull("above")))
        .withColumn("best", F.least(score_match("below"), score_match("above")))
    )
    return matched.select(
        "id",
        F.col("site").alias("other_website"),
        "first_price",
        (F.zeroifnull("offers_below") + F.zeroifnull("offers_above")).alias(
            "candidates"
        ),
        F.col("best.id").alias("other_id"),
        F.col("best.price").alias("other_price"),
    )


def vehicle_clusters(cars: DataFrame, prices: DataFrame) -> DataFrame:
    """Assign each car a ``vehicle_id``, with the vehicle's listing and site counts and first date.

    Cars are linked by site and listing id, by match keys and mileage, or by match keys, first-seen
    date and first price. Each connected component is one vehicle.
    """
    valid_cars = cars.filter(all_non_empty("title", "location") & (F.col("year") != 0))
    priced_cars = with_first_price(valid_cars, prices).filter(F.col("first_price") != 0)
    first_sighting_keys = ("first_price", "first_seen", *MATCH_KEYS)
    match_groups = [
        Groups.of(
            cars.filter(all_non_empty("website", "listing_id")), "listing_id", "website"
        ),
        Groups.of(valid_cars.filter(F.col("mileage") != 0), "mileage", *MATCH_KEYS),
        Groups.of_derived(
            priced_cars.select("id", *first_sighting_keys), *first_sighting_keys
        ),
    ]
    edges = stage(
        reduce(DataFrame.union, map(_build_star_edges, match_groups)), "edges"
    )
    components = graph.connected_components(edges).withColumnRenamed("node", "id")
    members = (
        cars.select("id", "website", "first_seen")
        .join(components, "id", "left")
        .select(
            "id",
            F.coalesce("component", "id").alias("vehicle_id"),
            "website",
            "first_seen",
        )
    )
    vehicles = Groups.of(
        members,
        "vehicle_id",
        like=components.withColumnRenamed("component", "vehicle_id"),
    ).with_totals(
        listings=F.count("*"),
        sites=F.collect_set("website"),
        vehicle_first_seen=F.min("first_seen"),
    )
    return vehicles.rows().select(
        "id",
        "vehicle_id",
        "listings",
        F.size("sites").cast("long").alias("websites"),
        "vehicle_first_seen",
    )


def relisting_chains(
    cars: DataFrame, min_days: int = 3, max_days: int = 30, max_mileage_gap: int = 1000
) -> DataFrame:
    """Trace each reposted car through its predecessors to the original listing.

    The predecessor is the most recent listing with the same site and match keys that was first seen
    ``min_days`` to ``max_days`` earlier, with the same mileage or up to ``max_mileage_gap`` less.
    """
    posting_keys = ("website", *MATCH_KEYS, "first_seen", "mileage")
    valid_cars = cars.filter(
        all_non_empty("title", "location") & all_positive("year", "mileage")
    )
    postings = valid_cars.groupBy(*posting_keys).agg(F.max("id").alias("id"))
    predecessors = _find_predecessors(postings, min_days, max_days, max_mileage_gap)
    reposts = Groups.of(valid_cars, *posting_keys).lookup(predecessors).rows()
    reposts = stage(reposts.select("id", "predecessor_id", "first_seen"), "reposts")
    chains = graph.find_roots(
        reposts.selectExpr("id AS node", "predecessor_id AS parent")
    )
    originals = cars.selectExpr("id AS root", "first_seen AS original_day")
    dated_chains = lookup(chains, originals, "root").withColumnRenamed("node", "id")
    return reposts.join(dated_chains, "id").select(
        "id",
        "predecessor_id",
        F.col("root").alias("original_id"),
        F.col("steps").alias("reposts"),
        F.datediff("first_seen", "original_day")
        .cast("long")
        .alias("days_since_original"),
    )


def _build_match_candidates(cars: DataFrame, max_days_apart: int) -> DataFrame:
    """Explode each car into probe and candidate (``is_offer``) rows by ``day`` and ``site``."""

    def build_entry(day: Column, site: Column, is_offer: bool) -> Column:
        return F.struct(
            day.alias("day"), site.alias("site"), F.lit(is_offer).alias("is_offer")
        )

    candidates = [
        build_entry(F.date_add("first_seen", offset), F.col("website"), is_offer=True)
        for offset in range(-max_days_apart, max_days_apart + 1)
    ]
    probes = F.transform(
        F.array_remove("sites", F.col("website")),
        lambda site: build_entry(F.col("first_seen"), site, is_offer=False),
    )
    entries = F.inline(F.concat(F.array(*candidates), probes))
    return cars.filter(F.size("sites") > 1).select(
        "id", *MATCH_KEYS, "first_price", entries
    )


def _build_star_edges(alike: Groups) -> DataFrame:
    """Connect each group as a star graph, with one edge from each other member to the lowest id."""
    with_min_id = alike.with_totals(low=F.min("id")).rows()
    return with_min_id.filter(F.col("id") != F.col("low")).select(
        F.col("id").alias("high"), "low"
    )


def _find_predecessors(
    postings: DataFrame, min_days: int, max_days: int, max_mileage_gap: int
) -> DataFrame:
    """Find the ``predecessor_id`` of each distinct posting that has one.

    Mileage is bucketed into bands of width ``max_mileage_gap + 1``. A posting's allowed range spans
    the start of its own band and the end of the band below, so two running maxima cover it. A band
    holds at most one posting per mileage and day, which bounds window size even for skewed keys.

    Within a band, a posting is a probe on its first-seen day and a candidate on each later day in
    range that has a probe.
    """
    band_width = max_mileage_gap + 1
    band_window = Window.partitionBy("band", "website", *MATCH_KEYS)
    probe_day = F.when(~F.col("from_below"), F.col("first_seen"))
    banded_postings = (
        postings.withColumn("from_below", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "band",
            F.expr(f"mileage DIV {band_width}") + F.col("from_below").cast("int"),
        )
        .withColumn("offset", F.col("mileage") % band_width)
        .withColumn("days", F.collect_set(probe_day).over(band_window))
    )

    def is_candidate_or_probe(day: Column) -> Column:
        days_apart = F.datediff(day, "first_seen")
        return days_apart.between(min_days, max_days) | (
            (days_apart == 0) & ~F.col("from_below")
        )

    is_probe = F.col("day") == F.col("first_seen")
    candidate = F.struct("first_seen", "id")
    day_window = Window.partitionBy("band", "day", "website", *MATCH_KEYS)
    same_band_match = F.max(F.when(~is_probe & ~F.col("from_below"), candidate)).over(
        day_window.orderBy("offset")
    )
    lower_band_match = F.max(F.when(F.col("from_below"), candidate)).over(
        day_window.orderBy(F.desc("offset")).rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        banded_postings.withColumn(
            "day", F.explode(F.filter("days", is_candidate_or_probe))
        )
        .withColumn(
            "predecessor_id", F.greatest(same_band_match, lower_band_match)["id"]
        )
        .filter(is_probe & F.isnotnull("predecessor_id"))
        .select("website", *MATCH_KEYS, "first_seen", "mileage", "predecessor_id")
    )
