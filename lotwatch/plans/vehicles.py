"""Queries for vehicle entity resolution and make and model name normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwatch.models import catalog
from lotwatch.operators import matching, spelling
from lotwatch.sources.tables import read_table, read_tables


def cross_site_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's most likely duplicate on every other site, with both asking prices."""
    return matching.cross_site_duplicates(
        *read_tables(spark, data_dir, "cars", "prices")
    )


def vehicle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings of the same physical vehicle across URLs, sites and relistings."""
    return matching.vehicle_clusters(*read_tables(spark, data_dir, "cars", "prices"))


def relisting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each reposted listing to its original."""
    return matching.relisting_chains(read_table(spark, data_dir, "cars"))


def unify_make_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a make to its canonical form."""
    return spelling.unify_make_spellings(read_table(spark, data_dir, "cars"))


def learn_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each listing's make, model and trim using a catalog learned from all titles."""
    return catalog.assign_to_catalog(read_table(spark, data_dir, "cars"))
