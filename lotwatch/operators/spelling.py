"""Correct typos by mapping rare spellings to similar, more frequent ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.columns import all_non_empty
from lotwatch.functions.text import folded
from lotwatch.skew import lookup
from lotwatch.sources.scratch import stage

#: A correction must be at least this many times as frequent as the typo it replaces.
TYPO_RATIO = 10


def most_common(text_col: str, weight_col: str) -> Column:
    """Return an aggregate that picks the highest-weight text, breaking ties in code point order."""
    return F.min(F.struct(-F.col(weight_col), F.col(text_col).alias("text")))["text"]


def find_typo_corrections(
    forms: DataFrame, ratio: int = TYPO_RATIO, scope: Sequence[str] = ()
) -> DataFrame:
    """Map each misspelled ``form`` to its ``target``, given distinct forms with a ``weight``.

    The target is the highest-weight form in the same ``scope`` at edit distance 1 with at least
    ``ratio`` times the weight. No pairwise comparison is needed: two forms are one edit apart if
    and only if they share a single-wildcard pattern, so only the top form per pattern is kept.
    """
    frequent = forms.filter(F.col("weight") >= ratio)
    matchable = forms.filter(
        F.length("form") <= frequent.agg(F.max(F.length("form")) + 1).scalar()
    )
    top_form_per_pattern = (
        _build_wildcard_patterns(frequent)
        .groupBy("pattern", *scope)
        .agg(
            most_common("form", "weight").alias("rival"),
            F.max("weight").alias("rival_weight"),
        )
    )
    return (
        _build_wildcard_patterns(matchable)
        .join(top_form_per_pattern, ["pattern", *scope])
        .filter(F.col("rival_weight") >= ratio * F.col("weight"))
        .groupBy(*scope, "form")
        .agg(most_common("rival", "rival_weight").alias("target"))
    )


def unify_make_spellings(cars: DataFrame, ratio: int = TYPO_RATIO) -> DataFrame:
    """Map each make to its canonical ``usual_make``, ignoring case, accents and typos."""
    makes = (
        cars.filter(all_non_empty("make"))
        .groupBy("make")
        .agg(F.count("*").alias("listings"))
    )
    makes = stage(makes.withColumn("form", folded("make")), "makes")
    forms = makes.groupBy("form").agg(
        F.sum("listings").alias("weight"),
        most_common("make", "listings").alias("usual_make"),
    )
    canonical_makes = (
        forms.select("form")
        .join(find_typo_corrections(forms, ratio), "form", "left")
        .withColumn("target", F.coalesce("target", "form"))
        .join(forms.select(F.col("form").alias("target"), "usual_make"), "target")
    )
    return lookup(makes, canonical_makes, "form").select(
        "make", "listings", "usual_make"
    )


def _build_wildcard_patterns(forms: DataFrame) -> DataFrame:
    """Explode each form into one wildcard pattern per substitution or insertion position.

    A pattern consists of the wildcard's position and the surrounding text. It is hashed to keep
    the join key short regardless of the form's length.
    """
    form, wildcard_index = F.col("form"), F.col("gap")
    prefix_length = F.floor(wildcard_index / 2).cast("int")
    suffix_start = prefix_length + 1 + wildcard_index % 2
    pattern_text = F.concat_ws(
        ":",
        prefix_length.cast("string"),
        F.left(form, prefix_length),
        F.substr(form, suffix_start),
    )
    return (
        forms.withColumn("gap", F.explode(F.sequence(F.lit(0), 2 * F.length(form))))
        .withColumn("pattern", F.unhex(F.sha2(pattern_text, 256)))
        .drop("gap")
    )
