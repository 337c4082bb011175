"""Infer makes, models and trims from listing titles without a predefined vocabulary.

Titles have the form ``[promotional text] make model [trim] [promotional text]``. Words are
classified using statistics across all listings:

* Makes start titles. A leading word (``opener``) that is usually followed by another leading word,
  such as "Selling", is a promotional prefix.
* A name continues while the next word is nearly always strongly associated with the previous one,
  as "Runner" is with "Land". A trim follows many different words, so its association is weak.
* The make ends where the name branches into several models. The rest of the name is the model.
* A rare make or model at edit distance 1 from a far more common one is treated as a typo.
* A trim is a word sequence found in a minimum share of some model's listings. Promotional text is
  spread across all models and stays below that threshold.

All counts are computed on distinct titles, weighted by listing count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwatch.functions.text import folded, split_words
from lotwatch.models.training import heading
from lotwatch.operators.spelling import TYPO_RATIO, most_common, find_typo_corrections
from lotwatch.skew import Groups, lookup
from lotwatch.sources.scratch import stage

#: Real models of one make often differ by one letter, so typo correction needs stronger evidence.
MODEL_TYPO_RATIO = 100
#: Shorter model names, such as "A3" and "A4", are excluded from typo correction.
MIN_MODEL_TYPO_LENGTH = 5
#: A word scores 1 / n if it follows n words equally often. Allows two makes to share a model name.
MIN_WORD_ASSOCIATION = 0.4
#: A name continues past a word if associated words follow it in at least this share of listings,
#: subject to a minimum listing count.
MIN_CONTINUATION_SHARE = 0.7
MIN_NAME_LISTINGS = 3
#: A continuation below this share of listings may be a typo and does not count as a branch.
MIN_BRANCH_SHARE = 0.02
#: Minimum share and count of one model's listings for a word sequence to qualify as a trim.
MIN_TRIM_SHARE = 0.15
MIN_TRIM_LISTINGS = 3
#: Higher threshold for single-model trims, so that reposts of one car do not create a trim.
MIN_LONE_TRIM_LISTINGS = 20


def assign_to_catalog(cars: DataFrame) -> DataFrame:
    """Return each car's ``id`` and ``title`` with the inferred ``make``, ``model`` and ``trim``.

    Names use their most common spelling. Parts missing from the title are null.
    """
    car_headings = cars.select("id", "title", heading().alias("heading"))
    titles = stage(_distinct_titles(car_headings), "titles")
    steps = [
        _strip_title_prefixes,
        partial(_correct_typos, key="opener"),
        _with_makes,
        partial(_correct_typos, key="make_key"),
        _with_models,
        _with_corrected_models,
        _with_trims,
    ]
    for step in steps:
        titles = stage(step(titles), "titles")
    entries = _with_canonical_names(titles).select("heading", "make", "model", "trim")
    return lookup(car_headings, entries, "heading", how="left").drop("heading")


def _distinct_titles(cars: DataFrame) -> DataFrame:
    """Deduplicate and tokenize titles into aligned ``printed`` and normalized ``words`` arrays."""
    return (
        cars.groupBy("heading")
        .agg(F.min("id").alias("title_id"), F.count("*").alias("listings"))
        .withColumn("printed", split_words("heading"))
        .filter(F.size("printed") > 0)
        .withColumn("words", F.split(folded(F.array_join("printed", " ")), " "))
    )


def _strip_title_prefixes(titles: DataFrame) -> DataFrame:
    """Remove the words before the make, and add the make's first word as ``opener``."""
    tokens = titles.select(
        "title_id", "listings", F.posexplode("words").alias("place", "word")
    )
    leading_words = _filter_words_by_majority(F.col("place") == 0, tokens)
    candidates = stage(lookup(tokens, leading_words, "word"), "openers")
    first_candidates = candidates.groupBy("title_id", "listings").agg(
        F.min_by("word", "place").alias("word"),
        (F.min("word") != F.max("word")).alias("followed"),
    )
    prefix_words = _filter_words_by_majority(F.col("followed"), first_candidates)
    make_words = lookup(candidates, prefix_words, "word", how="anti")
    make_offsets = make_words.groupBy("title_id").agg(F.min("place").alias("start"))
    start = F.zeroifnull("start")
    return (
        titles.join(make_offsets, "title_id", "left")
        .withColumns(
            {name: _drop_first_words(name, start) for name in ("words", "printed")}
        )
        .withColumn("opener", F.get("words", 0))
        .drop("start")
    )


def _filter_words_by_majority(condition: Column, tokens: DataFrame) -> DataFrame:
    return (
        tokens.groupBy("word")
        .agg(_is_majority(condition).alias("mostly"))
        .filter("mostly")
        .select("word")
    )


def _correct_typos(
    titles: DataFrame,
    key: str,
    ratio: int = TYPO_RATIO,
    scope: Sequence[str] = (),
    min_length: int = 1,
) -> DataFrame:
    """Correct the typos in column ``key``, comparing only within ``scope``."""
    spelling_counts = (
        titles.filter(F.length(key) >= min_length)
        .groupBy(*scope, F.col(key).alias("form"))
        .agg(F.sum("listings").alias("weight"))
    )
    corrections = find_typo_corrections(
        spelling_counts, ratio, scope
    ).withColumnRenamed("form", key)
    joined = lookup(titles, corrections, *scope, key, how="left")
    return joined.withColumn(key, F.coalesce("target", key)).drop("target")


def _with_corrected_models(titles: DataFrame) -> DataFrame:
    return _correct_typos(
        titles, "model_key", MODEL_TYPO_RATIO, ["make_key"], MIN_MODEL_TYPO_LENGTH
    )


def _explode_word_transitions(
    titles: DataFrame, *scope: str, closed: bool = False
) -> DataFrame:
    """Return one row per title ``word`` with its position (``place``) and the ``previous`` word.

    If ``closed`` is true, append an empty string as an end-of-title token.
    """
    transitions = F.transform(
        F.array_append("words", "") if closed else "words",
        lambda word, index: F.struct(
            index.alias("place"),
            F.coalesce(F.get("words", index - 1), F.lit("")).alias("previous"),
            word.alias("word"),
        ),
    )
    return titles.select("title_id", "listings", *scope, F.inline(transitions))


def _find_name_boundaries(titles: DataFrame, scope: str) -> DataFrame:
    """Return each title's leading name length (``name_words``) and first branch index (``fork``)."""
    tokens = _explode_word_transitions(titles, scope, closed=True).filter(
        F.col("place") > 0
    )
    context_keys = [scope, "place", "previous"]
    listings = F.col("listings")
    transitions = stage(_sum_listings(tokens, *context_keys, "word"), "steps")
    bigrams = _sum_listings(transitions.filter(F.col("word") != ""), "previous", "word")
    # Log-scale the counts so that neither a popular model nor a rare typo dominates the score.
    weight = F.log(listings) + 0.1
    associations = bigrams.groupBy("word").agg(
        (F.sum(weight**2) / F.sum(weight) ** 2).alias("tie")
    )
    is_associated = F.col("tie") >= MIN_WORD_ASSOCIATION
    is_branch = (listings >= MIN_BRANCH_SHARE * F.col("all")) & (listings > 1)
    continuations = (
        Groups.of(
            lookup(transitions, associations, "word", how="left"),
            *context_keys,
            like=transitions,
        )
        .with_totals(all=F.sum(listings), tied=F.sum(F.when(is_associated, listings)))
        .map(
            lambda df: df.filter(F.col("tied") >= MIN_CONTINUATION_SHARE * F.col("all"))
        )
        .map(
            lambda df: df.filter(
                (F.col("all") >= MIN_NAME_LISTINGS) & (F.col("word") != "")
            )
        )
        .with_totals(branches=F.count_if(is_associated & is_branch))
        .rows()
        .groupBy(scope, "place", "word")
        .agg((F.max("branches") > 1).alias("after_fork"))
    )
    # The join key omits the previous word so that a name can continue after a typo.
    joined = lookup(
        tokens, stage(continuations, "name-words"), scope, "place", "word", how="left"
    )
    return joined.groupBy("title_id").agg(
        F.min(F.when(F.isnull("after_fork"), F.col("place"))).alias("name_words"),
        F.min(F.when(F.col("after_fork"), F.col("place"))).alias("fork"),
    )


def _with_makes(titles: DataFrame) -> DataFrame:
    """Extract the make, which ends at the dominant branch index for the title's ``opener``."""
    with_boundaries = titles.join(_find_name_boundaries(titles, "opener"), "title_id")
    branch_index = F.when(F.col("fork") < F.col("name_words"), F.col("fork"))
    branch_counts = _sum_listings(
        with_boundaries.withColumn("fork", branch_index), "opener", "fork"
    ).groupBy("opener")
    is_dominant = F.max("listings") >= MIN_CONTINUATION_SHARE * F.sum("listings")
    lengths = branch_counts.agg(
        F.when(is_dominant, F.max_by("fork", "listings")).alias("make_words")
    )
    corrected = F.array_prepend(_drop_first_words("words", F.lit(1)), F.col("opener"))
    with_lengths = lookup(titles, lengths, "opener", how="left").withColumn(
        "words", corrected
    )
    return _extract_leading_name(
        with_lengths, "make", F.coalesce("make_words", F.lit(1))
    )


def _with_models(titles: DataFrame) -> DataFrame:
    with_boundaries = titles.join(
        _find_name_boundaries(titles, "make_key"), "title_id", "left"
    )
    return _extract_leading_name(with_boundaries, "model", F.zeroifnull("name_words"))


def _extract_leading_name(titles: DataFrame, field: str, length: Column) -> DataFrame:
    """Move the first ``length`` words into the key and original-spelling columns for ``field``."""
    return titles.withColumns(
        {
            f"{field}_key": _join_first_words("words", length),
            f"printed_{field}": _join_first_words("printed", length),
            **{name: _drop_first_words(name, length) for name in ("words", "printed")},
        }
    )


def _with_trims(titles: DataFrame) -> DataFrame:
    """Extract the trim as the longest remaining prefix made up of known word transitions."""
    model_keys = ("make_key", "model_key")
    transition_keys = ("place", "previous", "word")
    tokens = _explode_word_transitions(titles, *model_keys)
    model_counts = titles.groupBy(*model_keys).agg(
        F.sum("listings").alias("model_listings")
    )
    frequent = _sum_listings(tokens, *model_keys, *transition_keys).filter(
        F.col("listings") >= MIN_TRIM_LISTINGS
    )
    known_transitions = (
        lookup(frequent, model_counts, *model_keys, like=titles)
        .filter(F.col("listings") >= MIN_TRIM_SHARE * F.col("model_listings"))
        .groupBy(*transition_keys)
        .agg(
            ((F.count("*") > 1) | (F.sum("listings") >= MIN_LONE_TRIM_LISTINGS)).alias(
                "known"
            )
        )
        .filter("known")
    )
    unmatched_tokens = lookup(tokens, known_transitions, *transition_keys, how="anti")
    trim_lengths = unmatched_tokens.groupBy("title_id").agg(
        F.min("place").alias("trim_words")
    )
    length = F.coalesce("trim_words", F.size("words"))
    return (
        titles.join(trim_lengths, "title_id", "left")
        .withColumn("trim_key", _join_first_words("words", length))
        .withColumn("printed_trim", _join_first_words("printed", length))
        .drop("words", "printed")
    )


def _with_canonical_names(titles: DataFrame) -> DataFrame:
    result = titles
    keys_by_field = {
        "make": ["make_key"],
        "model": ["make_key", "model_key"],
        "trim": ["trim_key"],
    }
    for field, keys in keys_by_field.items():
        spellings = _sum_listings(titles, *keys, f"printed_{field}")
        canonical = spellings.groupBy(*keys).agg(
            most_common(f"printed_{field}", "listings").alias(field)
        )
        result = lookup(result, canonical, *keys, how="left", like=titles)
    return result


def _sum_listings(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("listings").alias("listings"))


def _is_majority(condition: Column) -> Column:
    return 2 * F.sum(F.when(condition, F.col("listings")).otherwise(0)) > F.sum(
        "listings"
    )


def _drop_first_words(words_col: str, count: Column) -> Column:
    return F.slice(words_col, count + 1, F.size(words_col))


def _join_first_words(words_col: str, count: Column) -> Column:
    return F.nullif(F.array_join(F.slice(words_col, 1, count), " "), F.lit(""))
