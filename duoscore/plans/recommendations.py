"""Titles like a given one, from their genres, studios and blurbs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duoscore.functions.tokens import split_tokens
from duoscore.functions.words import letter_words
from duoscore.operators.nearest import nearest_neighbours

#: What a feature of all titles weighs.
LEAST_WEIGHT = 0.001


def title_key(name: str = "name") -> Column:
    """Copies of a title in other case or with spaces around it are the same title."""
    return F.lower(F.trim(name))


def _tagged(found: Column, kind: str) -> Column:
    return F.transform(F.coalesce(found, F.array()), lambda f: F.struct(F.lit(kind).alias("kind"), f.alias("feature")))


def title_features(listings: DataFrame) -> DataFrame:
    """(title, kind, feature): the distinct genres, studios and blurb words over all listings of a title."""
    cells = lambda column: F.transform(split_tokens(column), lambda t: F.lower(F.trim(t)))
    kinds = {"genre": cells("genres"), "studio": cells("developer"), "word": letter_words("summary")}
    tagged = [_tagged(found, kind) for kind, found in kinds.items()]
    found = (
        listings.where(F.col("name").isNotNull())
        .select(title_key().alias("title"), F.inline(F.concat(*tagged)))
        .where(F.length("feature") > 0)
    )
    # One set per title and task moves fewer bytes than a row per feature.
    return found.groupBy("title").agg(F.collect_set(F.struct("kind", "feature")).alias("found")).select("title", F.inline("found"))


def weighted_titles(features: DataFrame) -> DataFrame:
    """(item, features, weights): a feature weighs the logarithm of titles per title that has it, so rare ones count most.

    Genres and studios come first, then words, each by descending weight.
    """
    n = features.agg(F.count_distinct("title").alias("n")).scalar()
    carriers = features.groupBy("kind", "feature").agg(F.count(F.lit(1)).alias("carriers"))
    weighted = features.join(carriers, on=["kind", "feature"]).select(
        F.col("title").alias("item"),
        F.struct(
            (F.col("kind") == "word").alias("last"),
            (-F.ln(n / F.col("carriers")) - LEAST_WEIGHT).cast("float").alias("w"),
            F.xxhash64("kind", "feature").alias("f"),
        ).alias("x"),
    )
    ordered = weighted.groupBy("item").agg(F.sort_array(F.collect_list("x")).alias("x"))
    return ordered.select("item", F.col("x.f").alias("features"), F.transform("x.w", lambda w: -w).alias("weights"))


def similar_titles(listings: DataFrame, k: int = 10) -> DataFrame:
    """(name, position, similar_name, similarity): the ``k`` titles most like each title.

    Names are given as the catalogue mostly writes them, without spaces around. A title
    without genres, studios and words has no neighbours.
    """
    names = listings.where(F.col("name").isNotNull()).groupBy(title_key().alias("title")).agg(F.max(F.trim("name")).alias("name"))
    found = nearest_neighbours(weighted_titles(title_features(listings)), k)
    return (
        found.join(names.withColumnRenamed("title", "item"), on="item")
        .join(names.select(F.col("title").alias("neighbour"), F.col("name").alias("similar_name")), on="neighbour")
        .select("name", "position", "similar_name", "similarity")
    )
