"""Genres that titles combine, and how such titles are received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duoscore.functions.tokens import split_tokens
from duoscore.plans.study import MIN_GENRE_GAMES

#: What is summed per combination; means are worked out from it.
SUMS = ["n", "critics", "critic_sum", "users", "user_sum"]


def combinations(tokens: str, up_to: int = 3) -> Column:
    """All sets of at most ``up_to`` tokens of an ordered array, the empty one included, as ordered arrays."""
    none = F.array().cast("array<string>")

    def extended(sets: Column, token: Column) -> Column:
        larger = F.transform(F.filter(sets, lambda s: F.size(s) < up_to), lambda s: F.concat(s, F.array(token)))
        return F.concat(sets, larger)

    return F.aggregate(tokens, F.array(none), extended)


def combination_sums(listings: DataFrame) -> DataFrame:
    """(tokens, n, ...) with the summed scores of the listings that have all ``tokens``, for up to three of them.

    Listings with the same genres are added up before their combinations are formed.
    """
    genres = F.array_sort(F.array_distinct(split_tokens("genres"))).alias("genres")
    lists = (
        listings.where(F.col("genres").isNotNull())
        .groupBy(genres)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("metascore").alias("critics"),
            F.sum("metascore").alias("critic_sum"),
            F.count("user_score").alias("users"),
            F.sum("user_score").alias("user_sum"),
        )
    )
    return lists.select(F.explode(combinations("genres")).alias("tokens"), *SUMS).groupBy("tokens").agg(*[F.sum(c).alias(c) for c in SUMS])


def genre_combinations(listings: DataFrame, min_games: int = MIN_GENRE_GAMES) -> DataFrame:
    """Per set of two or three genres on at least ``min_games`` listings: how often it occurs, and its scores.

    ``lift`` is its share of listings over what it would be if genres were independent. The
    plain means of its genres' own score means stand beside its own; one is NULL if a genre has none.
    """
    means = [F.try_divide("critic_sum", "critics").alias("metascore"), F.try_divide("user_sum", "users").alias("user_score")]
    sums = combination_sums(listings).select("tokens", "n", *means)
    size = F.size("tokens")
    total = sums.where(size == 0).select("n").scalar()
    single = sums.where(size == 1).select(
        F.col("tokens")[0].alias("genre"),
        (F.col("n") / total).alias("share"),
        F.col("metascore").alias("genre_metascore"),
        F.col("user_score").alias("genre_user_score"),
    )
    common = sums.where((size > 1) & (F.col("n") >= min_games)).withColumn("share_of_all", F.col("n") / total)
    mean_of_all = lambda c: F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))
    of_set = lambda c: F.first(c).alias(c)
    return (
        common.select(F.array_join("tokens", ",").alias("combination"), "n", "share_of_all", "metascore", "user_score", F.explode("tokens").alias("genre"))
        .join(single, on="genre")
        .groupBy("combination")
        .agg(
            *[of_set(c) for c in ("n", "share_of_all", "metascore", "user_score")],
            F.product("share").alias("expected"),
            mean_of_all("genre_metascore").alias("genres_metascore"),
            mean_of_all("genre_user_score").alias("genres_user_score"),
        )
        .select(
            "combination",
            F.col("n").alias("num_games"),
            (F.col("share_of_all") / F.col("expected")).alias("lift"),
            F.col("metascore").alias("avg_metascore"),
            F.col("user_score").alias("avg_user_score"),
            "genres_metascore",
            "genres_user_score",
        )
    )
