"""Further breakdowns of the listing table: by platform, rating, year and title.

Same conventions as the study: each mean skips only its own NULLs, sums of
nothing are NULL, keys compare exactly, and genre/developer tokens are
untrimmed comma-separated pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.functions.measures import abs_gap, signed_gap
from duoscore.functions.tokens import explode_tokens, split_tokens
from duoscore.operators.profiles import review_totals, score_means, score_profile, with_release_year
from duoscore.operators.ranking import rank_by
from duoscore.operators.sentiment import polarization
from duoscore.plans.study import (
    MIN_DEVELOPER_TITLES,
    MIN_GENRE_GAMES,
    MIN_REVIEWS,
    developer_profile,
    fully_scored,
    scored_titles,
    underrated_from,
)


def score_profile_by_platform(listings: DataFrame, min_games: int = MIN_GENRE_GAMES) -> DataFrame:
    """Both means and the listing count per platform (NULL platform kept), by critic mean."""
    return rank_by(score_profile(listings, ["platform"], min_games), "avg_metascore", "platform")


def score_profile_by_rating(listings: DataFrame, min_games: int = MIN_GENRE_GAMES) -> DataFrame:
    """Both means and the listing count per age rating (NULL rating kept), by critic mean."""
    return rank_by(score_profile(listings, ["rating"], min_games), "avg_metascore", "rating")


def scores_over_time_by_platform(listings: DataFrame) -> DataFrame:
    """Both means and the listing count per (release year, platform)."""
    return score_profile(with_release_year(listings), ["year", "platform"]).orderBy(
        F.asc("year"), F.asc_nulls_last("platform")
    )


def genre_scores_by_year(listings: DataFrame) -> DataFrame:
    """Both means and the listing-token pair count per (release year, genre token)."""
    pairs = explode_tokens(
        with_release_year(listings), "genres", "genre", keep=["year", "genres", "metascore", "user_score"]
    )
    return score_profile(pairs, ["year", "genre"]).orderBy(F.asc("year"), F.asc_nulls_last("genre"))


def reviews_per_year_by_platform(listings: DataFrame) -> DataFrame:
    """Summed stated user and critic review totals per (release year, platform)."""
    return (
        with_release_year(listings)
        .groupBy("year", "platform")
        .agg(*review_totals())
        .orderBy(F.asc("year"), F.asc_nulls_last("platform"))
    )


def review_sentiment_per_year(listings: DataFrame) -> DataFrame:
    """Summed critic and user sentiment buckets per release year, as stored."""
    sums = [
        F.sum(f"{kind}_{audience}_reviews_count").alias(f"{audience}_{kind}")
        for audience in ("critic", "user")
        for kind in ("positive", "mixed", "negative")
    ]
    return with_release_year(listings).groupBy("year").agg(*sums).orderBy("year")


def underrated_developers(listings: DataFrame, min_titles: int = MIN_DEVELOPER_TITLES) -> DataFrame:
    """Developer rows over scored titles with the signed user-minus-critic gap, largest first."""
    return underrated_from(developer_profile(scored_titles(listings), min_titles), "developer")


def genre_polarization(listings: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Per genre token: summed user sentiment buckets and the share of non-mixed reviews."""
    pairs = explode_tokens(
        listings,
        "genres",
        "genre",
        keep=["genres", "positive_user_reviews_count", "negative_user_reviews_count", "mixed_user_reviews_count"],
    )
    out = polarization(pairs, "genre", "user", min_reviews)
    return rank_by(
        out.select(
            "genre",
            "positive_user_reviews",
            "negative_user_reviews",
            "mixed_user_reviews",
            "total_user_reviews",
            "polarization",
        ),
        "polarization",
        "genre",
    )


def critic_polarizing_games(listings: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Per title: summed critic sentiment buckets and the share of non-mixed critic reviews."""
    out = polarization(listings, "name", "critic", min_reviews).withColumnRenamed("name", "game")
    return rank_by(
        out.select(
            "game",
            "positive_critic_reviews",
            "negative_critic_reviews",
            "mixed_critic_reviews",
            "total_critic_reviews",
            "polarization",
        ),
        "polarization",
        "game",
    )


def title_score_gaps(listings: DataFrame) -> DataFrame:
    """Per scored title: user score x 10 minus critic score, largest first (NaN first)."""
    return rank_by(
        scored_titles(listings).select(
            "name", "metascore", "user_score", signed_gap("user_score", "metascore").alias("gap")
        ),
        "gap",
        "name",
    )


def multi_platform_titles(listings: DataFrame) -> DataFrame:
    """Titles on two or more platforms, with the range of their scores across listings.

    The distinct platform count is planned by Spark as a two-level aggregation
    (name, platform) then name, so a title on every platform is combined map-side.
    """
    return (
        listings.where(F.col("name").isNotNull() & F.col("platform").isNotNull())
        .groupBy("name")
        .agg(
            F.countDistinct("platform").alias("num_platforms"),
            F.count(F.lit(1)).alias("num_listings"),
            F.min("metascore").alias("min_metascore"),
            F.max("metascore").alias("max_metascore"),
            F.min("user_score").alias("min_user_score"),
            F.max("user_score").alias("max_user_score"),
        )
        .where(F.col("num_platforms") >= 2)
    )


def platform_discrepancy(listings: DataFrame) -> DataFrame:
    """Per platform over every fully scored listing: both means, the count, and their unsigned gap."""
    return rank_by(
        fully_scored(listings)
        .where(F.col("platform").isNotNull())
        .groupBy("platform")
        .agg(*score_means(), F.count(F.lit(1)).alias("num_games"))
        .withColumn("gap", abs_gap("avg_metascore", "avg_user_score")),
        "gap",
        "platform",
    )


def listing_genre_tokens(listings: DataFrame) -> DataFrame:
    """Bridge table: one row per listing and genre token, with the token's 1-based position."""
    return explode_tokens(
        listings, "genres", "genre", position="position", keep=["link", "name", "platform", "genres"]
    )


def developer_credits(listings: DataFrame) -> DataFrame:
    """One row per scored title and developer token, carrying the title's scores."""
    return scored_titles(listings).select(
        "name", F.explode(split_tokens("developer")).alias("developer"), "publisher", "metascore", "user_score"
    )
