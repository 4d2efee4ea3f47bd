"""The critic-versus-user study: nine result tables over the listing table.

Every function takes the 19-column listing DataFrame and returns a lazy result
in its stated order. There are two populations: the genre, yearly and title
analyses read every listing (a repeated listing counts again), while the
developer and publisher analyses read ``scored_titles``, one fully scored row
per title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.functions.measures import abs_gap, signed_gap
from duoscore.functions.tokens import explode_tokens
from duoscore.operators.dedup import first_per_key
from duoscore.operators.profiles import review_totals, score_means, score_profile, with_release_year
from duoscore.operators.ranking import rank_by
from duoscore.operators.sentiment import polarization

# The study's inclusive minimum group sizes: listing-token pairs per genre,
# scored titles per developer, and bucketed user reviews per title.
MIN_GENRE_GAMES = 20
MIN_DEVELOPER_TITLES = 3
MIN_REVIEWS = 30

# The order that picks a title's surviving listing in scored_titles.
SURVIVOR_ORDER = ["release_date", "link", "developer", "publisher", "metascore", "user_score"]
SCORED_COLUMNS = ["name", "developer", "publisher", "metascore", "user_score"]


def fully_scored(listings: DataFrame) -> DataFrame:
    """Listings with both a critic and a user score (NaN counts as present)."""
    return listings.where(F.col("metascore").isNotNull() & F.col("user_score").isNotNull())


def scored_titles(listings: DataFrame) -> DataFrame:
    """One fully scored listing per title (exact name; all NULL names are one title).

    The filter comes first, so a title survives when any of its listings is
    fully scored. The survivor is the first by ``SURVIVOR_ORDER`` (ascending,
    NULLs last) and is a whole row.
    """
    scored = fully_scored(listings).select(*SCORED_COLUMNS, "release_date", "link")
    return first_per_key(scored, ["name"], SURVIVOR_ORDER, SCORED_COLUMNS)


def yearly_profile(listings: DataFrame) -> DataFrame:
    """Per release year: both score means and both review totals (one scan for two results)."""
    return with_release_year(listings).groupBy("year").agg(*score_means(), *review_totals())


def scores_over_time(listings: DataFrame) -> DataFrame:
    """Mean critic and mean user score per release year, ascending by year."""
    return scores_over_time_from(yearly_profile(listings))


def scores_over_time_from(yearly: DataFrame) -> DataFrame:
    return yearly.select("year", "avg_metascore", "avg_user_score").orderBy("year")


def reviews_per_year(listings: DataFrame) -> DataFrame:
    """Sum of stated user and critic review totals per release year, ascending by year."""
    return reviews_per_year_from(yearly_profile(listings))


def reviews_per_year_from(yearly: DataFrame) -> DataFrame:
    return yearly.select("year", "user_reviews", "critic_reviews").orderBy("year")


def genre_profile(listings: DataFrame, min_games: int = MIN_GENRE_GAMES) -> DataFrame:
    """Both means and the listing-token pair count per untrimmed genre token."""
    pairs = explode_tokens(listings, "genres", "genre", keep=["genres", "metascore", "user_score"])
    return score_profile(pairs, ["genre"], min_games)


def best_genres_meta(listings: DataFrame, min_games: int = MIN_GENRE_GAMES) -> DataFrame:
    """Genre profile ranked by critic mean."""
    return rank_by(genre_profile(listings, min_games), "avg_metascore", "genre")


def best_genres_user(listings: DataFrame, min_games: int = MIN_GENRE_GAMES) -> DataFrame:
    """Genre profile ranked by user mean."""
    return rank_by(genre_profile(listings, min_games), "avg_user_score", "genre")


def with_signed_gap(profile: DataFrame) -> DataFrame:
    """Adds ``gap = avg_user_score * 10 - avg_metascore`` (a difference of means)."""
    return profile.withColumn("gap", signed_gap("avg_user_score", "avg_metascore"))


def underrated_genres(listings: DataFrame, min_games: int = MIN_GENRE_GAMES) -> DataFrame:
    """Genre profile with the signed user-minus-critic gap, largest first, NULL gaps last."""
    return underrated_from(genre_profile(listings, min_games), "genre")


def underrated_from(profile: DataFrame, key: str) -> DataFrame:
    return rank_by(with_signed_gap(profile), "gap", key)


def developer_profile(titles: DataFrame, min_titles: int = MIN_DEVELOPER_TITLES) -> DataFrame:
    """Both means and the title count per developer token over ``scored_titles`` rows.

    Every co-developer of a title gets full credit for it.
    """
    credits = explode_tokens(titles, "developer", "developer", keep=["developer", "metascore", "user_score"])
    return score_profile(credits, ["developer"], min_titles)


def top_developers_meta(listings: DataFrame, min_titles: int = MIN_DEVELOPER_TITLES) -> DataFrame:
    """Developer profile over scored titles, ranked by critic mean."""
    return rank_by(developer_profile(scored_titles(listings), min_titles), "avg_metascore", "developer")


def top_developers_user(listings: DataFrame, min_titles: int = MIN_DEVELOPER_TITLES) -> DataFrame:
    """Developer profile over scored titles, ranked by user mean."""
    return rank_by(developer_profile(scored_titles(listings), min_titles), "avg_user_score", "developer")


def polarizing_games(listings: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Per title: summed user sentiment buckets and the share of non-mixed reviews."""
    out = polarization(listings, "name", "user", min_reviews).withColumnRenamed("name", "game")
    return rank_by(
        out.select(
            "game",
            "positive_user_reviews",
            "negative_user_reviews",
            "mixed_user_reviews",
            "total_user_reviews",
            "polarization",
        ),
        "polarization",
        "game",
    )


def publisher_discrepancy_from(titles: DataFrame) -> DataFrame:
    """Per whole publisher string over scored titles: both means and their unsigned gap."""
    return rank_by(
        titles.where(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(*score_means())
        .withColumn("gap", abs_gap("avg_metascore", "avg_user_score")),
        "gap",
        "publisher",
    )


def publisher_discrepancy(listings: DataFrame) -> DataFrame:
    """Per publisher, over one scored listing per title, both means and |critic - user x 10|.

    The NULL publisher is removed after the one-row-per-title choice, never before.
    """
    return publisher_discrepancy_from(scored_titles(listings))
