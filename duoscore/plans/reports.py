"""Chart datasets: yearly series and top-15 leaderboards from the study results.

Each chart is the two-column table it plots. ``chart_table`` lays all eleven
out as one long table of (chart, position, label, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duoscore.operators.ranking import series, top_k
from duoscore.plans import study

LEADERBOARD_SIZE = 15

# chart name -> (study result folder, x/label column, measure column, kind)
CHARTS: dict[str, tuple[str, str, str, str]] = {
    "critic_score": ("1_scores_over_time", "year", "avg_metascore", "series"),
    "user_score": ("1_scores_over_time", "year", "avg_user_score", "series"),
    "critic_reviews": ("4_reviews_per_year", "year", "critic_reviews", "series"),
    "user_reviews": ("4_reviews_per_year", "year", "user_reviews", "series"),
    "genres_meta": ("2_best_genres_meta", "genre", "avg_metascore", "top"),
    "genres_user": ("2_best_genres_user", "genre", "avg_user_score", "top"),
    "developers_meta": ("3_top_developers_meta", "developer", "avg_metascore", "top"),
    "developers_user": ("3_top_developers_user", "developer", "avg_user_score", "top"),
    "underrated_genres": ("5_underrated_genres", "genre", "gap", "top"),
    "polarizing_games": ("6_polarizing_games", "game", "polarization", "top"),
    "publisher_discrepancy": ("7_publisher_discrepancy", "publisher", "gap", "top"),
}


def series_critic_score(listings: DataFrame) -> DataFrame:
    """Yearly mean critic score, years with a critic mean only."""
    return series(study.scores_over_time(listings), "year", "avg_metascore")


def series_user_score(listings: DataFrame) -> DataFrame:
    """Yearly mean user score (0-10), years with a user mean only."""
    return series(study.scores_over_time(listings), "year", "avg_user_score")


def series_critic_reviews(listings: DataFrame) -> DataFrame:
    """Total critic reviews per release year, as 64-bit counts."""
    return series(study.reviews_per_year(listings), "year", "critic_reviews")


def series_user_reviews(listings: DataFrame) -> DataFrame:
    """Total user reviews per release year, as 64-bit counts."""
    return series(study.reviews_per_year(listings), "year", "user_reviews")


def top15_genres_meta(listings: DataFrame) -> DataFrame:
    return top_k(study.best_genres_meta(listings), "genre", "avg_metascore", LEADERBOARD_SIZE)


def top15_genres_user(listings: DataFrame) -> DataFrame:
    return top_k(study.best_genres_user(listings), "genre", "avg_user_score", LEADERBOARD_SIZE)


def top15_developers_meta(listings: DataFrame) -> DataFrame:
    return top_k(study.top_developers_meta(listings), "developer", "avg_metascore", LEADERBOARD_SIZE)


def top15_developers_user(listings: DataFrame) -> DataFrame:
    return top_k(study.top_developers_user(listings), "developer", "avg_user_score", LEADERBOARD_SIZE)


def top15_underrated_genres(listings: DataFrame) -> DataFrame:
    return top_k(study.underrated_genres(listings), "genre", "gap", LEADERBOARD_SIZE)


def top15_polarizing_games(listings: DataFrame) -> DataFrame:
    return top_k(study.polarizing_games(listings), "game", "polarization", LEADERBOARD_SIZE)


def top15_publisher_discrepancy(listings: DataFrame) -> DataFrame:
    return top_k(study.publisher_discrepancy(listings), "publisher", "gap", LEADERBOARD_SIZE)


def chart_rows(chart: str, result: DataFrame) -> DataFrame:
    """One chart as (chart, position, label, value) from its study result.

    Series keep years with a measure and number them by ascending year; a series
    has one row per distinct year, so the numbering window is bounded by the
    calendar. Leaderboards keep the top 15 non-NULL measures (ties broken on the
    label) and are numbered after the cut. Labels lose edge spaces.
    """
    _, x, y, kind = CHARTS[chart]
    if kind == "series":
        picked = result.where(F.col(y).isNotNull()).select(x, y)
        order = Window.orderBy(F.asc(x))
    else:
        picked = top_k(result, x, y, LEADERBOARD_SIZE)
        order = Window.orderBy(F.desc(y), F.asc_nulls_last(x))
    return picked.select(
        F.lit(chart).alias("chart"),
        F.row_number().over(order).cast("int").alias("position"),
        F.trim(F.col(x).cast("string")).alias("label"),
        F.col(y).cast("double").alias("value"),
    )
