"""Distribution and portfolio views of the catalogue.

These complement the study: how scores spread over bands, how consistent a
developer's reception is, how releases and scores move through the calendar
year, and what each publisher's catalogue looks like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.functions.measures import USER_TO_CRITIC_SCALE, signed_gap
from duoscore.functions.tokens import explode_tokens
from duoscore.operators.profiles import score_means, score_profile, with_release_year
from duoscore.operators.ranking import rank_by
from duoscore.plans.study import MIN_DEVELOPER_TITLES, scored_titles


def score_band_counts(listings: DataFrame) -> DataFrame:
    """Listings per score band: critic scores in bands of 10 (90 holds 90-100), user scores in
    bands of 1 (9 holds 9-10). NULL and NaN scores are left out. Columns: audience
    ('critic' or 'user'), band (lower bound on that audience's scale), num_listings.
    """
    critic = F.when(
        F.col("metascore").isNotNull(), F.least(F.floor(F.col("metascore") / 10) * 10, F.lit(90)).cast("int")
    )
    user = F.when(
        F.col("user_score").isNotNull() & ~F.isnan("user_score"),
        F.least(F.floor("user_score"), F.lit(9)).cast("int"),
    )
    bands = listings.select(
        F.inline(
            F.array(
                F.struct(F.lit("critic").alias("audience"), critic.alias("band")),
                F.struct(F.lit("user").alias("audience"), user.alias("band")),
            )
        )
    ).where(F.col("band").isNotNull())
    return bands.groupBy("audience", "band").agg(F.count(F.lit(1)).alias("num_listings")).orderBy("audience", "band")


def developer_score_consistency(listings: DataFrame, min_titles: int = MIN_DEVELOPER_TITLES) -> DataFrame:
    """Per developer token over scored titles (full credit per co-developer, at least ``min_titles``):
    population standard deviations of critic and user scores and the share of titles
    users rate above critics (user score x 10 > critic score). Ranked by that share.
    """
    credits = explode_tokens(scored_titles(listings), "developer", "developer", keep=["developer", "metascore", "user_score"])
    higher = (F.col("user_score") * USER_TO_CRITIC_SCALE > F.col("metascore")).cast("double")
    out = (
        credits.groupBy("developer")
        .agg(
            F.count(F.lit(1)).alias("num_games"),
            F.stddev_pop("metascore").alias("metascore_stddev"),
            F.stddev_pop("user_score").alias("user_score_stddev"),
            F.avg(higher).alias("share_users_higher"),
        )
        .where(F.col("num_games") >= min_titles)
    )
    return rank_by(out, "share_users_higher", "developer")


def release_month_seasonality(listings: DataFrame) -> DataFrame:
    """Per calendar month of release (1-12, NULL dates left out): listing count and both score means."""
    return (
        listings.where(F.col("release_date").isNotNull())
        .groupBy(F.month("release_date").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("num_listings"), *score_means())
        .orderBy("month")
    )


def rating_gap_by_year(listings: DataFrame) -> DataFrame:
    """Per (release year, age rating): listing count, both score means and the signed gap
    ``avg_user_score x 10 - avg_metascore``. NULL dates are left out; the NULL rating is
    its own group. Ordered by year, then rating with NULL last.
    """
    profile = score_profile(with_release_year(listings), ["year", "rating"])
    return profile.withColumn("gap", signed_gap("avg_user_score", "avg_metascore")).orderBy(
        F.asc("year"), F.asc_nulls_last("rating")
    )


def publisher_portfolio(listings: DataFrame) -> DataFrame:
    """Per whole publisher string (NULL left out): listings, distinct titles and platforms, both means.

    Ranked by listing count. The distinct counts are planned as map-side combined
    aggregations on (publisher, name) and (publisher, platform), so a publisher
    with a large share of the catalogue is not gathered on one task.
    """
    out = (
        listings.where(F.col("publisher").isNotNull())
        .groupBy("publisher")
        .agg(
            F.count(F.lit(1)).alias("num_listings"),
            F.count_distinct("name").alias("num_titles"),
            F.count_distinct("platform").alias("num_platforms"),
            *score_means(),
        )
    )
    return rank_by(out, "num_listings", "publisher")
