"""Catalogue-scale summaries: approximate medians and distinct counts, a fitted line, correlations.

The approximate results use Spark's mergeable sketches (quantile summaries and
HyperLogLog), which aggregate map-side in fixed memory per group however large
the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.functions.tokens import explode_tokens
from duoscore.operators.profiles import with_release_year
from duoscore.operators.ranking import rank_by
from duoscore.plans.study import MIN_GENRE_GAMES, fully_scored

# Quantile sketch accuracy: the rank error is at most 1/accuracy of the group size.
MEDIAN_ACCURACY = 1000
# Base-2 logarithm of the sketch's slots: exact for small groups, under 2% off for large ones.
DISTINCT_LG_SLOTS = 14


def approx_median_scores_per_year(listings: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact counts and approximate medians of critic and user scores per release year.

    The median is the value at rank ceil(n/2) within a rank error of n/accuracy.
    NaN user scores sort above every number: they enter the sketch as +infinity,
    and an infinite median is reported as NaN.
    """
    user = F.when(F.isnan("user_score"), F.lit(float("inf"))).otherwise(F.col("user_score"))
    med_user = F.percentile_approx(user, 0.5, accuracy)
    return (
        with_release_year(listings)
        .groupBy("year")
        .agg(
            F.count("metascore").alias("n_metascore"),
            F.percentile_approx("metascore", 0.5, accuracy).cast("double").alias("median_metascore"),
            F.count("user_score").alias("n_user_score"),
            med_user.alias("_med_user"),
        )
        .select(
            "year",
            "n_metascore",
            "median_metascore",
            "n_user_score",
            F.when(F.col("_med_user") == float("inf"), F.lit(float("nan")))
            .otherwise(F.col("_med_user"))
            .alias("median_user_score"),
        )
        .orderBy("year")
    )


def approx_distinct_titles_per_genre(listings: DataFrame, lg_slots: int = DISTINCT_LG_SLOTS) -> DataFrame:
    """Per genre token: exact listing-token pair count and an estimate of distinct titles."""
    pairs = explode_tokens(listings, "genres", "genre", keep=["genres", "name"])
    out = pairs.groupBy("genre").agg(
        F.count(F.lit(1)).alias("num_pairs"),
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_slots)).alias("approx_titles"),
    )
    return rank_by(out, "approx_titles", "genre")


def _numeric_scores(listings: DataFrame) -> DataFrame:
    return fully_scored(listings).where(~F.isnan("user_score"))


def user_score_from_metascore_fit(listings: DataFrame) -> DataFrame:
    """Least-squares line ``user_score = intercept + slope * metascore`` over fully scored listings.

    Built from Spark's numerically stable moment aggregates (population variance
    and covariance), then closed-form: slope = cov/var(x), r2 = corr^2 and
    rmse = sqrt(var(y) * (1 - r2)). NULL when fewer than two rows or no spread in x.
    """
    m = _numeric_scores(listings).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("metascore").alias("mx"),
        F.avg("user_score").alias("my"),
        F.var_pop("metascore").alias("vx"),
        F.var_pop("user_score").alias("vy"),
        F.covar_pop("metascore", "user_score").alias("cxy"),
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.col("cxy") / F.col("vx")
    # Residual variance of the fit; clipped at 0 against rounding.
    resid = F.greatest(F.col("vy") - F.col("cxy") * F.col("cxy") / F.col("vx"), F.lit(0.0))
    return m.select(
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("vy") > 0), F.lit(1.0) - resid / F.col("vy")).alias("r2"),
        F.when(ok, F.sqrt(resid)).alias("rmse"),
    )


def critic_user_correlation_by_genre(listings: DataFrame, min_pairs: int = MIN_GENRE_GAMES) -> DataFrame:
    """Per genre token: Pearson correlation of critic and user scores over fully scored listings.

    NULL when either score has no spread. Ordered by correlation ascending, NULLs last.
    """
    pairs = explode_tokens(_numeric_scores(listings), "genres", "genre", keep=["genres", "metascore", "user_score"])
    out = (
        pairs.groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop("metascore", "user_score").alias("_cxy"),
            F.var_pop("metascore").alias("_vx"),
            F.var_pop("user_score").alias("_vy"),
        )
        .where(F.col("n") >= min_pairs)
        .select(
            "genre",
            "n",
            # Spark's corr() raises on a zero variance under ANSI mode, so the
            # coefficient is formed from the same moments behind a guard.
            F.when(
                (F.col("_vx") > 0) & (F.col("_vy") > 0),
                F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy")),
            ).alias("correlation"),
        )
    )
    return rank_by(out, "correlation", "genre", ascending=True)


def review_volume_vs_gap(listings: DataFrame, min_pairs: int = MIN_GENRE_GAMES) -> DataFrame:
    """Per genre token: does disagreement grow with attention? The Pearson correlation
    between a fully scored listing's user review count and its signed gap
    (user score x 10 - critic score), over listings with a review count and a
    numeric user score; genres with at least ``min_pairs`` such pairs. NULL when
    either has no spread. Ordered by correlation descending, NULLs last.
    """
    scored = _numeric_scores(listings).where(F.col("user_reviews_count").isNotNull())
    pairs = explode_tokens(
        scored.select(
            "genres",
            F.col("user_reviews_count").cast("double").alias("x"),
            (F.col("user_score") * 10 - F.col("metascore")).alias("y"),
        ),
        "genres",
        "genre",
    )
    out = (
        pairs.groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop("x", "y").alias("_cxy"),
            F.var_pop("x").alias("_vx"),
            F.var_pop("y").alias("_vy"),
        )
        .where(F.col("n") >= min_pairs)
        .select(
            "genre",
            "n",
            F.when(
                (F.col("_vx") > 0) & (F.col("_vy") > 0),
                F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy")),
            ).alias("correlation"),
        )
    )
    return rank_by(out, "correlation", "genre")
