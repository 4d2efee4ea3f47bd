"""Score profiles: critic and user means plus a row count per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def release_year(date_col: str = "release_date") -> Column:
    """Calendar year of the release date, as INT."""
    return F.year(F.col(date_col)).cast("int")


def with_release_year(df: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Rows with a known release date, with their ``year``; rows without one are left out."""
    return df.where(F.col(date_col).isNotNull()).withColumn("year", release_year(date_col))


def score_means() -> list[Column]:
    """Mean critic score and mean user score; each skips only its own NULLs."""
    return [
        F.avg("metascore").alias("avg_metascore"),
        F.avg("user_score").alias("avg_user_score"),
    ]


def score_profile(
    df: DataFrame,
    keys: Sequence[str | Column],
    min_count: int | None = None,
    count_col: str = "num_games",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Both score means and the row count (scored or not) per group.

    Groups with fewer than ``min_count`` rows are left out (inclusive threshold).
    NULL keys form their own group.
    """
    out = df.groupBy(*keys).agg(*score_means(), F.count(F.lit(1)).alias(count_col), *extra)
    if min_count is not None:
        out = out.where(F.col(count_col) >= min_count)
    return out


def review_totals() -> list[Column]:
    """Sums of the stated review totals; NULL, not 0, when no value is present."""
    return [
        F.sum("user_reviews_count").alias("user_reviews"),
        F.sum("critic_reviews_count").alias("critic_reviews"),
    ]


#: Names of the parts below.
PROFILE_PARTS = [
    "listings", "critics", "critic_sum", "users", "user_sum", "nan_users", "user_counts", "user_reviews", "critic_counts", "critic_reviews",
]


def profile_parts() -> dict[str, Column]:
    """What a listing adds to the means and totals of a group, as numbers that can be added and taken out again.

    User scores are decimals here, so that sums come back exactly to where they were; NaN is counted apart.
    """
    score = F.col("user_score")
    parts = [
        F.lit(1),
        F.col("metascore").isNotNull().cast("int"),
        F.col("metascore"),
        (score.isNotNull() & ~F.isnan(score)).cast("int"),
        F.when(~F.isnan(score), score).cast("decimal(30,17)"),
        F.isnan(score).cast("int"),
        F.col("user_reviews_count").isNotNull().cast("int"),
        F.col("user_reviews_count").cast("bigint"),
        F.col("critic_reviews_count").isNotNull().cast("int"),
        F.col("critic_reviews_count").cast("bigint"),
    ]
    return {name: F.coalesce(value, F.lit(0)).alias(name) for name, value in zip(PROFILE_PARTS, parts)}


def profile_from_parts() -> list[Column]:
    """Both score means and both review totals from summed :func:`profile_parts`; NULL without values."""
    known = lambda count, value: F.when(F.col(count) > 0, value)
    user_mean = known("users", F.col("user_sum").cast("double") / F.col("users"))
    return [
        known("critics", F.col("critic_sum") / F.col("critics")).alias("avg_metascore"),
        F.when(F.col("nan_users") > 0, F.lit(float("nan"))).otherwise(user_mean).alias("avg_user_score"),
        known("user_counts", F.col("user_reviews")).cast("bigint").alias("user_reviews"),
        known("critic_counts", F.col("critic_reviews")).cast("bigint").alias("critic_reviews"),
    ]
