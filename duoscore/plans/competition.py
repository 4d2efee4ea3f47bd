"""How releases were received next to those that came out around the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duoscore.plans.ports import releases

#: Releases at most this many days apart compete.
DAYS_APART = 28
#: Scores as decimals.
EXACT = "decimal(22,16)"


def scores_around(dated: DataFrame, score: str, days: int = DAYS_APART) -> DataFrame:
    """Per platform, date and ``score`` of a release: what all releases within ``days`` of the date scored.

    Adds ``num`` (releases), ``total`` (their summed scores without NaN), ``num_nan`` and
    ``better`` (those with a greater score; NaN is greatest). Releases are first counted per
    date and score, so neither a busy platform nor a busy date makes pairs of releases; the
    window of a date holds one row per distinct score.
    """
    counted = dated.groupBy("platform", "release_date", score).agg(F.count(F.lit(1)).alias("n"))
    nearby = F.sequence(F.date_sub("release_date", days), F.date_add("release_date", days))
    around = counted.select("platform", F.explode(nearby).alias("release_date"), score, "n").groupBy("platform", "release_date", score)
    day = Window.partitionBy("platform", "release_date")
    above = day.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    is_nan = F.isnan(F.col(score).cast("double"))
    # Decimals, so that a release's own score can be taken out of the sum without a trace.
    amount = F.when(~is_nan, F.col(score)).cast(EXACT) * F.col("n").cast("decimal(12,0)")
    return (
        around.agg(F.sum("n").alias("n"))
        .join(dated.select("platform", "release_date").distinct(), on=["platform", "release_date"], how="left_semi")
        .select(
            "platform", "release_date", score,
            F.sum("n").over(day).alias("num"),
            F.coalesce(F.sum(amount).over(day), F.lit(0)).alias("total"),
            F.sum(F.when(is_nan, F.col("n")).otherwise(0)).over(day).alias("num_nan"),
            F.coalesce(F.sum("n").over(above), F.lit(0)).alias("better"),
        )
    )


def launch_competition(listings: DataFrame, days: int = DAYS_APART) -> DataFrame:
    """Per release: the number of other releases on its platform within ``days``, their score means, and how many did better.

    A release is a title on a platform with both scores and a date, by its first listing.
    """
    found = releases(listings)
    out = found
    for score, mean, better in (
        ("metascore", "rivals_metascore", "better_by_critics"),
        ("user_score", "rivals_user_score", "better_by_users"),
    ):
        is_nan = F.isnan(F.col(score).cast("double"))
        own = F.when(is_nan, F.lit(0)).otherwise(F.col(score)).cast(EXACT)
        rivals = F.col("num") - 1
        others_nan = F.col("num_nan") - is_nan.cast("int")
        value = F.when(others_nan > 0, F.lit(float("nan"))).otherwise((F.col("total") - own).cast("double") / F.nullif(rivals, F.lit(0)))
        out = out.join(scores_around(found, score, days), on=["platform", "release_date", score]).withColumns(
            {"num_rivals": rivals, mean: value, better: F.col("better")}
        ).drop("num", "total", "num_nan", "better")
    return out.select(
        "name", "platform", "release_date", "metascore", "user_score", "num_rivals",
        "rivals_metascore", "rivals_user_score", "better_by_critics", "better_by_users",
    )
