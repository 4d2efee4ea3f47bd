"""How titles were received on platforms that they came to after their first release."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duoscore.operators.dedup import first_per_key
from duoscore.plans.study import SURVIVOR_ORDER, fully_scored


def releases(listings: DataFrame) -> DataFrame:
    """One fully scored and dated listing per title and platform, the first by the study's order."""
    known = fully_scored(listings).where(
        F.col("name").isNotNull() & F.col("platform").isNotNull() & F.col("release_date").isNotNull()
    )
    columns = ["release_date", "metascore", "user_score"]
    return first_per_key(known.select("platform", "name", *SURVIVOR_ORDER), ["name", "platform"], SURVIVOR_ORDER, columns)


def port_reception(listings: DataFrame) -> DataFrame:
    """Per platform with ports: their number, score means, their originals' score means and mean delay in days.

    A title's releases on its earliest date are originals, all later ones ports. A port is
    compared with the mean over its title's originals. A title has one row per platform
    here, so looking at all rows of a title together stays small, however often it is listed.
    """
    title = Window.partitionBy("name")
    dated = releases(listings).withColumn("first_date", F.min("release_date").over(title))
    original = lambda score: F.avg(F.when(F.col("release_date") == F.col("first_date"), F.col(score))).over(title)
    compared = dated.withColumns({"original_meta": original("metascore"), "original_user": original("user_score")})
    return (
        compared.where(F.col("release_date") > F.col("first_date"))
        .groupBy("platform")
        .agg(
            F.count(F.lit(1)).alias("num_ports"),
            F.avg("metascore").alias("avg_metascore"),
            F.avg("original_meta").alias("original_metascore"),
            F.avg("user_score").alias("avg_user_score"),
            F.avg("original_user").alias("original_user_score"),
            F.avg(F.date_diff("release_date", "first_date")).alias("avg_delay_days"),
        )
    )
