"""How the entries of a franchise compare with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duoscore.plans.study import scored_titles

# What separates a franchise from the rest of a title, with a comma before it if there is one.
ENTRY_MARKER = "(?s),?(: | Part ).*"


def franchise_of(name: str) -> Column:
    """The part of a title before its first ``: `` or `` Part ``, less one comma at the end; else the whole title."""
    return F.regexp_replace(F.col(name), ENTRY_MARKER, "")


def franchise_scores(listings: DataFrame) -> DataFrame:
    """Per franchise over its scored titles: their number, both score means and both spreads.

    A spread is the highest less the lowest score. Titles without a name are left
    out; names are compared exactly.
    """
    return (
        scored_titles(listings)
        .where(F.col("name").isNotNull())
        .groupBy(franchise_of("name").alias("franchise"))
        .agg(
            F.count(F.lit(1)).alias("num_titles"),
            F.avg("metascore").alias("avg_metascore"),
            F.avg("user_score").alias("avg_user_score"),
            (F.max("metascore") - F.min("metascore")).alias("metascore_spread"),
            (F.max("user_score") - F.min("user_score")).alias("user_score_spread"),
        )
    )
