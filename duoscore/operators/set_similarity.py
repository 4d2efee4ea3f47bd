"""Pairs of similar sets, without comparing all of them.

Two sets whose overlap is a given share of their union have one of their rarest members
in common: of n members, all but the fewest that must be shared, and one more. So sets
meet only under those few rare members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keeps rounding from making a bound stricter than it is.
SLACK = 1e-9


def rarest_first(sets: DataFrame) -> DataFrame:
    """``sets`` with the ``members`` of each ordered from the one in fewest sets of its ``family``."""
    members = sets.select("item", "family", F.explode("members").alias("member"))
    carriers = members.groupBy("family", "member").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("n", "member")))["member"].alias("members")
    return members.join(carriers, on=["family", "member"]).groupBy("item", "family").agg(ordered)


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """(item, other_item, similarity) for the pairs of sets whose overlap is at least ``least`` of their union.

    ``sets`` has a unique ``item``, its ``members`` (distinct strings, another set for every
    item) and a ``family``; only sets of one family are compared. ``item`` is the smaller
    of each pair. Sets too small to come that close to a different one are left out first.
    """
    n = F.size("members")
    able = rarest_first(sets.where(n / (n + 1) >= least - SLACK))
    rare = F.slice("members", F.lit(1), (n - F.ceil(n * least - SLACK) + 1).cast("int"))
    keyed = able.withColumn("rare", rare).select("*", F.explode("rare").alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    close = F.least(F.size("a.members"), F.size("b.members")) >= least * F.greatest(F.size("a.members"), F.size("b.members")) - SLACK
    # A pair with several rare members in common is taken under the first of them.
    first = F.array_intersect("a.rare", "b.rare")[0] == F.col("a.key")
    met = (F.col("a.family") == F.col("b.family")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.item") < F.col("b.item"))
    shared = F.size(F.array_intersect("a.members", "b.members"))
    return (
        a.join(b, on=met & close & first)
        .select(
            F.col("a.item").alias("item"),
            F.col("b.item").alias("other_item"),
            (shared / (F.size("a.members") + F.size("b.members") - shared)).alias("similarity"),
        )
        .where(F.col("similarity") >= least)
    )
