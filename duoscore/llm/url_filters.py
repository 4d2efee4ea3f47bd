"""Decides for every web capture whether a dated list blocked its address when it was fetched.

A list entry sets what holds for a domain or a path from its date on: ``block``,
``allow`` or ``lift`` (nothing any more). The entries of one pattern, in order of
date, become intervals that each last until the next entry. A capture is joined
with the intervals that hold its fetch time, for every pattern that covers its
address, and the longest pattern decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, action, valid_from, valid_to) from (pattern, action, listed_at).

    ``valid_to`` is NULL for the latest entry of a pattern. Of entries at the same
    time ``block`` counts before ``allow`` and ``allow`` before ``lift``. Rows with
    a NULL are ignored, repeated ones count once, and lifted times have no interval.
    """
    dated = entries.select(F.lower(F.trim("pattern")).alias("pattern"), "action", "listed_at").na.drop()
    set_at = dated.groupBy("pattern", "listed_at").agg(F.min(F.when(F.col("action") == "block", 1).when(F.col("action") == "allow", 2).otherwise(3)).alias("code"))
    following = F.lead("listed_at").over(Window.partitionBy("pattern").orderBy("listed_at"))
    return (
        set_at.withColumn("valid_to", following)
        .where(F.col("code") < 3)
        .select("pattern", F.when(F.col("code") == 1, "block").otherwise("allow").alias("action"), F.col("listed_at").alias("valid_from"), "valid_to")
    )


def covering_patterns(url: Column) -> Column:
    """All patterns that cover an address: its host, the domains above it, and the host with each leading path."""
    address = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(address, r"^(?:[^/@]*@)?([^/:]*)", 1)), r"\.+$", "")
    labels = F.split(host, r"\.")
    steps = F.filter(F.split(F.regexp_replace(address, "^[^/]*", ""), "/"), lambda s: s != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels) - i), "."))
    paths = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.lower(F.array_join(F.slice(steps, 1, i + 1), "/"))))
    return F.array_distinct(F.concat(domains, paths))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, fetched_at, blocked, pattern, action), one row per row of ``captures``.

    ``captures`` has ``page_id`` (unique), ``url`` and ``fetched_at``; ``entries`` has
    ``pattern`` (a domain such as ``example.com``, or a host with a path), ``action``
    and ``listed_at``. ``pattern`` and ``action`` name the interval that decided and
    are NULL where none held; so it is for a NULL address or time. An empty list
    blocks nothing. Other columns are ignored.
    """
    intervals = validity_intervals(entries)
    asked = captures.select("page_id", "fetched_at", F.explode(covering_patterns(F.col("url"))).alias("pattern"))
    held = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    decided = (
        asked.join(intervals, on="pattern")
        .where(held)
        .groupBy("page_id")
        .agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "action")).alias("rule"))
    )
    return captures.select("page_id", "fetched_at").join(decided, on="page_id", how="left").select(
        "page_id",
        "fetched_at",
        F.coalesce(F.col("rule.action") == "block", F.lit(False)).alias("blocked"),
        F.col("rule.pattern").alias("pattern"),
        F.col("rule.action").alias("action"),
    )
