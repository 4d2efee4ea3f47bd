"""The re-scraped catalogue over time: versions of each listing, and its state month by month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duoscore.operators.merge import EVENT_ORDER
from duoscore.operators.profiles import profile_from_parts, profile_parts
from duoscore.operators.sequence import with_previous, with_running_total
from duoscore.schema import LISTING_COLUMNS
from duoscore.sources.paths import require_absent
from duoscore.sources.results import write_result

STATE_COLUMNS = LISTING_COLUMNS[1:]


def state_digest() -> Column:
    """A digest of all listing columns but the link: equal when they are, NULL with NULL and NaN with NaN."""
    exact = [F.col(c) + F.lit(0.0) if c == "user_score" else F.col(c) for c in STATE_COLUMNS]  # -0.0 is 0.0
    texts = [c.cast("string") for c in exact]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def listing_history(feed: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per version of a link: consecutive events that agree in all columns.

    Events follow each other by (scraped_at, scrape_id), whatever their order of arrival;
    redelivered ones count once. A version holds from its first event (``valid_from``) to
    that of the next (``valid_to``, NULL for the latest), so the versions of a link leave no
    gap. Only links, times and digests are put in order, in ranges that can split a link
    with very many events; the wide columns are fetched for the first event of each version.
    """
    events = feed.select("link", *EVENT_ORDER, state_digest().alias("state")).distinct()
    compared = with_previous(events, "link", EVENT_ORDER, ["state"], num_partitions)
    starts = ~F.col("has_previous") | (F.col("state") != F.col("previous_state"))
    marked = compared.select("link", *EVENT_ORDER, starts.cast("int").alias("starts"))
    numbered = with_running_total(marked, ["link"], EVENT_ORDER, "starts", "version", num_partitions)
    versions = numbered.groupBy("link", "version").agg(
        F.min(F.struct(*EVENT_ORDER)).alias("first"), F.count(F.lit(1)).alias("num_events")
    )
    following = versions.select("link", (F.col("version") - 1).alias("version"), F.col("first.scraped_at").alias("valid_to"))
    spans = versions.join(following, on=["link", "version"], how="left").select(
        F.col("first.scrape_id").alias("scrape_id"),
        F.col("version").cast("int").alias("version"),
        F.col("first.scraped_at").alias("valid_from"),
        "valid_to",
        "num_events",
    )
    return (
        feed.select("scrape_id", *LISTING_COLUMNS)
        .join(spans, on="scrape_id")
        .dropDuplicates(["scrape_id"])
        .select("link", "version", "valid_from", "valid_to", "num_events", *STATE_COLUMNS)
    )


def write_listing_history(feed: DataFrame, dst: str) -> int:
    """Writes the history as a new table at ``dst`` and returns its row count; an existing one is an error."""
    require_absent(feed.sparkSession, [dst])
    return write_result(listing_history(feed), dst)


def listings_at(history: DataFrame, when: datetime) -> DataFrame:
    """The version of each link that was current at ``when``; links scraped later have none."""
    moment = F.lit(when)
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


# ---------------------------------------------------------------- month by month


def utc_month(ts: str) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int")), "month")


def catalogue_by_month(feed: DataFrame) -> DataFrame:
    """Links known, score means and review totals at the end of each UTC month, ascending.

    A link's state at a month's end is its newest event before the next month; it stays
    until a newer one replaces it. Of each link and month only the last event matters. It
    adds its values to the month's change and takes out those of the link's state before,
    so totals are running sums over months, and no link is copied to months without events.
    """
    parts = profile_parts()
    state = F.struct(*parts.values())
    monthly = feed.groupBy("link", utc_month("scraped_at").alias("month")).agg(
        F.max(F.struct(*EVENT_ORDER, state.alias("state"))).getField("state").alias("state")
    )
    # A link has one row per month at most.
    before = F.lag("state").over(Window.partitionBy("link").orderBy("month"))
    changes = monthly.withColumn("before", before).groupBy("month").agg(
        *[F.sum(F.col(f"state.{n}") - F.coalesce(F.col(f"before.{n}"), F.lit(0))).alias(n) for n in parts]
    )
    months = changes.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low is not null").select(
        F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month")
    )
    # The global window has one row per month.
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(changes, on="month", how="left").select("month", *[F.sum(n).over(upto).alias(n) for n in parts])
    return totals.select("month", F.col("listings").cast("bigint").alias("num_links"), *profile_from_parts()).orderBy("month")
