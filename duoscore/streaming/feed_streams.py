"""Streaming views of the re-scrape feed: latest snapshots, yearly results, hourly counts.

All three survive restarts (state and progress live in the checkpoint folder),
redelivered events (same scrape_id) and late events (older scraped_at than rows
already seen): a link's current snapshot is always its event with the greatest
(scraped_at, scrape_id), whatever the arrival order.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from duoscore.functions.measures import utc_hour_start
from duoscore.operators.dedup import last_per_key
from duoscore.operators.merge import latest_snapshots
from duoscore.operators.profiles import PROFILE_PARTS, profile_from_parts, profile_parts, with_release_year
from duoscore.schema import FEED_SCHEMA, LISTING_COLUMNS
from duoscore.streaming.sinks import (
    batch_folder,
    compact,
    idempotent_batch_writer,
    last_batch_id,
    latest_compaction,
    read_stream_table,
)

DEFAULT_TRIGGER = {"availableNow": True}


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files arriving in ``landing``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


@contextmanager
def _state_partitions(spark: SparkSession, n: int | None):
    """Start a query with ``n`` state partitions (Spark fixes them at the query's first start)."""
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _start(
    df: DataFrame,
    mode: str,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None,
    state_partitions: int | None,
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    with _state_partitions(df.sparkSession, state_partitions):
        return writer.start()


# ---------------------------------------------------------------- latest snapshots


def start_latest_snapshots(
    events: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the newest snapshot of every link.

    A streaming max-aggregation per link (state: one row per link) emits, per
    micro-batch, the links whose snapshot was touched, with their current value;
    those rows are appended as that batch's folder of ``table``.
    ``state_partitions`` sets the number of state store partitions at the first
    start (by default the session's shuffle partitions); a restart keeps it.
    """
    return _start(latest_snapshots(events), "update", idempotent_batch_writer(table), checkpoint, trigger, state_partitions)


SNAPSHOT_SCHEMA = T.StructType(
    [
        FEED_SCHEMA["link"],
        FEED_SCHEMA["scrape_id"],
        FEED_SCHEMA["scraped_at"],
        *[f for f in FEED_SCHEMA.fields if f.name not in ("link", "scrape_id", "scraped_at")],
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("num_events", T.LongType()),
        T.StructField("num_links", T.LongType()),
    ]
)


def read_latest_snapshots(spark: SparkSession, table: str) -> DataFrame:
    """The current snapshot table: for each link the newest row over all written batches."""
    rows = read_stream_table(spark, table, SNAPSHOT_SCHEMA)
    rest = [c for c in LISTING_COLUMNS if c != "link"]
    return last_per_key(rows, ["link"], ["scraped_at", "scrape_id"], ["scrape_id", "scraped_at", *rest])


# ---------------------------------------------------------------- yearly results

#: What the yearly results need of a snapshot.
YEARLY_COLUMNS = ["release_date", "metascore", "user_score", "user_reviews_count", "critic_reviews_count"]
YEARLY_SCHEMA = T.StructType([FEED_SCHEMA[c] for c in ["link", "scrape_id", "scraped_at", *YEARLY_COLUMNS]])
#: Sums per release year of what snapshots add and take out.
CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        *[T.StructField(name, T.DecimalType(38, 17) if name == "user_sum" else T.LongType()) for name in PROFILE_PARTS],
    ]
)


def yearly_tables(table: str) -> tuple[str, str]:
    """The snapshots and the changes per year under ``table``."""
    root = table.rstrip("/")
    return f"{root}/snapshots", f"{root}/changes"


def yearly_changes(replaced: DataFrame, current: DataFrame) -> DataFrame:
    """Per release year, the parts of the ``current`` snapshots less those of the ``replaced`` ones."""
    sides = [
        with_release_year(df).select("year", *[(part * sign).alias(name) for name, part in profile_parts().items()])
        for df, sign in ((replaced, -1), (current, 1))
    ]
    sums = sides[0].unionByName(sides[1]).groupBy("year").agg(*[F.sum(name).alias(name) for name in PROFILE_PARTS])
    return sums.select(*[F.col(f.name).cast(f.dataType) for f in CHANGES_SCHEMA])


def start_yearly_results(
    events: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep yearly score means and review totals over the newest snapshot of every link.

    Each micro-batch yields the links it touched. Their snapshots from earlier batches are
    taken out of the yearly sums and the new ones put in, so a link whose release year or
    scores change counts once, with its current values. A batch writes its snapshots, then its
    changes, a row per year; a replayed batch finds the same earlier snapshots.
    """
    snapshots, changes = yearly_tables(table)
    write_changes, write_snapshots = idempotent_batch_writer(changes), idempotent_batch_writer(snapshots)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_snapshots(batch, batch_id)
        spark = batch.sparkSession
        current = spark.read.schema(YEARLY_SCHEMA).parquet(batch_folder(snapshots, batch_id))
        earlier = read_stream_table(spark, snapshots, YEARLY_SCHEMA).where(F.col("batch_id") < batch_id)
        touched = earlier.join(current.select("link"), on="link", how="left_semi")
        write_changes(yearly_changes(latest_snapshots(touched, YEARLY_COLUMNS), current), batch_id)

    return _start(latest_snapshots(events, YEARLY_COLUMNS), "update", write, checkpoint, trigger, state_partitions)


def read_yearly_results(spark: SparkSession, table: str) -> DataFrame:
    """(year, avg_metascore, avg_user_score, user_reviews, critic_reviews) as of the last batch, from the yearly changes alone."""
    changes = read_stream_table(spark, yearly_tables(table)[1], CHANGES_SCHEMA)
    return summed_changes(changes).where(F.col("listings") > 0).select("year", *profile_from_parts())


def summed_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy("year").agg(*[F.sum(name).alias(name) for name in PROFILE_PARTS])


# ---------------------------------------------------------------- hourly counts


def hourly_counts(events: DataFrame) -> DataFrame:
    """Streaming counts of distinct events and distinct links per UTC hour of scraped_at.

    Two deduplicating branches of the same feed (one row per scrape_id, one per
    hour and link) feed a single aggregation by hour. No watermark is set, so no
    event is ever dropped for lateness; an event counts in its own hour however
    late it arrives.
    """
    hour = utc_hour_start("scraped_at").alias("hour_start")
    per_event = events.dropDuplicates(["scrape_id"]).select(
        hour, F.lit(1).alias("e"), F.lit(0).alias("l")
    )
    per_link = (
        events.select(hour, "link")
        .dropDuplicates(["hour_start", "link"])
        .select("hour_start", F.lit(0).alias("e"), F.lit(1).alias("l"))
    )
    return (
        per_event.unionByName(per_link)
        .groupBy("hour_start")
        .agg(F.sum("e").cast("bigint").alias("num_events"), F.sum("l").cast("bigint").alias("num_links"))
    )


def start_hourly_counts(
    events: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the hourly counts; each batch writes the hours it changed."""
    return _start(hourly_counts(events), "update", idempotent_batch_writer(table), checkpoint, trigger, state_partitions)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly counts: for each hour the value from the latest batch that changed it."""
    rows = read_stream_table(spark, table, HOURLY_SCHEMA)
    latest = last_per_key(rows, ["hour_start"], ["batch_id"], ["num_events", "num_links"])
    return latest.orderBy("hour_start")


# ---------------------------------------------------------------- compaction


def _compact(spark: SparkSession, table: str, schema: T.StructType, state_of, upto: int | None = None) -> int | None:
    upto = last_batch_id(spark, table, schema) if upto is None else upto
    if upto is None or upto == latest_compaction(spark, table):
        return upto  # nothing written yet, or nothing new since the last compaction
    rows = read_stream_table(spark, table, schema).where(F.col("batch_id") <= upto)
    compact(spark, table, state_of(rows), upto)
    return upto


def compact_latest_snapshots(spark: SparkSession, table: str) -> int | None:
    """Write the current snapshot of every link as one compaction; returns the batch id it covers."""
    rest = [c for c in LISTING_COLUMNS if c != "link"]
    return _compact(
        spark,
        table,
        SNAPSHOT_SCHEMA,
        lambda rows: last_per_key(rows, ["link"], ["scraped_at", "scrape_id"], ["scrape_id", "scraped_at", *rest]),
    )


def compact_yearly_results(spark: SparkSession, table: str) -> int | None:
    """Write the newest narrow snapshot of every link, and the yearly sums, as one compaction each; returns the batch id covered."""
    snapshots, changes = yearly_tables(table)
    sums = lambda rows: summed_changes(rows).select(*[F.col(f.name).cast(f.dataType) for f in CHANGES_SCHEMA])
    upto = _compact(spark, changes, CHANGES_SCHEMA, sums)
    # Not beyond the last batch with changes: an interrupted one still needs the snapshots before it.
    return _compact(spark, snapshots, YEARLY_SCHEMA, lambda rows: latest_snapshots(rows, YEARLY_COLUMNS), upto)


def compact_hourly_counts(spark: SparkSession, table: str) -> int | None:
    """Write the current hourly counts as one compaction; returns the batch id it covers."""
    return _compact(
        spark,
        table,
        HOURLY_SCHEMA,
        lambda rows: last_per_key(rows, ["hour_start"], ["batch_id"], ["num_events", "num_links"]),
    )
