"""Data-quality checks on the listing table: review-count mismatches, column profile, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duoscore.operators.dedup import distinct_with_counts
from duoscore.operators.sentiment import AUDIENCES, bucket_columns
from duoscore.schema import LISTING_SCHEMA


def review_bucket_mismatches(listings: DataFrame) -> DataFrame:
    """Listing sides whose stated review total differs from the sum of its three buckets.

    Each row is checked once for critics and once for users, in one pass over the
    table: the two sides become an array of structs that is unpacked with
    ``inline``. A side holding any NULL is not checked.
    """
    sides = []
    for audience in AUDIENCES:
        pos, neg, mixed = bucket_columns(audience)
        total = F.col(f"{audience}_reviews_count").cast("bigint")
        bucket_sum = F.col(pos).cast("bigint") + F.col(mixed).cast("bigint") + F.col(neg).cast("bigint")
        sides.append(
            F.struct(
                F.lit(audience).alias("side"),
                total.alias("stated_total"),
                bucket_sum.alias("bucket_sum"),
            )
        )
    return (
        listings.select("link", "name", F.inline(F.array(*sides)))
        .where(F.col("stated_total") != F.col("bucket_sum"))
        .withColumn("difference", F.col("stated_total") - F.col("bucket_sum"))
    )


def _as_text(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DoubleType):
        # Adding +0.0 turns -0.0 into 0.0, so the two count as one value, as in grouping.
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


def listing_column_profile(listings: DataFrame) -> DataFrame:
    """Per column: total rows, NULL, empty and edge-space cells, and exact distinct values.

    The table is unpivoted into (column, value) pairs and counted per pair with a
    map-side combine, so low-cardinality columns shrink before the shuffle and the
    19 exact distinct counts cost one shuffle rather than one per column. The
    result has one row per schema column even for an empty table.
    """
    fields = list(LISTING_SCHEMA.fields)
    cells = listings.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("v")) for f in fields])
        ).alias("cell")
    ).select("cell.column_name", "cell.v")
    v = F.col("v")
    # Long texts travel as their SHA-256, which is longer than any text that stays as it is.
    short = F.when(F.length(v) > 32, F.sha2(v, 256)).otherwise(v)
    per_value = (
        cells.select("column_name", short.alias("v"), (v.startswith(" ") | v.endswith(" ")).alias("padded"))
        .groupBy("column_name", "v", "padded")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_value.groupBy("column_name").agg(
        # Every column has exactly one cell per row, so its cell count is the row count.
        F.sum("n").alias("total_rows"),
        F.sum(F.when(v.isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(v == "", F.col("n"))).alias("empty_count"),
        F.sum(F.when(F.col("padded"), F.col("n"))).alias("padded_count"),
        F.count(v).alias("distinct_count"),
    )
    # The 19 schema columns, in order, so that an empty table has its rows too.
    columns = listings.sparkSession.createDataFrame(
        [(f.name, i, isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields)],
        "column_name string, position int, is_string boolean",
    )
    zero = F.lit(0).cast("bigint")
    return (
        columns.join(F.broadcast(counts), on="column_name", how="left")
        .select(
            "column_name",
            F.coalesce(F.col("total_rows").cast("bigint"), zero).alias("total_rows"),
            F.coalesce(F.col("null_count").cast("bigint"), zero).alias("null_count"),
            F.when(F.col("is_string"), F.coalesce(F.col("empty_count").cast("bigint"), zero)).alias("empty_count"),
            F.when(F.col("is_string"), F.coalesce(F.col("padded_count").cast("bigint"), zero)).alias("padded_count"),
            F.coalesce(F.col("distinct_count").cast("bigint"), zero).alias("distinct_count"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Exactly repeated listing rows collapsed to one, with ``num_copies``."""
    return distinct_with_counts(listings, "num_copies")
