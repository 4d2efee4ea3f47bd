"""Reading the listing table and the re-scrape feed with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from duoscore.schema import CSV_RECORDS_SCHEMA, FEED_SCHEMA, LISTING_SCHEMA

# File names of the tables inside a table folder.
LISTINGS_TABLE = "game_listings.parquet"
CSV_RECORDS_TABLE = "listing_csv_records.parquet"
FEED_TABLE = "listing_rescrapes.parquet"
SERIES_TABLE = "series_listings.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """Parquet read with a declared schema (never inferred); columns are pruned lazily."""
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}"


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing table of a table folder."""
    return read_parquet(spark, table_path(data_dir, LISTINGS_TABLE), LISTING_SCHEMA)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The re-scrape feed of a table folder."""
    return read_parquet(spark, table_path(data_dir, FEED_TABLE), FEED_SCHEMA)


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw CSV export records of a table folder."""
    return read_parquet(spark, table_path(data_dir, CSV_RECORDS_TABLE), CSV_RECORDS_SCHEMA)


def load(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType = LISTING_SCHEMA) -> DataFrame:
    """Listings in a chosen storage format with the declared schema.

    ``fmt`` must be exactly 'parquet' or 'csv'; any other name fails before any
    data is read.
    """
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    if fmt == "csv":
        from duoscore.sources.csv_files import read_csv

        return read_csv(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}; expected 'parquet' or 'csv'")
