"""Headed CSV files of listings, read with Spark's CSV source and typed strictly.

Fields bind to the declared schema by position; the header line of every file
is skipped and its names are ignored. Files are read as text columns with
RFC 4180 quoting (``multiLine`` so a quoted line break stays inside its field),
then typed with the strict rules of :mod:`duoscore.functions.typing`; a bad
field becomes NULL and never drops its record. A multi-line CSV file cannot be
split between tasks, so parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duoscore.functions.typing import typed_columns
from duoscore.schema import LISTING_SCHEMA

CSV_SOURCE_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
}


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType = LISTING_SCHEMA, **options) -> DataFrame:
    """Every data record as text columns named after ``schema``; missing fields NULL, extras dropped."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    return spark.read.schema(text_schema).options(**{**CSV_SOURCE_OPTIONS, **options}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType = LISTING_SCHEMA, **options) -> DataFrame:
    """Headed CSV listings typed into ``schema`` by position under the strict rules."""
    text = read_csv_text(spark, path, schema, **options)
    return text.select(*typed_columns([F.col(f.name) for f in schema.fields], schema))
