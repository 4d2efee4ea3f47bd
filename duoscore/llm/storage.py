"""Tables and files that a job keeps in the shared folder between its steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from duoscore.sources.paths import fresh_dir


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SAMPLED_KEYS = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
#: Partitions cut for each one of ``spark.sql.shuffle.partitions`` before neighbours are merged.
FINER = 8


def short_text_batches(spark: SparkSession) -> None:
    """Lets Python workers take 500 rows at a time where the session has Spark's 10,000.

    A row holds a whole text here, so the usual number would fill a worker's memory.
    """
    if spark.conf.get(_BATCH_ROWS) == "10000":
        spark.conf.set(_BATCH_ROWS, "500")


@contextmanager
def merged_by_size(spark: SparkSession) -> Iterator[None]:
    """Cuts the shuffles of jobs run inside it finer, for Spark to merge neighbouring partitions by their bytes.

    Ranges of a key hold about as many rows each. Where long texts lie next to each
    other, one range would be far larger than the rest. The keys sampled to find the
    ranges stay as many as before. A number of first partitions that the session
    already has stays.
    """
    if spark.conf.get(_FIRST_PARTITIONS, None):
        yield
        return
    sampled = spark.conf.get(_SAMPLED_KEYS)
    spark.conf.set(_FIRST_PARTITIONS, str(FINER * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    spark.conf.set(_SAMPLED_KEYS, str(-(-int(sampled) // FINER)))
    try:
        yield
    finally:
        spark.conf.unset(_FIRST_PARTITIONS)
        spark.conf.set(_SAMPLED_KEYS, sampled)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder and read back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost, and the columnar files are smaller than a checkpoint.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI and the path inside it."""
    return pafs.FileSystem.from_uri(uri)
