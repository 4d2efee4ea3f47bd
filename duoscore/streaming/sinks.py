"""Micro-batch output tables: one folder per batch id, plus compactions.

A stream table is a folder holding ``batches/batch_id=<n>`` (what each
micro-batch wrote) and ``compacted/upto=<n>`` (the table's state as of batch
``n``, written by a compaction). Readers take the newest compaction and only the
batches after it, so reading cost stays bounded however long the stream runs.
Nothing is ever deleted: a compaction only adds a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duoscore.sources.paths import path_exists

BATCHES = "batches"
COMPACTED = "compacted"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCHES}/batch_id={batch_id}"


def compacted_folder(table: str, upto: int) -> str:
    return f"{table.rstrip('/')}/{COMPACTED}/upto={upto}"


def idempotent_batch_writer(table: str):
    """A ``foreachBatch`` function writing each micro-batch as Parquet under ``batches/batch_id=<n>``.

    A batch whose folder was already committed (it holds ``_SUCCESS``) writes nothing:
    after a restart Spark replays the last uncommitted batch with the same id and
    the same input, so its output is already there. The batch still runs, because
    running it is what saves the state of a stateful query. A folder left without the
    marker by an interrupted write of this same batch is replaced.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = batch_folder(table, batch_id)
        spark = batch.sparkSession
        if path_exists(spark, f"{target}/_SUCCESS"):
            batch.write.format("noop").mode("overwrite").save()
        else:
            batch.write.mode("overwrite").parquet(target)

    return write


def latest_compaction(spark: SparkSession, table: str) -> int | None:
    """The highest batch id covered by a committed compaction of ``table``, if any."""
    folder = f"{table.rstrip('/')}/{COMPACTED}"
    if not path_exists(spark, folder):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    covered = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            covered.append(int(name.split("=", 1)[1]))
    return max(covered) if covered else None


def read_stream_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows a reader needs, with ``batch_id``: the newest compaction (as its batch id)
    and every batch written after it. Empty before the first batch."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    upto = latest_compaction(spark, table)
    batches_path = f"{table.rstrip('/')}/{BATCHES}"
    if path_exists(spark, batches_path):
        batches = spark.read.schema(full).parquet(batches_path)
    else:
        batches = spark.createDataFrame([], full)
    if upto is None:
        return batches
    base = spark.read.schema(schema).parquet(compacted_folder(table, upto)).withColumn(
        "batch_id", F.lit(upto).cast("long")
    )
    return base.unionByName(batches.where(F.col("batch_id") > upto))


def compact(spark: SparkSession, table: str, state: DataFrame, upto: int) -> str:
    """Write ``state`` (the table's state as of batch ``upto``) as a compaction of ``table``."""
    target = compacted_folder(table, upto)
    state.write.mode("errorifexists").parquet(target)
    return target


def last_batch_id(spark: SparkSession, table: str, schema: T.StructType) -> int | None:
    """The highest batch id present in ``table`` (committed batches and compactions)."""
    row = read_stream_table(spark, table, schema).agg(F.max("batch_id")).first()
    return None if row[0] is None else int(row[0])
