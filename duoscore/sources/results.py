"""Writing and reading result tables (Parquet or headed CSV folders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from duoscore.sources.paths import path_exists

FORMATS = ("parquet", "csv")

# CSV as written and read back: a header line, RFC 4180 quoting (inner quotes
# doubled), an empty field for NULL, and strings written without edge spaces.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE"}


def check_format(fmt: str) -> str:
    """Accept exactly 'parquet' or 'csv'; anything else fails before any data is read."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
    return fmt


def write_result(df: DataFrame, path: str, fmt: str = "parquet", num_files: int | None = None) -> int:
    """Write ``df`` as a new folder and return its row count.

    The count is observed while the rows are written, so it costs no second pass.
    An existing ``path`` is an error and is left unchanged. Row order is kept
    across part files (part names follow the sort), unless ``num_files`` deals the rows out anew.
    """
    check_format(fmt)
    if num_files is not None:
        df = df.repartition(num_files)  # after the work above it, which stays parallel
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        writer.parquet(path)
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read every part file of a written folder with a declared schema."""
    check_format(fmt)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(schema).parquet(path)


def read_result(
    spark: SparkSession, root: str, name: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Find the result folder ``name`` under ``root`` and load it with typed columns and trimmed text.

    A missing result is an error naming it, never an empty table.
    """
    path = f"{root.rstrip('/')}/{name}"
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no result named {name!r} under {root}")
    df = read_table(spark, path, schema, fmt)
    return df.select(
        *[
            F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )
