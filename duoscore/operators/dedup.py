"""Choosing one row per key, and collapsing exact repeats.

Both are written as aggregations rather than window functions. An aggregation
combines rows inside each map task before the shuffle, so a key that holds a
large share of the table (one title on every platform) reaches the reducer as
one partial row per task instead of as all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascending_nulls_last_key(columns: Sequence[str]) -> Column:
    """A struct that sorts like ``ORDER BY c1 ASC NULLS LAST, c2 ASC NULLS LAST, ...``.

    Spark orders NULL first inside structs, so every column is preceded by its
    own is-NULL flag (false sorts before true).
    """
    parts: list[Column] = []
    for i, c in enumerate(columns):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One whole row per ``keys``: the one that sorts first by ``order_by``.

    Ordering is ascending with NULLs last on each column. Rows that tie on every
    ordering column are told apart by ``columns`` themselves, so the survivor is
    deterministic and is always one input row, never a mix of rows. NULL keys
    form one group. Returns ``keys`` followed by ``columns``.
    """
    payload = [c for c in columns if c not in keys]
    # Only columns outside the ordering can still differ between tied rows.
    tie_break = [c for c in payload if c not in order_by]
    parts = [ascending_nulls_last_key(order_by).alias("k")]
    if tie_break:
        parts.append(ascending_nulls_last_key(tie_break).alias("t"))
    best = F.min(F.struct(*parts, F.struct(*payload).alias("row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.row.{c}").alias(c) for c in payload])


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """One whole row per ``keys``: the one with the greatest ``order_by`` values.

    ``order_by`` columns must be non-NULL (event time, event id). Ties on them are
    broken by the row values, so redelivered copies of one event collapse.
    """
    payload = [c for c in columns if c not in keys]
    best = F.max(
        F.struct(
            F.struct(*[F.col(c) for c in order_by]).alias("k"),
            F.struct(*payload).alias("row"),
        )
    ).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.row.{c}").alias(c) for c in payload])


def distinct_with_counts(df: DataFrame, count_col: str = "num_copies") -> DataFrame:
    """One row per distinct combination of all columns, with how many input rows it stood for.

    NULL matches NULL and NaN matches NaN, as in Spark's grouping.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
