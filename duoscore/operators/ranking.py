"""Orderings of result tables: rankings, leaderboards and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def rank_by(df: DataFrame, metric: str, key: str | None = None, ascending: bool = False) -> DataFrame:
    """Global sort on ``metric`` (descending by default), NULLs last, ties broken on ``key``.

    NaN sorts above every number, so it comes first when descending.
    """
    order = [F.asc_nulls_last(metric) if ascending else F.desc_nulls_last(metric)]
    if key is not None:
        order.append(F.asc_nulls_last(key))
    return df.orderBy(*order)


def top_k(df: DataFrame, label: str, metric: str, k: int = 15) -> DataFrame:
    """The ``k`` rows with the highest non-NULL ``metric``, as (label, metric), descending.

    Planned as a per-partition top-k merged on one task (TakeOrderedAndProject),
    so only ``k`` rows per partition move, however large the input.
    """
    return (
        df.where(F.col(metric).isNotNull())
        .select(label, metric)
        .orderBy(F.desc(metric), F.asc_nulls_last(label))
        .limit(k)
    )


def series(df: DataFrame, x: str, y: str) -> DataFrame:
    """A chart series: (x, y) for rows whose ``y`` is non-NULL, ascending by ``x``."""
    return df.where(F.col(y).isNotNull()).select(x, y).orderBy(F.asc_nulls_last(x))
