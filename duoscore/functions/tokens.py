"""Comma-joined multi-valued cells (genres, developers) as tokens.

Tokens are kept exactly as they appear between separators: no trimming, no case
folding, empty tokens included, repeats kept. A NULL cell has no tokens.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_tokens(cell: Column | str, sep: str = ",") -> Column:
    """Array of the untrimmed tokens of ``cell``; ``''`` gives ``['']``, NULL gives NULL."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    # F.split takes a regular expression; the limit of -1 keeps trailing empty tokens.
    return F.split(cell, re.escape(sep), -1)


def explode_tokens(
    df: DataFrame,
    column: str,
    alias: str,
    sep: str = ",",
    position: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per (row, token) of ``column``; rows whose cell is NULL give none.

    The token replaces ``column`` under the name ``alias``. With ``position`` the
    1-based place of the token in its list is added. ``keep`` limits the other
    columns carried along (all by default).
    """
    others = [c for c in (keep if keep is not None else df.columns) if c != column]
    if position is None:
        return df.select(*others, F.explode(split_tokens(column, sep)).alias(alias))
    return df.select(
        *others, F.posexplode(split_tokens(column, sep)).alias("_pos", alias)
    ).select(*others, (F.col("_pos") + 1).cast("int").alias(position), alias)
