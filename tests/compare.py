"""Comparing a Spark result with DuckDB running a query's reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("game_listings", "listing_csv_records", "listing_rescrapes", "series_listings")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, data_dir: str, sql: str, ordered_by: list[str] | None = None):
    """Same columns, same multiset of rows; with ``ordered_by``, same sequence of those columns."""
    cols, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    g, e = normalized(got), normalized(expected)
    assert len(g) == len(e), (len(g), len(e))
    assert sorted(g, key=_key) == sorted(e, key=_key)
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        assert [tuple(r[i] for i in idx) for r in g] == [tuple(r[i] for i in idx) for r in e]


def assert_same_places(spark_df, data_dir: str, sql: str, label: str = "label", value: str = "value"):
    """Same values in the same places; labels whose values are equal may change places.

    Means are sums of floating-point numbers, whose last bits depend on the order of
    summing, so labels with equal means have no fixed order. Where a list is cut off,
    either of them may be the last, so the labels of a list's least value are not compared.
    """
    cols, expected = duck_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    at, by = cols.index(label), cols.index(value)
    sides = [normalized(rows) for rows in ([tuple(r) for r in spark_df.collect()], expected)]
    places = [sorted((tuple(x for i, x in enumerate(r) if i != at) for r in rows), key=_key) for rows in sides]
    assert places[0] == places[1]
    chart = lambda r: tuple(x for i, x in enumerate(r) if cols[i] == "chart")
    least = {}
    for r in sides[1]:
        least[chart(r)] = min(r[by], least.get(chart(r), r[by]))
    labels = [sorted(((chart(r), r[by], r[at]) for r in rows if r[by] != least[chart(r)]), key=_key) for rows in sides]
    assert labels[0] == labels[1]
