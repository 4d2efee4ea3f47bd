"""Small hand-made listing tables for semantic tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from duoscore.schema import FEED_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA

SEVEN_COLUMNS = [
    "link", "name", "developer", "publisher", "genres", "release_date", "metascore", "user_score",
    "critic_reviews_count", "user_reviews_count", "positive_user_reviews_count",
    "mixed_user_reviews_count", "negative_user_reviews_count",
]
D = dt.date
# Seven listings covering repeated titles, co-developers, untrimmed and repeated
# genre tokens, NULL names/dates/genres, an unscored 1970 placeholder and review
# totals on both sides of the 30-review threshold.
SEVEN_ROWS = [
    ("a1", "Alpha", "Red,Blue", "P1", "RPG,Action", D(2020, 1, 10), 80, 9.0, 10, 20, 10, 5, 5),
    ("a2", "Alpha", "Red", "P1", "RPG", D(2021, 3, 1), 60, 5.0, 4, 10, 5, 1, 4),
    ("b1", "Beta", "Red", "P1", "Action, RPG", D(2020, 6, 1), 90, 7.0, 6, 40, 40, 0, 0),
    ("c1", "Gamma", "Green", "P2", None, D(2020, 2, 2), None, 8.0, None, 20, 10, 5, 5),
    ("c2", "Gamma", "Blue", "P2,P3", "RPG,RPG", D(2021, 5, 5), 70, 6.5, 2, 9, 3, 3, 3),
    ("d1", "Delta", None, None, "Action", None, 40, 2.0, 1, 50, 30, None, 20),
    ("e1", "Omega", "Green", "P2", "Demo", D(1970, 1, 1), None, None, None, None, 0, 0, 0),
]


def listing_rows(spark: SparkSession, columns: list[str], rows: list[tuple]):
    """A listing DataFrame with the full schema; columns not given are NULL."""
    full = []
    for r in rows:
        given = dict(zip(columns, r))
        full.append(tuple(given.get(c) for c in LISTING_COLUMNS))
    return spark.createDataFrame(full, LISTING_SCHEMA)


def seven(spark: SparkSession):
    return listing_rows(spark, SEVEN_COLUMNS, SEVEN_ROWS)


def feed_rows(spark: SparkSession, rows: list[dict]):
    """A feed DataFrame; each row is a dict of the columns it sets."""
    names = [f.name for f in FEED_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], FEED_SCHEMA)
