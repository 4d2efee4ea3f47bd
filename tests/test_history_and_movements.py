"""Versions and months of the re-scraped catalogue, moves in rankings, ports and genre keywords on small made-up tables."""

from __future__ import annotations

import math
import os
import random
from datetime import date, datetime

import pytest
from duoscore.plans import history, keywords, ports
from duoscore.sources.listings import feed
from duoscore.sources.paths import fresh_dir
from fixtures import feed_rows, listing_rows

at = lambda *parts: datetime(2024, *parts)
NAN = float("nan")


def snapshots(spark):
    """Made-up events of two links: a value that comes back, equal instants, NaN, and a late and a repeated event."""
    rows = [
        (4, at(3, 1), "a", "A", 80, 7.0, 10), (1, at(1, 5), "a", "A", 80, 7.0, 10), (2, at(1, 9), "a", "A", 81, 7.0, 10),
        (3, at(1, 9), "a", "A", 82, NAN, 10), (5, at(3, 2), "a", "A", 80, 7.0, 10), (5, at(3, 2), "a", "A", 80, 7.0, 10),
        (6, at(1, 31, 23), "b", None, None, NAN, None), (7, at(4, 1), "b", None, None, NAN, None), (8, at(6, 1), "b", "", None, None, 5),
    ]
    names = ["scrape_id", "scraped_at", "link", "name", "metascore", "user_score", "user_reviews_count"]
    return feed_rows(spark, [dict(zip(names, r)) for r in rows])


@pytest.mark.parametrize("partitions", [1, 4])
def test_versions_of_listings(spark, partitions):
    versions = history.listing_history(snapshots(spark), partitions)
    got = sorted((r.link, r.version, r.valid_from, r.valid_to, r.num_events, r.metascore) for r in versions.collect())
    assert got == [
        ("a", 1, at(1, 5), at(1, 9), 1, 80), ("a", 2, at(1, 9), at(1, 9), 1, 81), ("a", 3, at(1, 9), at(3, 1), 1, 82),
        ("a", 4, at(3, 1), None, 2, 80), ("b", 1, at(1, 31, 23), at(6, 1), 2, None), ("b", 2, at(6, 1), None, 1, None),
    ]
    current = lambda when: sorted((r.link, r.version) for r in history.listings_at(versions, when).collect())
    assert [current(at(1, 1)), current(at(1, 9)), current(at(6, 1))] == [[], [("a", 3)], [("a", 4), ("b", 2)]]


def test_history_is_never_written_over(spark, sf001):
    dst = fresh_dir(spark, "history")
    events = feed(spark, sf001)
    assert history.write_listing_history(events, dst) == spark.read.parquet(dst).count()
    before = sorted(os.listdir(dst))
    with pytest.raises(FileExistsError):
        history.write_listing_history(events, dst)
    assert sorted(os.listdir(dst)) == before


def test_state_of_the_catalogue_by_month(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")  # months are those of UTC
    try:
        got = [tuple(r) for r in history.catalogue_by_month(snapshots(spark)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    shown = [tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in got]
    month = lambda n: date(2024, n, 1)
    assert shown == [
        (month(1), 2, 82.0, "NaN", 10, None), (month(2), 2, 82.0, "NaN", 10, None), (month(3), 2, 80.0, "NaN", 10, None),
        (month(4), 2, 80.0, "NaN", 10, None), (month(5), 2, 80.0, "NaN", 10, None), (month(6), 2, 80.0, 7.0, 15, None),
    ]
    assert history.catalogue_by_month(snapshots(spark).limit(0)).count() == 0


def test_ports_are_compared_with_all_originals(spark):
    names = ["link", "name", "platform", "release_date", "metascore", "user_score"]
    day = date(2020, 1, 1)
    rows = [
        ("1", "A", "P", day, 80, 8.0), ("2", "A", "Q", day, 60, 6.0), ("3", "A", "R", date(2020, 1, 11), 50, 9.0),
        ("4", "A", "R", date(2020, 3, 1), 99, 9.9), ("5", "B", "P", day, 10, NAN), ("6", "B", "R", date(2020, 1, 2), 30, 3.0),
        ("7", None, "R", day, 1, 1.0), ("8", "C", "R", day, None, 1.0),
    ]
    (row,) = ports.port_reception(listing_rows(spark, names, rows)).collect()
    assert tuple(row)[:5] == ("R", 2, 40.0, 40.0, 6.0) and math.isnan(row.original_user_score) and row.avg_delay_days == 5.5


def test_keywords_of_genres(spark):
    names = ["link", "genres", "summary"]
    rows = [(f"r{i}", "Race,Race", "Éclair fast FAST car2car") for i in range(3)]
    rows += [(f"p{i}", "Puzzle", "slow éclair") for i in range(3)] + [("x", None, "fast"), ("y", "Race", None), ("z", "Rare", "fast")]
    df = keywords.genre_keywords(listing_rows(spark, names, rows), min_listings=2, k=2)
    got = {(r.genre, r.position): (r.word, r.num_listings, round(r.weight, 9)) for r in df.collect()}
    assert got == {
        ("Race", 1): ("car", 3, round(math.log(7 / 3), 9)), ("Race", 2): ("fast", 3, round(math.log(7 / 4), 9)),
        ("Puzzle", 1): ("slow", 3, round(math.log(7 / 3), 9)), ("Puzzle", 2): ("éclair", 3, round(math.log(7 / 6), 9)),
    }
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
