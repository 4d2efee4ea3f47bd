"""The clean catalogue against a plain version in Python, and on rows with every kind of flaw."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

from duoscore.plans import clean
from duoscore.schema import LISTING_COLUMNS, LISTING_SCHEMA
from duoscore.sources.listings import SERIES_TABLE, listings, read_parquet, table_path
from fixtures import listing_rows


def plain_version(rows: list[dict]) -> list[dict]:
    """What ``clean_catalogue`` returns, one row and column at a time."""
    def order(row):
        value = lambda v: (v is None, math.isnan(v) if isinstance(v, float) else False, 0 if v is None or v != v else v.encode() if isinstance(v, str) else v)
        reviews = row["user_reviews_count"]
        return [(reviews is None, -(reviews or 0))] + [value(row[c]) for c in LISTING_COLUMNS if c != "link"]

    kept = {}
    for row in rows:
        if row["link"] is not None and (row["link"] not in kept or order(row) < order(kept[row["link"]])):
            kept[row["link"]] = row
    tidy = lambda text: re.sub(r"\s+", " ", text).strip(" ")
    texts = lambda row, c: [] if row[c] is None else [tidy(t) for t in (row[c].split(",") if c in clean.LISTS else [row[c]])]
    columns, used = [*clean.LISTS, *clean.SINGLE], defaultdict(Counter)
    for row in kept.values():
        for c in columns:
            for text in set(texts(row, c)):
                used[c, text.lower()][text] += 1
    spelling = lambda c, text: max(used[c, text.lower()].items(), key=lambda x: (x[1], x[0].encode()))[0]
    out = []
    for row in kept.values():
        row = dict(row)
        for c in columns:
            found = [s for s in (spelling(c, t) for t in texts(row, c)) if s and (c, s) != ("developer", "Inc.")]
            row[c] = list(dict.fromkeys(found)) if c in clean.LISTS else (found or [None])[0]
        score = row["user_score"]
        if score is not None:
            row["user_score"] = None if math.isnan(score) else round(score, 1) if abs(score - round(score, 1)) <= 0.00001 else score
        if row["release_date"] == dt.date(1970, 1, 1):
            row["release_date"] = None
        out.append(row)
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_same_as_plain_version(spark, request, folder):
    folder = request.getfixturevalue(folder)
    source = listings(spark, folder).unionByName(read_parquet(spark, table_path(folder, SERIES_TABLE), LISTING_SCHEMA))
    got = [r.asDict() for r in clean.clean_catalogue(source).collect()]
    want = plain_version([r.asDict() for r in source.collect()])
    by_link = lambda rows: sorted(rows, key=lambda r: r["link"])
    assert by_link(got) == by_link(want)


def test_flaws(spark):
    names = ["link", "name", "developer", "genres", "publisher", "release_date", "user_score", "user_reviews_count"]
    rows = [
        ("a", "Old", None, None, None, None, 1.0, 3), ("a", " Reef  Two ", "Red , Inc.,red,,Blue", "RPG", "", dt.date(1970, 1, 1), 7.300000190734863, 4),
        ("b", "REEF TWO", "red", "rpg,Action,RPG", " ", dt.date(2020, 1, 1), float("nan"), None), ("c", "reef two", "red", None, None, None, 7.25, 1),
        (None, "Lost", None, None, None, None, None, None),
    ]
    got = {r.link: r for r in clean.clean_catalogue(listing_rows(spark, names, rows)).collect()}
    assert set(got) == {"a", "b", "c"}
    assert {r.name for r in got.values()} == {"reef two"}  # as often as the others, and greatest
    assert got["a"].developer == ["red", "Blue"] and got["c"].developer == ["red"]
    assert got["a"].genres == ["RPG"] and got["b"].genres == ["RPG", "Action"] and got["c"].genres == []
    assert [got[x].publisher for x in "abc"] == [None] * 3
    assert [got[x].user_score for x in "abc"] == [7.3, None, 7.25]
    assert got["a"].release_date is None and got["b"].release_date == dt.date(2020, 1, 1)


def test_whole_rows_move_once(spark, sf01):
    """Blurbs are shuffled when rows are chosen per link, and not again to bring the spellings back."""
    cleaned = clean.clean_catalogue(listings(spark, sf01))
    cleaned.collect()
    plan = cleaned._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 2 and "ExistingRDD" not in plan


def test_existing_destination_stays(spark, tmp_path):
    dst = tmp_path / "clean"
    dst.mkdir()
    with pytest.raises(FileExistsError):
        clean.write_clean_catalogue(listing_rows(spark, ["link"], [("a",)]), str(dst))
    assert list(dst.iterdir()) == []
    assert clean.write_clean_catalogue(listing_rows(spark, ["link"], [("a",), ("a",)]), str(tmp_path / "new")) == 1
