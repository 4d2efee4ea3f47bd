"""Spellings, rivals, combined genres and ranges of ranks on hand-made rows and against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from duoscore.operators.set_similarity import similar_sets
from duoscore.plans import combinations, competition, confidence, spellings
from duoscore.sources.listings import listings
from fixtures import listing_rows


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_similar_sets_against_all_pairs(spark, least):
    draw = random.Random(3)
    sets = {frozenset(draw.choices("abcdefghijkl", k=draw.randint(1, 14))) for _ in range(300)}
    rows = [("".join(sorted(s)), sorted(s), "even" if len(s) % 7 else "odd") for s in sets]
    got = {(r.item, r.other_item, round(r.similarity, 9)) for r in similar_sets(spark.createDataFrame(rows, "item string, members array<string>, family string"), least).collect()}
    want = set()
    for (a, x, f), (b, y, g) in itertools.combinations(sorted(rows), 2):
        share = len({*x} & {*y}) / len({*x} | {*y})
        if f == g and share >= least:
            want.add((a, b, round(share, 9)))
    assert got == want and want


def test_spellings_of_a_title(spark):
    names = ["Reef Part II", "REEF, part 2", "Reef 2", "Reef", "Reef 3", "Part", "!?", None, "The Long Road of the Fox", "Long road: of THE fox!", "The Long Red Road of the Fox"]
    got = {(r.name, r.other_name): r.similarity for r in spellings.title_spellings(listing_rows(spark, ["name"], [(n,) for n in names])).collect()}
    assert got == {
        ("REEF, part 2", "Reef 2"): 1, ("REEF, part 2", "Reef Part II"): 1, ("Reef 2", "Reef Part II"): 1,
        ("Long road: of THE fox!", "The Long Road of the Fox"): 1,
        ("Long road: of THE fox!", "The Long Red Road of the Fox"): 5 / 6,
        ("The Long Red Road of the Fox", "The Long Road of the Fox"): 5 / 6,
    }


def test_rivals_of_a_release(spark):
    day, nan = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n), float("nan")
    rows = [("A", "X", day(0), 70, 7.0), ("B", "X", day(28), 80, nan), ("C", "X", day(29), 60, 8.0), ("D", "Y", day(0), 90, 9.0), ("A", "X", day(5), 10, 1.0)]
    got = {r.name: tuple(r)[5:] for r in competition.launch_competition(listing_rows(spark, ["name", "platform", "release_date", "metascore", "user_score"], rows)).collect()}
    assert got["D"] == (0, None, None, 0, 0)
    assert got["B"] == (2, 65.0, 7.5, 0, 0)
    assert got["C"] == (1, 80.0, pytest.approx(nan, nan_ok=True), 1, 1)
    assert got["A"] == (1, 80.0, pytest.approx(nan, nan_ok=True), 1, 1)


def test_combined_genres(spark):
    rows = [("A,B,A", 80, None), ("B,A", 60, 5.0), ("A", 40, 7.0), ("C,B", None, None), (None, 1, 1.0)]
    got = {r.combination: tuple(r)[1:] for r in combinations.genre_combinations(listing_rows(spark, ["genres", "metascore", "user_score"], rows), 1).collect()}
    assert set(got) == {"A,B", "B,C"}
    assert got["A,B"] == pytest.approx((2, (2 / 4) / (3 / 4 * 3 / 4), 70.0, 5.0, (60 + 70) / 2, (6 + 5) / 2))
    assert got["B,C"][0] == 1 and got["B,C"][2:] == (None, None, None, None)


def test_ranges_hold_the_ranks_of_other_drawings(spark, odd):
    """Ranks from drawing the whole table row by row leave the stated shares outside each range."""
    source = listings(spark, odd).select("genres", "metascore", "user_score")
    got = {r.genre: r for r in confidence.genre_ranking_confidence(source).collect()}
    rows = source.collect()
    genres = sorted(got)
    tokens = [(i, genres.index(g)) for i, r in enumerate(rows) for g in (r.genres or "").split(",") if r.genres is not None and g in got]
    row, genre = np.array(tokens).T
    draw, drawings = np.random.default_rng(5), 1500
    times = [np.bincount(draw.integers(0, len(rows), len(rows)), minlength=len(rows)) for _ in range(drawings)]
    for column, side in (("metascore", "critic"), ("user_score", "user")):
        score = np.array([np.nan if r[column] is None else r[column] for r in rows], float)
        known = ~np.isnan(score)
        ranks = np.full((drawings, len(genres)), np.nan)
        for k, t in enumerate(times):
            n = np.bincount(genre, (t * known)[row], len(genres))
            with np.errstate(invalid="ignore"):
                mean = np.bincount(genre, (t * np.where(known, score, 0))[row], len(genres)) / n
            there = n > 0
            ranks[k, there] = 1 + (mean[there][None, :] > mean[there][:, None] + 1e-9).sum(axis=1)
        for g, name in enumerate(genres):
            low, high = got[name][f"{side}_low"], got[name][f"{side}_high"]
            given = ranks[~np.isnan(ranks[:, g]), g]
            if len(given) < drawings / 2:
                continue
            assert (given < low).mean() <= 0.05 and (given <= low).mean() >= 0.005, (name, side)
            assert (given > high).mean() <= 0.05 and (given >= high).mean() >= 0.005, (name, side)
