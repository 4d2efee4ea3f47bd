"""Similar titles: recall against all pairs, and what makes titles alike."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from duoscore.operators import nearest
from duoscore.plans import recommendations
from duoscore.sources.listings import listings
from fixtures import listing_rows


def brute_force(items, k: int) -> dict[str, list[float]]:
    """The k highest cosines of each item, all pairs compared."""
    columns = {f: i for i, f in enumerate(sorted({f for r in items for f in r.features}))}
    vectors = np.zeros((len(items), len(columns)), np.float32)
    for i, r in enumerate(items):
        vectors[i, [columns[f] for f in r.features]] = r.weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    best = {}
    for i, r in enumerate(items):
        row = vectors @ vectors[i]
        row[i] = -1
        best[r.item] = sorted(np.partition(row, -k)[-k:].tolist(), reverse=True)
    return best


@pytest.mark.parametrize("folder, listed, searching, block, least", [("sf0.001", 200, 1024, 2048, 0.9), ("sf0.01", 50, 30, 100, 0.9), ("sf0.1", 200, 1024, 2048, 0.9)])
def test_neighbours_against_all_pairs(spark, sf01, monkeypatch, folder, listed, searching, block, least):
    """Nearly all of the ten nearest are found, also with short lists that are searched in parts."""
    for name, value in (("LISTED", listed), ("SEARCHING", searching), ("BLOCK", block)):
        monkeypatch.setattr(nearest, name, value)
    sf01 = os.path.join(os.path.dirname(sf01), folder)
    items = recommendations.weighted_titles(recommendations.title_features(listings(spark, sf01))).checkpoint()
    best = brute_force(items.collect(), 10)
    got = defaultdict(list)
    for r in nearest.nearest_neighbours(items, 10).collect():
        got[r.item].append((r.position, r.similarity))
    hits = 0
    for item, found in got.items():
        similar, want = [s for _, s in sorted(found)], best[item]
        assert [p for p, _ in sorted(found)] == list(range(1, len(found) + 1)) and similar == sorted(similar, reverse=True)
        assert similar[0] <= want[0] + 1e-5
        hits += sum(s >= want[-1] - 1e-5 for s in similar)
    assert hits / (10 * len(best)) >= least


def test_titles_alike(spark):
    names = ["link", "name", "genres", "developer", "summary"]
    rows = [
        ("1", "Reef", "Fishing,Racing", "Red, Blue", "Catch fish"), ("2", "REEF ", "Fishing", None, "catch more"),
        ("3", "Bay", "fishing", "Blue", "Fish all day"), ("4", "Fort", "Shooter", "Green", "defend"), ("5", "Keep", "Shooter", None, None),
        ("6", None, "Fishing", "Blue", "Fish"), ("7", "Blank", None, "", ""),
    ]
    got = recommendations.similar_titles(listing_rows(spark, names, rows)).collect()
    assert {(r.name, r.position, r.similar_name) for r in got} == {
        ("Reef", 1, "Bay"), ("Bay", 1, "Reef"), ("Fort", 1, "Keep"), ("Keep", 1, "Fort"),
    }
    assert all(0 < r.similarity < 1 for r in got)
    assert recommendations.similar_titles(listing_rows(spark, names, [])).count() == 0


def test_only_crowded_features_are_paired(spark, monkeypatch):
    """Features are paired only when one list can't hold all their items."""
    items = spark.createDataFrame([(x, [1, 2, 3], [3.0, 2.0, 1.0]) for x in "abc"] + [("d", [3], [1.0])], "item string, features array<long>, weights array<float>")
    keys = lambda: sorted(Counter(r.key for r in nearest.keys_of(items).collect()).values())
    assert keys() == [3, 3, 4]
    monkeypatch.setattr(nearest, "LISTED", 2)
    assert keys() == [3, 3, 3, 3, 3, 4]
