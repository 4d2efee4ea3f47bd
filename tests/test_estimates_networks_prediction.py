"""Approximate summaries against exact answers, the fitted line against numpy,
collaboration networks against union-find, and the prediction's held-out accuracy."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pytest

from duoscore.plans import estimates, networks, prediction
from duoscore.sources.listings import listings
from fixtures import listing_rows


def _path(folder):
    from conftest import data_root

    return os.path.join(data_root(), folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_is_within_one_percent_rank(spark, folder):
    data = _path(folder)
    got = {r.year: r for r in estimates.approx_median_scores_per_year(listings(spark, data)).collect()}
    rows = duckdb.sql(
        f"SELECT year(release_date), metascore, user_score FROM '{data}/game_listings.parquet' "
        "WHERE release_date IS NOT NULL"
    ).fetchall()
    by_year: dict[int, tuple[list, list]] = {}
    for y, m, u in rows:
        metas, users = by_year.setdefault(y, ([], []))
        if m is not None:
            metas.append(float(m))
        if u is not None:
            users.append(u)
    assert set(got) == set(by_year)

    def check(values, n, median):
        assert n == len(values)
        if n == 0:
            assert median is None
            return
        ordered = sorted(values, key=lambda v: (math.isnan(v), v))
        target, slack = math.ceil(n / 2), math.floor(0.01 * n)
        positions = [i + 1 for i, v in enumerate(ordered) if v == median or (math.isnan(v) and math.isnan(median))]
        assert any(abs(p - target) <= slack for p in positions)

    for y, (metas, users) in by_year.items():
        check(metas, got[y].n_metascore, got[y].median_metascore)
        check(users, got[y].n_user_score, got[y].median_user_score)


def test_approx_median_sorts_nan_above_numbers(spark):
    df = listing_rows(
        spark,
        ["link", "release_date", "user_score"],
        [(f"/{i}", __import__("datetime").date(2020, 1, 1), v) for i, v in enumerate([1.0, float("nan"), float("nan")])],
    )
    r = estimates.approx_median_scores_per_year(df).first()
    assert r.n_user_score == 3 and math.isnan(r.median_user_score)


def test_approx_distinct_titles_within_five_percent(spark, sf01):
    got = {r.genre: r for r in estimates.approx_distinct_titles_per_genre(listings(spark, sf01)).collect()}
    exact = dict(
        duckdb.sql(
            f"SELECT g, count(DISTINCT name) FROM (SELECT unnest(string_split(genres, ',')) AS g, name "
            f"FROM '{sf01}/game_listings.parquet' WHERE genres IS NOT NULL) GROUP BY g"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g].approx_titles - n) <= 0.05 * n


def test_fit_matches_numpy_least_squares(spark, sf01):
    r = estimates.user_score_from_metascore_fit(listings(spark, sf01)).first()
    pts = np.array(
        duckdb.sql(
            f"SELECT metascore, user_score FROM '{sf01}/game_listings.parquet' "
            "WHERE metascore IS NOT NULL AND user_score IS NOT NULL AND NOT isnan(user_score)"
        ).fetchall(),
        dtype=float,
    )
    slope, intercept = np.polyfit(pts[:, 0], pts[:, 1], 1)
    resid = pts[:, 1] - (intercept + slope * pts[:, 0])
    assert r.n == len(pts)
    assert r.slope == pytest.approx(slope, rel=1e-9)
    assert r.intercept == pytest.approx(intercept, rel=1e-9)
    assert r.r2 == pytest.approx(1 - (resid**2).sum() / ((pts[:, 1] - pts[:, 1].mean()) ** 2).sum(), rel=1e-9)
    assert r.rmse == pytest.approx(math.sqrt((resid**2).mean()), rel=1e-9)


def test_fit_is_null_without_spread(spark):
    df = listing_rows(spark, ["link", "metascore", "user_score"], [("/1", 50, 5.0), ("/2", 50, 6.0)])
    r = estimates.user_score_from_metascore_fit(df).first()
    assert (r.n, r.slope, r.intercept, r.r2, r.rmse) == (2, None, None, None, None)


def _union_find(cells):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cell in cells:
        toks = [t for t in cell.split(",") if t != ""]
        for t in toks:
            parent.setdefault(t, t)
        for t in toks[1:]:
            a, b = find(toks[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[str, list] = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return sorted((n, min(g), len(g)) for g in groups.values() for n in g)


def test_networks_on_chains_stars_and_odd_tokens(spark):
    cells = ["D,C", "C,B", "B,A", "X, Y", "X", "Solo", "E,,F", ",", "Z,Z", "Q,R,S,T"]
    df = listing_rows(spark, ["link", "developer"], [(f"/{i}", c) for i, c in enumerate(cells)] + [("/n", None)])
    got = sorted(tuple(r) for r in networks.developer_collaboration_components(df).collect())
    assert got == _union_find(cells)
    assert ("A", "A", 4) in got and ("D", "A", 4) in got and (" Y", " Y", 2) in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_networks_match_union_find_on_whole_table(spark, folder):
    data = _path(folder)
    cells = [r[0] for r in duckdb.sql(f"SELECT developer FROM '{data}/game_listings.parquet' WHERE developer IS NOT NULL").fetchall()]
    got = sorted(tuple(r) for r in networks.developer_collaboration_components(listings(spark, data)).collect())
    assert got == _union_find(cells)


def test_prediction_beats_the_mean_on_held_out_listings(spark, sf01):
    model_rmse, baseline_rmse = prediction.held_out_rmse(listings(spark, sf01))
    assert model_rmse < 0.8 * baseline_rmse


def test_prediction_covers_every_listing_without_user_score(spark, sf001):
    data = listings(spark, sf001)
    out = prediction.missing_user_score_prediction(data)
    assert out.count() == data.where("user_score IS NULL").count()
    lo, hi = out.selectExpr("min(predicted_user_score)", "max(predicted_user_score)").first()
    assert 0.0 <= lo <= hi <= 10.0


def test_distinct_titles_are_close_in_small_and_large_groups(spark):
    small = [(f"s{g}-{i}", f"title {g}-{i}", f"g{g}") for g in range(300) for i in range(g % 40 + 1)]
    large = [(f"l{i}", f"title {i}", "large") for i in range(60_000)]
    table = listing_rows(spark, ["link", "name", "genres"], small + large)
    for r in estimates.approx_distinct_titles_per_genre(table).collect():
        assert abs(r.approx_titles - r.num_pairs) <= 0.05 * r.num_pairs, r


def test_the_model_has_one_width_whatever_genres_occur(spark):
    widths = []
    for genres in (5, 5000):
        rows = [(f"{i}", f"t{i}", f"genre {i % genres},other {i}", 50 + i % 40, i % 10 / 1.0) for i in range(6000)]
        table = listing_rows(spark, ["link", "name", "genres", "metascore", "user_score"], rows)
        widths.append(prediction.fit_user_score_model(table).stages[-1].numFeatures)
    assert widths[0] == widths[1] > prediction.HASHED_FEATURES
