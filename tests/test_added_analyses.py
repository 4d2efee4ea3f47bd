"""Hand-worked answers for the distribution, portfolio and drift analyses, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from duoscore.plans import profiles_extra as extra
from duoscore.plans.estimates import review_volume_vs_gap
from fixtures import D, listing_rows, seven

NAN = float("nan")


def _rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_score_bands_close_at_the_top_and_skip_missing_scores(spark):
    rows = [(100, 10.0), (90, 9.0), (89, NAN), (None, 0.5)]
    got = _rows(extra.score_band_counts(listing_rows(spark, ["metascore", "user_score"], rows)), "*")
    assert got == [("critic", 80, 1), ("critic", 90, 2), ("user", 0, 1), ("user", 9, 2)]


def test_developer_consistency_credits_each_co_developer(spark):
    rows = [("One", "X,Y", 80, 9.0), ("Two", "X", 60, 5.0), ("Three", "X", None, 9.0)]
    df = listing_rows(spark, ["name", "developer", "metascore", "user_score"], rows)
    got = _rows(
        extra.developer_score_consistency(df, min_titles=1),
        "developer", "num_games", "metascore_stddev", "user_score_stddev", "share_users_higher",
    )
    assert got == [("Y", 1, 0.0, 0.0, 1.0), ("X", 2, 10.0, 2.0, 0.5)]


def test_months_pool_all_years_and_leave_out_undated_listings(spark):
    got = _rows(extra.release_month_seasonality(seven(spark)), "month", "num_listings", "avg_metascore", "avg_user_score")
    assert got == [(1, 2, 80.0, 9.0), (2, 1, None, 8.0), (3, 1, 60.0, 5.0), (5, 1, 70.0, 6.5), (6, 1, 90.0, 7.0)]


def test_rating_gap_keeps_unrated_listings_as_the_last_group_of_a_year(spark):
    rows = [
        (D(2020, 1, 1), "M", 80, 9.0),
        (D(2020, 5, 1), "M", 60, 8.0),
        (D(2020, 5, 1), None, 50, 5.0),
        (D(2021, 5, 1), "E", None, 7.0),
        (None, "E", 10, 1.0),
    ]
    df = listing_rows(spark, ["release_date", "rating", "metascore", "user_score"], rows)
    got = _rows(extra.rating_gap_by_year(df), "year", "rating", "num_games", "avg_metascore", "avg_user_score", "gap")
    assert got == [(2020, "M", 2, 70.0, 8.5, 15.0), (2020, None, 1, 50.0, 5.0, 0.0), (2021, "E", 1, None, 7.0, None)]


def test_portfolio_counts_distinct_titles_of_whole_publisher_names(spark):
    got = _rows(extra.publisher_portfolio(seven(spark)), "publisher", "num_listings", "num_titles", "avg_user_score")
    assert got == [("P1", 3, 2, 7.0), ("P2", 2, 2, 8.0), ("P2,P3", 1, 1, 6.5)]


def test_correlation_of_review_volume_with_the_gap(spark):
    # (reviews, gap): A has (10, 0), (20, 10), (30, 20); B has (1, 10), (2, 0); C a single pair.
    rows = [("A", 80, 8.0, 10), ("A", 70, 8.0, 20), ("A", 60, 8.0, 30), ("A", 60, NAN, 99), ("A", 60, 1.0, None),
            ("B", 70, 8.0, 1), ("B", 80, 8.0, 2), ("C", 80, 8.0, 5)]
    df = listing_rows(spark, ["genres", "metascore", "user_score", "user_reviews_count"], rows)
    got = _rows(review_volume_vs_gap(df, min_pairs=1), "genre", "n", "correlation")
    assert got == [("A", 3, pytest.approx(1.0)), ("B", 2, pytest.approx(-1.0)), ("C", 1, None)]
