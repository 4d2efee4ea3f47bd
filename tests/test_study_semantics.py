"""The study's semantics on a seven-row table with hand-worked answers."""

from __future__ import annotations

import pytest

from duoscore.plans import study
from fixtures import seven


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def listings(spark):
    return seven(spark).cache()


def test_scored_titles_keeps_earliest_fully_scored_listing(listings):
    got = sorted(rows(study.scored_titles(listings)), key=lambda r: r[0])
    assert got == [
        ("Alpha", "Red,Blue", "P1", 80, 9.0),
        ("Beta", "Red", "P1", 90, 7.0),
        ("Delta", None, None, 40, 2.0),
        ("Gamma", "Blue", "P2,P3", 70, 6.5),
    ]


def test_scores_over_time_keeps_empty_years_and_drops_null_dates(listings):
    assert rows(study.scores_over_time(listings)) == [(1970, None, None), (2020, 85.0, 8.0), (2021, 65.0, 5.75)]


def test_genres_are_untrimmed_and_repeated_tokens_count_twice(listings):
    assert rows(study.best_genres_meta(listings, 1)) == [
        (" RPG", 90.0, 7.0, 1),
        ("Action", 70.0, 6.0, 3),
        ("RPG", 70.0, 6.75, 4),
        ("Demo", None, None, 1),
    ]
    assert sorted(rows(study.best_genres_user(listings, 1)), key=str) == sorted(
        rows(study.best_genres_meta(listings, 1)), key=str
    )


def test_genre_threshold_is_inclusive(listings):
    assert [r[0] for r in rows(study.best_genres_meta(listings, 3))] == ["Action", "RPG"]


def test_developers_get_full_credit_over_deduplicated_titles(listings):
    assert rows(study.top_developers_meta(listings, 1)) == [("Red", 85.0, 8.0, 2), ("Blue", 75.0, 7.75, 2)]
    assert rows(study.top_developers_user(listings, 1)) == [("Red", 85.0, 8.0, 2), ("Blue", 75.0, 7.75, 2)]


def test_review_sums_are_null_not_zero(listings):
    assert rows(study.reviews_per_year(listings)) == [(1970, None, None), (2020, 80, 16), (2021, 19, 6)]


def test_underrated_gap_is_signed_with_null_last(listings):
    assert rows(study.underrated_genres(listings, 1)) == [
        ("RPG", 70.0, 6.75, 4, -2.5),
        ("Action", 70.0, 6.0, 3, -10.0),
        (" RPG", 90.0, 7.0, 1, -20.0),
        ("Demo", None, None, 1, None),
    ]


def test_polarization_is_share_of_non_mixed_reviews(listings):
    assert rows(study.polarizing_games(listings, 30)) == [
        ("Beta", 40, 0, 0, 40, 1.0),
        ("Alpha", 15, 9, 6, 30, 0.8),
    ]


def test_publisher_gap_is_a_difference_of_means_and_publishers_are_not_split(listings):
    assert rows(study.publisher_discrepancy(listings)) == [("P1", 85.0, 8.0, 5.0), ("P2,P3", 70.0, 6.5, 5.0)]


def test_null_name_is_one_title_and_filter_precedes_dedup(spark):
    from fixtures import listing_rows

    df = listing_rows(
        spark,
        ["link", "name", "metascore", "user_score", "release_date"],
        [
            ("x1", None, 50, 5.0, None),
            ("x2", None, 60, 6.0, None),
            ("y1", "Y", None, 7.0, None),  # not fully scored: cannot win
            ("y2", "Y", 70, float("nan"), None),  # NaN counts as present
        ],
    )
    got = sorted(rows(study.scored_titles(df)), key=lambda r: str(r[0]))
    assert len(got) == 2
    assert got[0][0] is None and got[0][3] == 50
    assert got[1][0] == "Y" and got[1][3] == 70


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from compare import normalized
    from duoscore.sources.listings import listings as read

    base = read(spark, sf001)
    # Double sums may differ in the last bit with the order of addition.
    for fn in (study.scored_titles, study.best_genres_meta, study.top_developers_meta, study.polarizing_games):
        a = sorted(normalized(rows(fn(base.repartition(3)))), key=str)
        b = sorted(normalized(rows(fn(base.repartition(17, "link")))), key=str)
        assert a == b
