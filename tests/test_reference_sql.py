"""Every table-folder query that has reference SQL returns what DuckDB returns for it."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, assert_same_places
from duoscore.plans import catalog
from duoscore.plans.reference_sql import reference_sql, reference_sql_names

# Queries whose catalog entry reads only the tables (the streaming ones need a landing folder).
NAMES = [n for n in reference_sql_names() if hasattr(catalog, n)]
ORDERED = {
    "scores_over_time": ["year"],
    "reviews_per_year": ["year"],
    "best_genres_meta": ["avg_metascore"],
    "best_genres_user": ["avg_user_score"],
    "top_developers_meta": ["avg_metascore"],
    "top_developers_user": ["avg_user_score"],
    "underrated_genres": ["gap"],
    "polarizing_games": ["polarization"],
    "publisher_discrepancy": ["gap"],
    "critic_user_correlation_by_genre": ["correlation"],
    "scores_over_time_by_platform": ["year", "platform"],
    "genre_scores_by_year": ["year", "genre"],
    "series_critic_score": ["year", "avg_metascore"],
    "top15_genres_meta": ["avg_metascore"],
    "top15_polarizing_games": ["polarization"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    from conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    result = getattr(catalog, name)(spark, data_dir)
    if name == "chart_datasets":
        assert_same_places(result, data_dir, reference_sql(name))
    else:
        assert_same(result, data_dir, reference_sql(name), ORDERED.get(name))
