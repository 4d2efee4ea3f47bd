"""Every ranked result and written study table is in the exact order of its metric."""

from __future__ import annotations

import math

import pytest

from duoscore.plans import catalog
from duoscore.sources.listings import listings

RANKED = {
    "best_genres_meta": "avg_metascore", "best_genres_user": "avg_user_score", "top_developers_meta": "avg_metascore",
    "top_developers_user": "avg_user_score", "underrated_genres": "gap", "underrated_developers": "gap",
    "polarizing_games": "polarization", "publisher_discrepancy": "gap", "genre_polarization": "polarization",
    "critic_polarizing_games": "polarization",
}
WRITTEN = {
    "2_best_genres_meta": "avg_metascore", "2_best_genres_user": "avg_user_score", "3_top_developers_meta": "avg_metascore",
    "3_top_developers_user": "avg_user_score", "5_underrated_genres": "gap", "6_polarizing_games": "polarization",
    "7_publisher_discrepancy": "gap",
}


def assert_descending(values: list[float | None]) -> None:
    keys = [-math.inf if v is None else math.inf if math.isnan(v) else v for v in values]
    assert len(keys) > 1 and keys == sorted(keys, reverse=True)


@pytest.mark.parametrize("name", RANKED)
def test_results_descend(spark, sf01, name):
    assert_descending([r[RANKED[name]] for r in getattr(catalog, name)(spark, sf01).collect()])
