"""Physical plan checks: pruning, pushdown, map-side combining and top-k."""

from __future__ import annotations

from duoscore.plans import reports, study
from duoscore.sources.listings import listings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    p = plan(study.scored_titles(listings(spark, sf001)))
    assert "PushedFilters: [IsNotNull(metascore), IsNotNull(user_score)]" in p
    assert "summary" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_aggregations_combine_before_the_shuffle(spark, sf001):
    p = plan(study.best_genres_meta(listings(spark, sf001)))
    assert "partial_avg" in p and "partial_count" in p
    p = plan(study.scored_titles(listings(spark, sf001)))
    assert "partial_min" in p  # the hot-title-safe dedup, not a window


def test_leaderboards_use_top_k_not_a_full_sort(spark, sf001):
    p = plan(reports.top15_polarizing_games(listings(spark, sf001)))
    assert "TakeOrderedAndProject" in p


def test_study_runs_without_python_udfs(spark, sf001):
    data = listings(spark, sf001)
    for df in (study.scored_titles(data), study.polarizing_games(data), study.underrated_genres(data)):
        p = plan(df)
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p
