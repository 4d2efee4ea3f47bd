"""Entry points over a table folder.

Each function takes a SparkSession and the folder that holds the tables
(``game_listings.parquet``, ``listing_csv_records.parquet``,
``listing_rescrapes.parquet``) and returns the lazy result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duoscore.plans import (
    breakdowns,
    clean,
    combinations,
    competition,
    confidence,
    estimates,
    franchises,
    history,
    jobs,
    keywords,
    movements,
    networks,
    ports,
    prediction,
    profiles_extra,
    quality,
    recommendations,
    reports,
    spellings,
    study,
    workflows,
)
from duoscore.plans import feed as feed_plans
from duoscore.plans.workflows import quarantine_exports, refresh_listings
from duoscore.schema import LISTING_COLUMNS, LISTING_SCHEMA, RESULT_SCHEMAS
from duoscore.sources.csv_records import typed_records
from duoscore.sources.listings import (
    FEED_TABLE,
    LISTINGS_TABLE,
    SERIES_TABLE,
    csv_records,
    feed,
    listings,
    read_parquet,
    table_path,
)
from duoscore.sources.paths import fresh_dir
from duoscore.sources.results import check_format, read_result, read_table, write_result


def _over_listings(fn):
    """Wrap a listing-table analysis as an entry point over a table folder."""

    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(listings(spark, data_dir))

    run.__name__ = fn.__name__
    run.__qualname__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


# The study's nine analyses and the population they share.
scored_titles = _over_listings(study.scored_titles)
scores_over_time = _over_listings(study.scores_over_time)
best_genres_meta = _over_listings(study.best_genres_meta)
best_genres_user = _over_listings(study.best_genres_user)
top_developers_meta = _over_listings(study.top_developers_meta)
top_developers_user = _over_listings(study.top_developers_user)
reviews_per_year = _over_listings(study.reviews_per_year)
underrated_genres = _over_listings(study.underrated_genres)
polarizing_games = _over_listings(study.polarizing_games)
publisher_discrepancy = _over_listings(study.publisher_discrepancy)

# Further analyses of the listing table.
score_profile_by_platform = _over_listings(breakdowns.score_profile_by_platform)
score_profile_by_rating = _over_listings(breakdowns.score_profile_by_rating)
scores_over_time_by_platform = _over_listings(breakdowns.scores_over_time_by_platform)
genre_scores_by_year = _over_listings(breakdowns.genre_scores_by_year)
reviews_per_year_by_platform = _over_listings(breakdowns.reviews_per_year_by_platform)
review_sentiment_per_year = _over_listings(breakdowns.review_sentiment_per_year)
underrated_developers = _over_listings(breakdowns.underrated_developers)
genre_polarization = _over_listings(breakdowns.genre_polarization)
critic_polarizing_games = _over_listings(breakdowns.critic_polarizing_games)
title_score_gaps = _over_listings(breakdowns.title_score_gaps)
multi_platform_titles = _over_listings(breakdowns.multi_platform_titles)
platform_discrepancy = _over_listings(breakdowns.platform_discrepancy)
listing_genre_tokens = _over_listings(breakdowns.listing_genre_tokens)
developer_credits = _over_listings(breakdowns.developer_credits)
review_bucket_mismatches = _over_listings(quality.review_bucket_mismatches)
listing_column_profile = _over_listings(quality.listing_column_profile)
distinct_listings = _over_listings(quality.distinct_listings)
approx_median_scores_per_year = _over_listings(estimates.approx_median_scores_per_year)
approx_distinct_titles_per_genre = _over_listings(estimates.approx_distinct_titles_per_genre)
user_score_from_metascore_fit = _over_listings(estimates.user_score_from_metascore_fit)
critic_user_correlation_by_genre = _over_listings(estimates.critic_user_correlation_by_genre)
review_volume_vs_gap = _over_listings(estimates.review_volume_vs_gap)
developer_collaboration_components = _over_listings(networks.developer_collaboration_components)
missing_user_score_prediction = _over_listings(prediction.missing_user_score_prediction)
score_band_counts = _over_listings(profiles_extra.score_band_counts)
developer_score_consistency = _over_listings(profiles_extra.developer_score_consistency)
release_month_seasonality = _over_listings(profiles_extra.release_month_seasonality)
publisher_portfolio = _over_listings(profiles_extra.publisher_portfolio)
rating_gap_by_year = _over_listings(profiles_extra.rating_gap_by_year)
port_reception = _over_listings(ports.port_reception)
genre_keywords = _over_listings(keywords.genre_keywords)
similar_titles = _over_listings(recommendations.similar_titles)
genre_combinations = _over_listings(combinations.genre_combinations)
launch_competition = _over_listings(competition.launch_competition)
genre_ranking_confidence = _over_listings(confidence.genre_ranking_confidence)


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, SERIES_TABLE), LISTING_SCHEMA)


def franchise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Franchises over the listing table and the series pages together."""
    return franchises.franchise_scores(listings(spark, data_dir).unionByName(_series(spark, data_dir)))


def title_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of names for the same title over the listing table and the series pages together."""
    return spellings.title_spellings(listings(spark, data_dir).unionByName(_series(spark, data_dir)))


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one clean catalogue from the current listings, the CSV exports and the series pages, and returns it."""
    current = current_listings_upsert(spark, data_dir).select(*LISTING_COLUMNS)
    sources = current.unionByName(csv_scan(spark, data_dir)).unionByName(_series(spark, data_dir))
    dst = fresh_dir(spark, "clean-catalogue")
    clean.write_clean_catalogue(sources, dst)
    return spark.read.parquet(dst)


# Chart data.
series_critic_score = _over_listings(reports.series_critic_score)
series_user_score = _over_listings(reports.series_user_score)
series_critic_reviews = _over_listings(reports.series_critic_reviews)
series_user_reviews = _over_listings(reports.series_user_reviews)
top15_genres_meta = _over_listings(reports.top15_genres_meta)
top15_genres_user = _over_listings(reports.top15_genres_user)
top15_developers_meta = _over_listings(reports.top15_developers_meta)
top15_developers_user = _over_listings(reports.top15_developers_user)
top15_underrated_genres = _over_listings(reports.top15_underrated_genres)
top15_polarizing_games = _over_listings(reports.top15_polarizing_games)
top15_publisher_discrepancy = _over_listings(reports.top15_publisher_discrepancy)


# ---------------------------------------------------------------- sources and sinks


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing table read with the declared schema, unchanged."""
    return read_parquet(spark, table_path(data_dir, LISTINGS_TABLE), LISTING_SCHEMA)


def format_load(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The listings in ``fmt``: the listing table for 'parquet', the typed CSV exports for 'csv'.

    Other names are rejected before anything is read.
    """
    return csv_scan(spark, data_dir) if check_format(fmt) == "csv" else parquet_scan(spark, data_dir)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed CSV export records typed into the listing schema by position."""
    return typed_records(csv_records(spark, data_dir))


def csv_typing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types the export records, writes the typed rows and the quarantine, returns the quarantine."""
    root = fresh_dir(spark, "csv-typing")
    quarantine_exports(spark, csv_records(spark, data_dir), root)
    return spark.read.parquet(f"{root}/rejects")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly score result written as a headed CSV folder, read back in full with its schema."""
    path = fresh_dir(spark, "scores-csv")
    write_result(study.scores_over_time(listings(spark, data_dir)), path, "csv")
    return read_table(spark, path, RESULT_SCHEMAS["1_scores_over_time"], "csv")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The critic-ranked genre result written as a Parquet folder, read back in full."""
    path = fresh_dir(spark, "genres-parquet")
    write_result(study.best_genres_meta(listings(spark, data_dir)), path, "parquet")
    return read_table(spark, path, RESULT_SCHEMAS["2_best_genres_meta"], "parquet")


# ---------------------------------------------------------------- jobs


def game_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the nine study results as Parquet folders; returns (result, num_rows)."""
    return jobs.run_study_from_path(spark, table_path(data_dir, LISTINGS_TABLE), fresh_dir(spark, "study"), "parquet")


def game_study_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the nine study results as headed CSV folders; returns (result, num_rows)."""
    return jobs.run_study_from_path(spark, table_path(data_dir, LISTINGS_TABLE), fresh_dir(spark, "study-csv"), "csv")


def run_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study job with its default thresholds and Parquet output; returns (result, num_rows)."""
    return game_study(spark, data_dir)


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the study, builds the eleven chart datasets from its written results, returns them as one table."""
    results_root = fresh_dir(spark, "study")
    charts_root = fresh_dir(spark, "charts")
    jobs.run_study(listings(spark, data_dir), results_root)
    jobs.run_charts(spark, results_root, charts_root)
    return jobs.read_charts(spark, charts_root)


def csv_result_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The critic-ranked developer result written as headed CSV and read back in full."""
    path = fresh_dir(spark, "developers-csv")
    write_result(study.top_developers_meta(listings(spark, data_dir)), path, "csv")
    return read_table(spark, path, RESULT_SCHEMAS["3_top_developers_meta"], "csv")


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polarizing-games result written as Parquet and read back in full."""
    path = fresh_dir(spark, "polarizing-parquet")
    write_result(study.polarizing_games(listings(spark, data_dir)), path, "parquet")
    return read_table(spark, path, RESULT_SCHEMAS["6_polarizing_games"], "parquet")


def result_readback(spark: SparkSession, data_dir: str, name: str = "5_underrated_genres") -> DataFrame:
    """Runs the CSV study, then finds the result ``name`` and loads it typed and trimmed."""
    root = fresh_dir(spark, "study-csv")
    jobs.run_study(listings(spark, data_dir), root, "csv")
    return read_result(spark, root, name, RESULT_SCHEMAS[name], "csv")


# ---------------------------------------------------------------- re-scrape feed


def current_listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the re-scrape feed into the listings, writes the current table and returns it."""
    dst = fresh_dir(spark, "current-listings")
    refresh_listings(spark, table_path(data_dir, LISTINGS_TABLE), table_path(data_dir, FEED_TABLE), dst)
    return spark.read.parquet(dst)


def refreshed_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the feed, writes the current listings, reruns the study on them; returns (output, num_rows)."""
    return workflows.refreshed_study(
        spark, table_path(data_dir, LISTINGS_TABLE), table_path(data_dir, FEED_TABLE), fresh_dir(spark, "refresh")
    )


def review_count_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """User reviews gained per re-scraped link between its first and last snapshot."""
    return feed_plans.review_count_growth(feed(spark, data_dir))


def user_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each re-scraped link's user score moved between its first and last scored snapshot."""
    return feed_plans.user_score_drift(feed(spark, data_dir))


def score_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events that changed a link's critic or user score."""
    return feed_plans.score_change_events(feed(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the version history of every re-scraped listing as a table and returns it."""
    dst = fresh_dir(spark, "listing-history")
    history.write_listing_history(feed(spark, data_dir), dst)
    return spark.read.parquet(dst)


def catalogue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links known, score means and review totals of the re-scraped catalogue at each month's end."""
    return history.catalogue_by_month(feed(spark, data_dir))


def ranking_changes_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes how the study's rankings move when the feed is merged, and returns it."""
    dst = fresh_dir(spark, "ranking-changes")
    movements.write_ranking_changes(spark, table_path(data_dir, LISTINGS_TABLE), table_path(data_dir, FEED_TABLE), dst)
    return spark.read.parquet(dst)
