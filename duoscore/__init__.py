"""duoscore: critic-versus-user rating analytics on Spark DataFrames.

The package reads game listing tables (Parquet, or raw CSV exports), and offers
lazy DataFrame operators and batch/streaming jobs that compare what critics and
users think of the same titles: yearly trends, genre and developer rankings,
score gaps, review polarization, data-quality checks and chart-ready series.
"""

from duoscore.schema import LISTING_COLUMNS, LISTING_SCHEMA

__all__ = ["LISTING_COLUMNS", "LISTING_SCHEMA"]
