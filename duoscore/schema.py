"""Table schemas: the 19-column listing table, the feed, and the study results."""

from __future__ import annotations

from pyspark.sql import types as T

# The listing table, in storage order. CSV files bind to it by position.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("link", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("developer", T.StringType(), True),
        T.StructField("publisher", T.StringType(), True),
        T.StructField("summary", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
        T.StructField("rating", T.StringType(), True),
        T.StructField("platform", T.StringType(), True),
        T.StructField("release_date", T.DateType(), True),
        T.StructField("metascore", T.IntegerType(), True),
        T.StructField("critic_reviews_count", T.IntegerType(), True),
        T.StructField("positive_critic_reviews_count", T.IntegerType(), True),
        T.StructField("mixed_critic_reviews_count", T.IntegerType(), True),
        T.StructField("negative_critic_reviews_count", T.IntegerType(), True),
        T.StructField("user_score", T.DoubleType(), True),
        T.StructField("user_reviews_count", T.IntegerType(), True),
        T.StructField("positive_user_reviews_count", T.IntegerType(), True),
        T.StructField("mixed_user_reviews_count", T.IntegerType(), True),
        T.StructField("negative_user_reviews_count", T.IntegerType(), True),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields]
STRING_COLUMNS = [f.name for f in LISTING_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
INT_COLUMNS = [f.name for f in LISTING_SCHEMA.fields if isinstance(f.dataType, T.IntegerType)]

# The re-scrape feed: one scrape event followed by the listing columns.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("scrape_id", T.LongType(), True),
        T.StructField("scraped_at", T.TimestampType(), True),
        *LISTING_SCHEMA.fields,
    ]
)

# Raw CSV exports landed as one row per CSV record.
CSV_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("export_id", T.LongType(), True),
        T.StructField("record_no", T.IntegerType(), True),
        T.StructField("record", T.StringType(), True),
    ]
)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
}


def _schema(*fields: tuple[str, str]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in fields])


_PROFILE = (("avg_metascore", "double"), ("avg_user_score", "double"), ("num_games", "bigint"))

# Result schemas of the nine study outputs, by result folder name.
RESULT_SCHEMAS: dict[str, T.StructType] = {
    "1_scores_over_time": _schema(("year", "int"), ("avg_metascore", "double"), ("avg_user_score", "double")),
    "2_best_genres_meta": _schema(("genre", "string"), *_PROFILE),
    "2_best_genres_user": _schema(("genre", "string"), *_PROFILE),
    "3_top_developers_meta": _schema(("developer", "string"), *_PROFILE),
    "3_top_developers_user": _schema(("developer", "string"), *_PROFILE),
    "4_reviews_per_year": _schema(("year", "int"), ("user_reviews", "bigint"), ("critic_reviews", "bigint")),
    "5_underrated_genres": _schema(("genre", "string"), *_PROFILE, ("gap", "double")),
    "6_polarizing_games": _schema(
        ("game", "string"),
        ("positive_user_reviews", "bigint"),
        ("negative_user_reviews", "bigint"),
        ("mixed_user_reviews", "bigint"),
        ("total_user_reviews", "bigint"),
        ("polarization", "double"),
    ),
    "7_publisher_discrepancy": _schema(
        ("publisher", "string"), ("avg_metascore", "double"), ("avg_user_score", "double"), ("gap", "double")
    ),
}
RESULT_NAMES = list(RESULT_SCHEMAS)
