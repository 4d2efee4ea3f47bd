"""Words that set the blurbs of a genre apart from the rest of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duoscore.functions.tokens import split_tokens
from duoscore.functions.words import letter_words
from duoscore.plans.study import MIN_GENRE_GAMES


def genre_word_counts(listings: DataFrame) -> DataFrame:
    """(genre, word, n): listings of a genre whose summary has a word.

    NULL stands for any: (genre, NULL) counts the listings of a genre, (NULL, word) those
    with a word in any genre, and (NULL, NULL) all. So one pass gives all counts, combined
    before the shuffle.
    """
    any_of = lambda tokens: F.concat(F.array(F.lit(None).cast("string")), tokens)
    return (
        listings.where(F.col("summary").isNotNull() & F.col("genres").isNotNull())
        .select(F.array_distinct(split_tokens("genres")).alias("genres"), letter_words("summary").alias("words"))
        .select(F.explode(any_of(F.col("genres"))).alias("genre"), "words")
        .select("genre", F.explode(any_of(F.col("words"))).alias("word"))
        .groupBy("genre", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def genre_keywords(listings: DataFrame, min_listings: int = MIN_GENRE_GAMES, k: int = 10) -> DataFrame:
    """The ``k`` words per genre with the highest weight ``p * ln(p / q)``, as (genre, position, word, num_listings, weight).

    p is the share of the genre's listings whose summary has the word, q that of all
    listings. Genres need ``min_listings``. Each task keeps its best ``k`` words of a genre
    before they are shuffled.
    """
    counts = genre_word_counts(listings)
    genres = counts.where(F.col("genre").isNotNull() & F.col("word").isNull() & (F.col("n") >= min_listings)).select(
        "genre", F.col("n").alias("of_genre")
    )
    everywhere = counts.where(F.col("genre").isNull() & F.col("word").isNotNull()).select("word", F.col("n").alias("in_all"))
    total = counts.where(F.col("genre").isNull() & F.col("word").isNull()).select("n").scalar()
    share = F.col("num_listings") / F.col("of_genre")
    weighted = (
        counts.where(F.col("genre").isNotNull() & F.col("word").isNotNull())
        .withColumnRenamed("n", "num_listings")
        .join(genres, on="genre")
        .join(everywhere, on="word")
        .withColumn("weight", share * F.ln(share / (F.col("in_all") / total)))
    )
    best = Window.partitionBy("genre").orderBy(F.desc("weight"), "word")
    return (
        weighted.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select("genre", "position", "word", "num_listings", "weight")
    )
