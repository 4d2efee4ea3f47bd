"""One clean catalogue from several sources of listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duoscore.functions.tokens import split_tokens
from duoscore.operators.dedup import ascending_nulls_last_key
from duoscore.schema import LISTING_COLUMNS
from duoscore.sources.paths import require_absent
from duoscore.sources.results import write_result

#: Columns that hold several values, and those that hold one and are spelled alike everywhere.
LISTS = ["developer", "genres"]
SINGLE = ["name", "publisher", "rating", "platform"]
#: What sources put where nothing is known.
NO_DEVELOPER, NO_DATE = "Inc.", "1970-01-01"
#: How far a user score may be from the tenth that is meant.
SCORE_NOISE = 0.00001


def tidy(text: Column) -> Column:
    """Without Unicode white space at the edges, and with one space for each inner run of it."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def one_per_link(listings: DataFrame) -> DataFrame:
    """The row with the most user reviews for each link; rows with as many are ordered by their other columns."""
    others = [c for c in LISTING_COLUMNS if c != "link"]
    ordered = listings.where(F.col("link").isNotNull()).withColumn("_fewer", -F.col("user_reviews_count").cast("bigint"))
    best = ordered.groupBy("link").agg(F.min(ascending_nulls_last_key(["_fewer", *others])).alias("best"))
    return best.select("link", *[F.col(f"best.v{i}").alias(c) for i, c in enumerate(others, 1)])


def tidy_values(column: str) -> Column:
    """The tidied values of a text column in a row, in their order; NULL gives none."""
    found = split_tokens(column) if column in LISTS else F.array_compact(F.array(column))
    return F.coalesce(F.transform(found, tidy), F.array().cast("array<string>"))


def tidy_texts(listings: DataFrame) -> DataFrame:
    """(link, column, text) for the tidied values of the text columns, each once per row and column."""
    tagged = [
        F.transform(F.array_distinct(tidy_values(c)), lambda t: F.struct(F.lit(c).alias("column"), t.alias("text")))
        for c in [*LISTS, *SINGLE]
    ]
    return listings.select("link", F.inline(F.concat(*tagged)))


def common_spellings(texts: DataFrame) -> DataFrame:
    """(column, text, spelling) for texts that another spelling replaces: the one on most rows, then the greatest."""
    used = texts.groupBy("column", "text").agg(F.count(F.lit(1)).alias("n"))
    best = used.groupBy("column", F.lower("text").alias("folded")).agg(
        F.max(F.struct("n", "text"))["text"].alias("spelling"), F.collect_list("text").alias("texts")
    )
    return best.where(F.size("texts") > 1).select("column", F.explode("texts").alias("text"), "spelling").where("text != spelling")


def replacements(texts: DataFrame) -> DataFrame:
    """(link, replaced): for links with texts that another spelling replaces, a map from (column, text) to that spelling."""
    entry = F.struct(F.struct("column", "text"), "spelling")
    found = texts.join(common_spellings(texts), on=["column", "text"])
    return found.groupBy("link").agg(F.map_from_entries(F.collect_list(entry)).alias("replaced"))


def clean_catalogue(listings: DataFrame) -> DataFrame:
    """One row per link, one spelling per title, studio, publisher, genre, rating and platform, no placeholders.

    ``developer`` and ``genres`` become lists without empty or repeated values, in their
    first order; NULL gives an empty list. Empty texts, unknown dates and NaN scores become
    NULL. ``summary`` and the counts stay as they are.
    """
    # Whole rows move once: every use of ``kept`` reads the same shuffle by link, and only replaced texts come back to it.
    kept = one_per_link(listings)
    spelled = lambda c, text: F.coalesce(F.try_element_at("replaced", F.struct(F.lit(c).alias("column"), text.alias("text"))), text)
    nothing = lambda c: ["", NO_DEVELOPER] if c == "developer" else [""]
    known = lambda c: F.array_distinct(F.filter(F.transform(tidy_values(c), lambda t: spelled(c, t)), lambda t: ~t.isin(nothing(c))))
    score, tenth = F.col("user_score"), F.round("user_score", 1)
    fixed = {
        **{c: known(c) for c in LISTS},
        **{c: F.get(known(c), F.lit(0)) for c in SINGLE},
        "release_date": F.nullif("release_date", F.lit(NO_DATE).cast("date")),
        "user_score": F.when(F.abs(score - tenth) <= SCORE_NOISE, tenth).when(~F.isnan(score), score),
    }
    cleaned = kept.join(replacements(tidy_texts(kept)), on="link", how="left")
    return cleaned.select(*[fixed.get(c, F.col(c)).alias(c) for c in LISTING_COLUMNS])


def write_clean_catalogue(listings: DataFrame, dst: str) -> int:
    """Writes :func:`clean_catalogue` at ``dst`` and returns its number of rows; an existing ``dst`` is an error and stays."""
    require_absent(listings.sparkSession, [dst])
    return write_result(clean_catalogue(listings), dst)
