"""Titles that are listed under several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duoscore.operators.set_similarity import similar_sets

#: Roman numerals in titles, from 2 on.
NUMERALS = ["ii", "iii", "iv", "v", "vi", "vii", "viii", "ix", "x"]
#: The share of their words that two spellings have in common.
LEAST_SHARED = 0.8


def title_words(name: str = "name") -> Column:
    """The distinct words of a title in order of their text, lower-cased, with numerals as numbers and without 'part'."""
    found = F.transform(F.regexp_extract_all(name, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)
    numbers = F.create_map(*[F.lit(x) for i, numeral in enumerate(NUMERALS, 2) for x in (numeral, str(i))])
    as_number = F.transform(found, lambda w: F.coalesce(F.try_element_at(numbers, w), w))
    return F.array_sort(F.array_distinct(F.filter(as_number, lambda w: w != "part")))


def title_spellings(names: DataFrame) -> DataFrame:
    """(name, other_name, similarity): pairs of different names that are likely the same title.

    They share four fifths of their words and have the same numbers, so that a title isn't
    taken for its sequel. Names without words and NULL have no pairs. ``name`` is the
    smaller of a pair.
    """
    worded = (
        names.select("name").where(F.col("name").isNotNull()).distinct()
        .withColumn("members", title_words())
        .where(F.size("members") > 0)
        .select("name", F.array_join("members", " ").alias("item"))
    )
    members = F.split("item", " ")
    numbers = F.array_join(F.filter(members, lambda w: w.rlike(r"^\p{Nd}+$")), " ")
    sets = worded.select("item").distinct().select("item", members.alias("members"), numbers.alias("family"))
    other = worded.select(F.col("name").alias("other_name"), F.col("item").alias("other_item"))
    same_words = worded.join(other, on=(F.col("item") == F.col("other_item")) & (F.col("name") < F.col("other_name")))
    like = similar_sets(sets, LEAST_SHARED).join(worded, on="item").join(other, on="other_item")
    return same_words.select("name", "other_name", F.lit(1.0).alias("similarity")).unionByName(
        like.select(
            F.least("name", "other_name").alias("name"), F.greatest("name", "other_name").alias("other_name"), "similarity"
        )
    )
