"""Words of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def letter_words(text: Column | str) -> Column:
    """The distinct words of a text, lower-cased; a word is a maximal run of Unicode letters. NULL gives NULL."""
    found = F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), F.lit(1))
    return F.array_distinct(F.transform(found, F.lower))
