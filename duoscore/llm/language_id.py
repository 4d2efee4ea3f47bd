"""Language identification by rank-order n-gram profiles.

The profile of a language lists its most frequent letter n-grams (one to three
letters, with word edges) in order. A document's own most frequent n-grams are
ranked the same way; its distance to a profile is the sum of how far each n-gram
is out of place, with the profile's length for one that the profile lacks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from duoscore.llm.storage import short_text_batches

#: N-grams kept per language, and compared per document.
PROFILE_SIZE = 400
UNKNOWN = "und"

#: N-grams that a training task holds before it counts them, and distinct ones before it passes them on.
_HELD = 1_000_000
_EDGE = 32


@cache
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else the word edge."""
    return np.fromiter(
        (i if chr(i).isalpha() else _EDGE for i in range(sys.maxunicode + 1)), np.int64, sys.maxunicode + 1
    )


def ngrams(text: str) -> np.ndarray:
    """Codes of all letter n-grams of a text, repeats included; empty without letters."""
    points = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    points = np.concatenate(([_EDGE], points, [_EDGE]))
    edge = points == _EDGE
    points = points[~edge | np.concatenate(([True], ~edge[:-1]))]
    if len(points) < 3:
        return np.empty(0, np.int64)
    pairs = points[:-1] << 21 | points[1:]
    triples = (pairs[:-1] << 21 | points[2:])[points[1:-1] != _EDGE]
    return np.concatenate((points[points != _EDGE], pairs, triples))


@F.pandas_udf(BooleanType())
def has_letters(texts: pd.Series) -> pd.Series:
    """Whether a text has a letter, and so n-grams; false for NULL."""
    return texts.map(lambda t: any(map(str.isalpha, t or ""))).astype(bool)


def most_frequent(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent codes by falling count, ties by code."""
    distinct, counts = np.unique(codes, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")[:size]]


def ngram_counts(docs: DataFrame) -> DataFrame:
    """(lang, ngram, n): how often each n-gram occurs in the texts of each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def count() -> None:
            for lang, parts in waiting.items():
                codes, counts = np.unique(np.concatenate(parts), return_counts=True)
                if lang in counted:
                    both = np.concatenate((counted[lang][0], codes))
                    weights = np.concatenate((counted[lang][1], counts))
                    codes, where = np.unique(both, return_inverse=True)
                    counts = np.zeros(len(codes), np.int64)
                    np.add.at(counts, where, weights)
                counted[lang] = codes, counts
            waiting.clear()

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, (codes, counts) in counted.items():
                langs = pa.array([lang]).take(pa.array(np.zeros(len(codes), int)))
                yield pa.RecordBatch.from_arrays([langs, pa.array(codes), pa.array(counts)], names=["lang", "ngram", "n"])
            counted.clear()

        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                codes = ngrams(text.as_py())
                waiting.setdefault(lang, []).append(codes)
                size += len(codes)
                if size > _HELD:
                    count()
                    size = 0
            if sum(len(codes) for codes, _ in counted.values()) > _HELD:
                yield from rows()
        count()
        yield from rows()

    short_text_batches(docs.sparkSession)
    rows = docs.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    return rows.mapInArrow(run, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The profile of each language in ``lang``: its ``size`` most frequent n-grams in order.

    Counts cover every row with a language and a text. What reaches the driver is
    ``size`` numbers per language.
    """
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top = ngram_counts(docs).withColumn("place", place).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return profiles


class Profiles:
    """Language profiles laid out to compare a text with all of them at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.names, self.size = list(profiles), size
        self.known = np.unique(np.array([c for codes in profiles.values() for c in codes], np.int64))
        # One more column: the place of n-grams that no profile has.
        self.places = np.full((len(profiles), len(self.known) + 1), -1, np.int64)
        for row, codes in zip(self.places, profiles.values()):
            row[np.searchsorted(self.known, codes)] = np.arange(len(codes))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the smallest distance, and how close it is from 0 to 1."""
        top = most_frequent(ngrams(text or ""), self.size)
        if not len(top) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.known, top)
        at[self.known[np.minimum(at, len(self.known) - 1)] != top] = len(self.known)
        places = self.places[:, at]
        out_of_place = np.where(places < 0, self.size, np.abs(places - np.arange(len(top)))).sum(axis=1)
        best = int(out_of_place.argmin())
        return self.names[best], 1 - float(out_of_place[best]) / (self.size * len(top))


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """(doc_id, lang_pred, score), one row per row of ``docs``, from the text alone.

    ``lang_pred`` is a language of ``profiles``, ties going to the first by name;
    ``und`` with score 0 where the text is NULL or has no letter, and everywhere if
    there are no profiles. The whole text counts. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Profiles(profiles, size)
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch["text"]]
            arrays = [pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=["doc_id", "lang_pred", "score"])

    short_text_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
