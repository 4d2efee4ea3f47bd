"""How far the genre rankings can be trusted.

The catalogue is one sample of what could have been listed. Drawing it again many times
from its own rows, and ranking the genres each time, shows how much their ranks depend
on which listings happen to be there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duoscore.functions.tokens import split_tokens
from duoscore.plans.study import MIN_GENRE_GAMES, genre_profile

#: How often the table is drawn, and the share of these ranks that a range holds.
DRAWINGS, HELD = 2000, 0.95
#: Rows drawn at a time.
ROWS = 1000
#: Summed per genre and drawing: rows with a score, and their scores.
SUMS = ["critics", "critic_sum", "users", "user_sum"]


def _genre_sums(rows: pa.RecordBatch, drawings: int) -> pa.RecordBatch:
    """Per genre of ``rows``, what the drawn listings add to each of ``SUMS``, as one array over the drawings.

    In a large table, the times that a row is drawn follow a Poisson distribution. They come
    from the row's own seed, so a task that is run again gives the same.
    """
    seeds, n = rows["seed"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    times = np.stack([np.random.default_rng(int(seed)).poisson(count, drawings) for seed, count in zip(seeds, n)]).astype(float)
    genres = rows["genres"].flatten().dictionary_encode()
    order = np.argsort(genres.indices.to_numpy(), kind="stable")
    row = np.repeat(np.arange(len(n)), rows["genres"].value_lengths().to_numpy())[order]
    starts = np.searchsorted(genres.indices.to_numpy()[order], np.arange(len(genres.dictionary)))
    columns = [genres.dictionary]
    for score in (rows["metascore"], rows["user_score"]):
        known = score.is_valid().to_numpy(zero_copy_only=False)
        for weight in (known, np.where(known, score.fill_null(0).to_numpy(), 0)):
            sums = np.add.reduceat(times[row] * weight[row][:, None], starts, axis=0)
            columns.append(pa.ListArray.from_arrays(np.arange(0, sums.size + 1, drawings, dtype=np.int32), sums.ravel()))
    return pa.RecordBatch.from_arrays(columns, ["genre", *SUMS])


def drawn_profiles(listings: DataFrame, drawings: int = DRAWINGS) -> DataFrame:
    """(drawing, genre, avg_metascore, avg_user_score) with the listings drawn again, with replacement, each time.

    Listings with the same genres and scores are drawn together, so the work grows with the
    distinct ones, and tasks pass on sums per genre only. Drawing takes much time for few
    bytes, so the rows are dealt over all cores.
    """
    alike = listings.where(F.col("genres").isNotNull()).groupBy("genres", "metascore", "user_score").agg(F.count(F.lit(1)).alias("n"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                yield _genre_sums(batch.slice(start, ROWS), drawings)

    cores = listings.sparkSession.sparkContext.defaultParallelism
    sums = alike.repartition(cores).select(
        split_tokens("genres").alias("genres"), "metascore", "user_score", "n", F.xxhash64("genres", "metascore", "user_score").alias("seed")
    ).mapInArrow(draw, "genre string, " + ", ".join(f"{c} array<double>" for c in SUMS))
    return (
        sums.select("genre", F.posexplode(F.arrays_zip(*SUMS)).alias("drawing", "s"))
        .groupBy("drawing", "genre")
        .agg(*[F.sum(f"s.{c}").alias(c) for c in SUMS])
        .select(
            "drawing", "genre",
            F.try_divide("critic_sum", "critics").alias("avg_metascore"),
            F.try_divide("user_sum", "users").alias("avg_user_score"),
        )
    )


def _rank(mean: str) -> Column:
    """One more than the genres of the same drawing with a greater mean; NULL without a mean."""
    return F.when(F.col(mean).isNotNull(), F.rank().over(Window.partitionBy("drawing").orderBy(F.desc_nulls_last(mean))))


def genre_ranking_confidence(listings: DataFrame, min_games: int = MIN_GENRE_GAMES, drawings: int = DRAWINGS) -> DataFrame:
    """Per genre of the study: its rank by critics and by users, and the range that holds 95% of its ranks over drawings.

    NaN user scores count as unknown. A genre that has no mean has no rank and no range.
    """
    known = listings.withColumn("user_score", F.nullif("user_score", F.lit(float("nan"))))
    profile = genre_profile(known, min_games).select(F.lit(-1).alias("drawing"), "genre", "avg_metascore", "avg_user_score")
    drawn = drawn_profiles(known, drawings).join(profile.select("genre"), on="genre", how="left_semi")
    ranked = profile.unionByName(drawn).select("drawing", "genre", _rank("avg_metascore").alias("critic"), _rank("avg_user_score").alias("user"))
    as_listed = F.col("drawing") == -1
    ranks = ranked.groupBy("genre").agg(*[
        column
        for side in ("critic", "user")
        for column in (
            F.max(F.when(as_listed, F.col(side))).cast("bigint").alias(f"{side}_rank"),
            F.array_sort(F.collect_list(F.when(~as_listed, F.col(side)))).alias(side),
        )
    ])

    def at(side: str, share: float) -> Column:
        return F.get(side, F.floor((F.size(side) - 1) * share).cast("int")).cast("bigint")

    low, high = (1 - HELD) / 2, (1 + HELD) / 2
    return ranks.select(
        "genre",
        *[c for side in ("critic", "user") for c in (f"{side}_rank", at(side, low).alias(f"{side}_low"), at(side, high).alias(f"{side}_high"))],
    )
