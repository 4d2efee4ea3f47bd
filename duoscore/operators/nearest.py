"""The nearest neighbours of items with weighted features, through an inverted index.

Items are compared by the cosine of their feature weights. Comparing all pairs would
grow with the square of their number. Here items meet under *keys*, each a strong
feature or two of them together. A key lists only the items in which it weighs most,
for those gain most from sharing it, so the work per item is bounded however common a
feature is. Similarities are exact; a neighbour is missed when every key it shares has
a full list without it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duoscore.sources.paths import shared_scratch_root

#: Items listed under a key.
LISTED = 200
#: Strongest features of an item that are keys alone, and those that are keys in pairs.
ALONE, PAIRED = 12, 6
#: Items that look through one list in one place, and rows compared by one task at a time.
SEARCHING, BLOCK = 1024, 2048


def _vectors(features: pa.ListArray, weights: pa.ListArray) -> np.ndarray:
    """Dense unit vectors over the features that occur in a block."""
    columns, place = np.unique(features.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
    out = np.zeros((len(features), len(columns)), np.float32)
    out[np.repeat(np.arange(len(features)), features.value_lengths().to_numpy(zero_copy_only=False)), place] = weights.flatten()
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _best(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` listed items most similar to each searching one, under each key of a block."""
    rows = rows.sort_by([("key", "ascending"), ("part", "ascending"), ("number", "ascending")])
    # An item has one vector, however many keys of the block it has.
    items = rows["number"].combine_chunks().dictionary_encode()
    of = items.indices.to_numpy()
    _, first = np.unique(of, return_index=True)
    vectors = _vectors(*(rows[c].combine_chunks().take(pa.array(first)) for c in ("features", "weights")))
    key, part, searches, listed = (rows[c].to_numpy() for c in ("key", "part", "searches", "listed"))
    borders = np.flatnonzero((np.diff(key) != 0) | (np.diff(part) != 0)) + 1
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0, int), np.empty(0, np.float32))]
    for start, end in zip([0, *borders.tolist()], [*borders.tolist(), len(of)]):
        a, b = (of[start:end][role[start:end]] for role in (searches, listed))
        if len(a) and len(b) > 1:
            product = vectors[a] @ vectors[b].T
            product[a[:, None] == b[None, :]] = -1
            top = np.argsort(-product, axis=1, kind="stable")[:, :k]  # of equally similar items the first by name
            similarity = np.take_along_axis(product, top, axis=1)
            alike = similarity > 0
            found.append((a, alike.sum(axis=1), b[top[alike]], similarity[alike]))
    one, counts, other, similarity = (np.concatenate(x) for x in zip(*found))
    numbers, borders = items.dictionary, pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    lists = [pa.ListArray.from_arrays(borders, x) for x in (numbers.take(pa.array(other)), pa.array(similarity))]
    return pa.table([numbers.take(pa.array(one)), *lists], ["one", "other", "similarity"])


def keys_of(items: DataFrame) -> DataFrame:
    """(item, key, share) for the strongest features of each item and their pairs; ``share`` is their part in its length.

    Items with a feature that fits a list all meet there, so only features with more items are paired.
    """
    length = F.sqrt(F.aggregate("weights", F.lit(0.0), lambda total, w: total + w * w))
    strongest = F.slice(F.arrays_zip(F.col("features").alias("key"), F.col("weights").alias("w")), 1, ALONE)
    alone = items.select("item", length.alias("length"), F.posexplode(strongest).alias("place", "s")).select("item", "length", "place", "s.*")
    crowded = alone.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LISTED).select("key")
    paired = alone.where(F.col("place") < PAIRED).join(crowded, on="key").groupBy("item", "length").agg(F.collect_list(F.struct("key", "w")).alias("s"))
    pairs = F.flatten(F.transform("s", lambda x: F.transform(
        F.filter("s", lambda y: y["key"] > x["key"]),
        lambda y: F.struct(F.xxhash64(x["key"], y["key"]).alias("key"), (x["w"] + y["w"]).alias("w")),
    )))
    both = alone.select("item", "length", "key", "w").union(paired.select("item", "length", F.inline(pairs)))
    return both.select("item", "key", (F.col("w").cast("double") / F.col("length")).alias("share"))


def nearest_neighbours(items: DataFrame, k: int = 10) -> DataFrame:
    """(item, position, neighbour, similarity): the ``k`` most similar other items of each, from position 1.

    ``items`` has a unique string ``item``, ``features`` (an array of 64-bit hashes, each
    once, those to search by first) and ``weights`` (their positive weights). Items without
    a common key are no neighbours.
    """
    shared_scratch_root(items.sparkSession)
    items = items.select("item", "features", "weights").checkpoint()
    # Blocks and what they find hold numbers, which take less room than names and have their order.
    numbers = items.select("item").sort("item").select("item", F.monotonically_increasing_id().alias("number")).checkpoint()
    keys = keys_of(items)
    # A key of one item leads nowhere.
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    keys = keys.join(sizes, on="key").checkpoint()
    # Where very many look through a list, they do it in parts, each with a copy of the list.
    full = F.col("n") > LISTED
    parts = F.when(full, F.ceil(F.col("n") / SEARCHING).cast("int")).otherwise(1)
    searching = keys.select(
        "item", "key", F.pmod(F.xxhash64("item"), parts).cast("int").alias("part"), F.lit(True).alias("searches"), (~full).alias("listed")
    )
    # Tasks keep their own best of a key before the shuffle, so a common one moves few rows.
    best = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("share"), "item"))
    copies = keys.where(full).withColumn("place", best).where(F.col("place") <= LISTED).select(
        "item", "key", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(False).alias("searches"), F.lit(True).alias("listed")
    )
    places = searching.union(copies).groupBy("item").agg(F.collect_list(F.struct("key", "part", "searches", "listed")).alias("places"))
    blocks = max(1, -(-keys.count() // BLOCK))
    block = F.pmod(F.xxhash64("key", "part"), F.lit(blocks))
    found = (
        items.join(places, on="item")
        .join(numbers, on="item")
        .select("number", "features", "weights", F.inline("places"))
        .groupBy(block.alias("block"))
        .applyInArrow(lambda rows: _best(rows, k), "one long, other array<long>, similarity array<float>")
    )
    order = Window.partitionBy("one").orderBy(F.desc("similarity"), "other")
    nearest = (
        found.repartition("one")  # serves both steps below, while an item's neighbours are still together
        .select("one", F.inline(F.arrays_zip("other", "similarity")))
        .groupBy("one", "other")
        .agg(F.max("similarity").cast("double").alias("similarity"))
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
    )
    return (
        nearest.join(numbers.withColumnRenamed("number", "one"), on="one")
        .join(numbers.select(F.col("number").alias("other"), F.col("item").alias("neighbour")), on="other")
        .select("item", "position", "neighbour", "similarity")
    )
