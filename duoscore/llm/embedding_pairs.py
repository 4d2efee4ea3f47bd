"""Near-duplicate embeddings by cover trees and dual traversal.

Unit vectors have a cosine of at least ``c`` when their distance is at most
sqrt(2 - 2c). A cover tree holds nested nodes whose radii halve from level to
level. Two trees are walked together: a pair of nodes is dropped as soon as the
distance of the centres exceeds both covering radii and the threshold, and only
what is left is compared vector by vector, so no pair is lost. Pairs of small nodes
are compared at once instead of being walked down to their leaves.

Spark splits each label into slices of bounded size and compares every two slices
of a label in a task of its own. A task returns the number of links per vector and
one link per vector that joins what is connected, never the pairs. Equal vectors
are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.llm.storage import stored
from duoscore.operators.graph import connected_components

#: Distinct vectors in a slice, on average.
SLICE = 2048
#: Two nodes are walked further only if they have more pairs of vectors than this.
SMALL_PAIRS = 1 << 16
#: Allowance for rounding when pruning; the cosine itself decides.
_SLACK = 1e-6


class Node(NamedTuple):
    """Vectors within ``radius`` of a centre; a leaf has no children."""

    centre: int
    radius: float
    members: np.ndarray
    children: list[Node]


def cover_tree(vectors: np.ndarray, members: np.ndarray, radius: float, reach: float, smallest: float) -> Node:
    """The tree over ``members``, whose first is the centre; children lie within half of ``reach``."""
    children = []
    if len(members) > 1 and reach > smallest:
        inside, left = vectors[members], np.ones(len(members), bool)
        least = 1 - reach**2 / 8  # the cosine at half of the reach
        for centre in range(len(members)):
            if left[centre]:
                cosines = inside @ inside[centre]
                near = left & (cosines >= least)
                near[centre] = True
                left &= ~near
                widest = float(np.sqrt(max(2 - 2 * cosines[near].min(), 0)))
                children.append(cover_tree(vectors, members[near], widest, reach / 2, smallest))
    return Node(int(members[0]), radius, members, children)


def close_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors in ``a`` and ``b`` with at least ``cosine``, found by dual traversal."""
    if not len(a) or not len(b):
        return
    limit = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    tree = cover_tree(a, np.arange(len(a)), 2.0, 2.0, limit / 4)
    pairs = [(tree, tree if b is a else cover_tree(b, np.arange(len(b)), 2.0, 2.0, limit / 4))]
    while pairs:
        one, other = pairs.pop()
        if not one.children and not other.children:
            i, j = np.nonzero(a[one.members] @ b[other.members].T >= cosine)
            if len(i):
                yield one.members[i], other.members[j]
            continue
        ones, others = one.children or [one], other.children or [other]
        product = a[[n.centre for n in ones]] @ b[[n.centre for n in others]].T
        distance = np.sqrt(np.maximum(2 - 2 * product, 0))
        bound = np.add.outer([n.radius for n in ones], [n.radius for n in others]) + limit + _SLACK
        near = distance <= bound
        small = near & (np.multiply.outer([len(n.members) for n in ones], [len(n.members) for n in others]) <= SMALL_PAIRS)
        for k in np.flatnonzero(small.any(axis=1)).tolist():
            left, right = ones[k].members, np.concatenate([others[m].members for m in np.flatnonzero(small[k]).tolist()])
            i, j = np.nonzero(a[left] @ b[right].T >= cosine)
            if len(i):
                yield left[i], right[j]
        pairs += [(ones[i], others[j]) for i, j in zip(*(x.tolist() for x in np.nonzero(near & ~small)))]


def connected(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one it is connected to."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, src, label[dst])
        np.minimum.at(new, dst, label[src])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between two slices of a label, or within one: counts, and a link to the smallest connected vector."""
    rows = rows.sort_values("node", ignore_index=True)
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    here = [np.flatnonzero(rows["slice"] == rows[side].iloc[0]) for side in ("low", "high")]
    within = rows["low"].iloc[0] == rows["high"].iloc[0]
    copies, links = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64)
    src, dst = [np.empty(0, int)], [np.empty(0, int)]
    one = vectors[here[0]]
    for i, j in close_pairs(one, one if within else vectors[here[1]], cosine):
        i, j = here[0][i], here[1][j]
        if within:
            i, j = i[i != j], j[i != j]
        else:
            np.add.at(links, j, copies[i])
        np.add.at(links, i, copies[j])
        src.append(i)
        dst.append(j)
    root = connected(len(rows), np.concatenate(src), np.concatenate(dst))
    node = rows["node"].to_numpy()
    found = pd.DataFrame({"node": node, "linked": node[root], "links": links})
    return found[found["links"] > 0]


def usable() -> F.Column:
    """Whether a vector has a label and a direction."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per row of ``embeddings``.

    Vectors of one label (and one length) with a cosine of at least ``cosine`` are
    linked; ``n_links`` counts them, ``component_id`` is the smallest ``vec_id``
    reachable by links, and that vector is kept. Vectors without a label, and those
    that are NULL, empty, zero or hold a NULL or non-finite number, link with
    nothing. ``embeddings`` has ``vec_id`` (unique), ``embedding`` and ``label``;
    other columns are ignored. An empty table gives an empty result.
    """
    vectors = embeddings.select("vec_id", "label", "embedding")
    good = vectors.where(F.coalesce(usable(), F.lit(False))).withColumn("size", F.size("embedding"))
    distinct = stored(
        good.groupBy("label", "size", "embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    slices = distinct.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("slices"))
    sliced = distinct.join(slices, on=["label", "size"]).withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
    met = sliced.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        "label", "size", "slice", "node", "copies", "embedding",
        F.least("slice", "with").alias("low"), F.greatest("slice", "with").alias("high"),
    )
    # Dealt out by the pair of slices: by label alone, one label would be one task.
    met = met.repartition("label", "size", "low", "high")
    links = stored(
        met.groupBy("label", "size", "low", "high").applyInPandas(
            lambda rows: _compare(rows, cosine), "node long, linked long, links long"
        ),
        "vector-links",
    )
    components = connected_components(
        links.select("node"), links.where(F.col("node") != F.col("linked")).select(F.col("node").alias("src"), F.col("linked").alias("dst"))
    )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, on="node", how="left").join(components, on="node", how="left").select(
        "label", "size", "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = good.join(known, on=["label", "size", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where(~F.coalesce(usable(), F.lit(False))).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
