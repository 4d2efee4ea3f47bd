"""The trie of conversations: what they have in common from their first turn on.

A node is a sequence of turns that some conversation starts with. Most nodes belong
to one conversation alone, from the turn where it parts from all others to its end.
A count-min sketch of all prefixes finds them: it never counts too few, so a prefix
that it counts once is a singleton, and its node is written where the conversation
is. Only prefixes that may be shared are shuffled, for exact grouping.

A conversation *owns* the nodes whose smallest member it is. On its way from the
root, nodes of smaller conversations come first and its own ones after that. So what
a subtree holds can be summed over the members of its top, each of them adding what
belongs to it alone, and every sum is an aggregation combined before the shuffle:
no level-by-level walk over the trie, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duoscore.llm.storage import short_text_batches, stored

#: Counters in each of the sketch's rows: at most this many, fewer for small tables.
MOST_CELLS = 1 << 24
ROWS = 4
#: Counters that are merged together.
CELLS_PER_BLOCK = 1 << 16
#: Characters of conversation ids hashed at once.
LISTED = 1 << 16

#: A conversation's prefixes: ``nodes`` has a 128-bit digest of each, from the root on, ``sizes`` the bytes of its last text.
PATHS = "conv_id long, nodes binary, sizes array<long>"
PREFIXES = "conv_id long, depth int, node binary, parent binary, bytes long, upto long, last boolean, alone boolean, top boolean"
DIGEST = 16


def paths(conversations: DataFrame) -> DataFrame:
    """The way of each conversation through the trie, as ``PATHS``; each digest follows from the one before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_nodes, all_sizes = [], []
            for roles, texts in zip(batch["roles"].to_pylist(), batch["texts"].to_pylist()):
                nodes, sizes = [bytes(DIGEST)], [0]
                for role, text in zip(roles, texts):
                    role, text = (role or "").encode(), (text or "").encode()
                    digest = hashlib.blake2b(nodes[-1] + len(role).to_bytes(8, "little") + role, digest_size=DIGEST)
                    digest.update(text)
                    nodes.append(digest.digest())
                    sizes.append(len(text))
                all_nodes.append(b"".join(nodes))
                all_sizes.append(sizes)
            columns = [batch["conv_id"], pa.array(all_nodes, pa.binary()), pa.array(all_sizes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "nodes", "sizes"])

    short_text_batches(conversations.sparkSession)
    turns = F.coalesce("turns", F.array())
    return conversations.select(
        "conv_id", F.transform(turns, lambda t: t["role"]).alias("roles"), F.transform(turns, lambda t: t["text"]).alias("texts")
    ).mapInArrow(run, PATHS)


# ---------------------------------------------------------------- the sketch


def _cells(nodes: bytes, cells: int) -> np.ndarray:
    """The counter of each digest in each row of the sketch; each row takes other bits."""
    return (np.frombuffer(nodes, "<u4").reshape(-1, ROWS) & np.uint32(cells - 1)) + np.arange(ROWS) * cells


def sketch(found: DataFrame, cells: int) -> np.ndarray:
    """Counters of all digests in ``nodes`` that stop at 2, as ``ROWS`` rows of ``cells``.

    Each task counts its own rows and returns blocks of counters, which are merged
    block by block. The result has ``ROWS * cells`` bytes, whatever the number of rows.
    """
    size = min(CELLS_PER_BLOCK, cells)
    names = ["block", "counters"]

    def as_batch(blocks: dict[int, np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(list(blocks), pa.int32()), pa.array([c.tobytes() for c in blocks.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(ROWS * cells, np.uint8)
        for batch in batches:
            reached, times = np.unique(_cells(b"".join(batch["nodes"].to_pylist()), cells), return_counts=True)
            counters[reached] = np.minimum(counters[reached] + np.minimum(times, 2), 2)
        blocks = counters.reshape(-1, size)
        yield as_batch({i: blocks[i] for i in np.flatnonzero(blocks.any(axis=1)).tolist()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counters in zip(batch["block"].to_pylist(), batch["counters"]):
                own = np.frombuffer(counters.as_py(), np.uint8)
                merged[block] = np.minimum(merged[block] + own, 2) if block in merged else own
        yield as_batch(merged)

    kind = "block int, counters binary"
    merged = found.select("nodes").mapInArrow(count, kind).repartition("block").mapInArrow(merge, kind)
    counters = np.zeros((ROWS * cells // size, size), np.uint8)
    for row in merged.toLocalIterator():
        counters[row["block"]] = np.frombuffer(row["counters"], np.uint8)
    return counters.ravel()


def screened(found: DataFrame, cells: int) -> DataFrame:
    """Every prefix as ``PREFIXES``; those that no other conversation has are ``alone``, the first of them ``top``.

    What follows a prefix that is alone is alone as well, whatever the sketch counts for it.
    """
    counters = found.sparkSession.sparkContext.broadcast(sketch(found, cells))  # ROWS * MOST_CELLS bytes at most
    names = [f.split()[0] for f in PREFIXES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), *[pa.bool_()] * 3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = counters.value
        for batch in batches:
            rows = []
            for conv_id, nodes, sizes in zip(*(batch[c].to_pylist() for c in ("conv_id", "nodes", "sizes"))):
                once = (held[_cells(nodes, cells)] == 1).any(axis=1)
                first = int(once.argmax()) if once.any() else len(sizes)
                node, upto = None, 0
                for depth, size in enumerate(sizes):
                    parent, node = node, nodes[DIGEST * depth : DIGEST * (depth + 1)]
                    upto += size
                    rows.append((conv_id, depth, node, parent, size, upto, depth == len(sizes) - 1, depth >= first, depth == first))
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return found.mapInArrow(run, PREFIXES)


# ---------------------------------------------------------------- exact grouping


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (node, conv_id) rows as (node, first, ids): comma-joined ids in pieces of bounded size."""
    node, first, ids, size = None, 0, [], 0

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([node], pa.binary()), pa.array([first], pa.int64()), pa.array([",".join(ids)])], names=["node", "first", "ids"]
        )

    for batch in batches:
        for of, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if of != node or size > LISTED:
                if ids:
                    yield piece()
                node, first, ids, size = of, conv_id, [], 0
            ids.append(str(conv_id))
            size += len(ids[-1]) + 1
    if ids:
        yield piece()


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) from sorted pieces; a node's list is hashed piece by piece."""
    node, digest = None, hashlib.sha256()
    done: list[tuple[bytes, str]] = []
    for batch in batches:
        for of, ids in zip(batch["node"].to_pylist(), batch["ids"]):
            if of == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = of, hashlib.sha256()
            digest.update(ids.as_py().encode())
    if node is not None:
        done.append((node, digest.hexdigest()))
    columns = list(zip(*done)) or [(), ()]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.string())], names=["node", "ends_sha256"])


def ends(shared: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of the ids of the conversations that end at each node.

    Ids are first joined in sorted ranges, so that a node where very many end is spread over tasks.
    """
    ending = shared.where("last").select("node", "conv_id")
    pieces = ending.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _listed, "node binary, first long, ids string"
    )
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digested, "node binary, ends_sha256 string")


def own_digest() -> Column:
    return F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns.

    ``conversations`` has ``conv_id`` (unique) and ``turns``, an array of (role, text);
    other columns are ignored. A NULL role or text counts as empty, a NULL array as no
    turns. A conversation is a member of the nodes it starts with. Returns conv_id, the
    smallest member; depth; parent_conv_id, the parent's conv_id, NULL for the root;
    n_convs, the members; n_children; n_leaves, the childless nodes in the subtree with
    the node itself; saved_bytes, over that subtree the UTF-8 bytes of each node's last
    text times its members less one; and ends_sha256, the digest of the ids of members
    that end here, ascending and comma-joined. An empty table gives an empty result.
    """
    found = stored(paths(conversations), "paths")
    n_prefixes = found.agg(F.sum(F.size("sizes"))).first()[0] or 0
    rows = stored(screened(found, min(MOST_CELLS, 1 << (4 * n_prefixes).bit_length())), "prefixes")

    alone = rows.where("alone")
    shared = rows.where("not alone")
    nodes = stored(
        shared.groupBy("node", "parent", "depth", "bytes", "upto").agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("last").cast("long")).alias("n_ends")
        ),
        "shared-nodes",
    )
    tops = alone.where("top").select("conv_id", "depth", "parent", "node")

    # Where a conversation's own nodes begin, and what it takes over from smaller ones up to there.
    is_leaf = F.col("n_ends") == F.col("n_convs")
    own = nodes.select("conv_id", (F.col("upto") - F.col("bytes")).alias("before"), F.lit(None).cast("long").alias("upto"), is_leaf.alias("leaf"))
    taken = shared.select("conv_id", F.lit(None).cast("long").alias("before"), "upto", F.lit(False).alias("leaf"))
    tails = tops.select("conv_id", F.lit(None).cast("long").alias("before"), F.lit(None).cast("long").alias("upto"), F.lit(True).alias("leaf"))
    parts = own.union(taken).union(tails).groupBy("conv_id").agg(
        F.coalesce(F.min("before"), F.max("upto")).alias("reused"), F.max("leaf").cast("long").alias("leaf")
    )
    below = shared.join(parts, on="conv_id").groupBy("node").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("reused") - F.col("upto") + F.col("bytes"), F.lit(0))).alias("saved_bytes")
    )
    children = nodes.select("parent").union(tops.select("parent")).where(F.col("parent").isNotNull()).groupBy("parent").agg(
        F.count(F.lit(1)).alias("n_children")
    )
    empty = F.sha2(F.lit("").cast("binary"), 256)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    grouped = (
        nodes.join(below, on="node")
        .join(children.withColumnRenamed("parent", "node"), on="node", how="left")
        .join(ends(shared), on="node", how="left")
        .join(parents, on="parent", how="left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves", "saved_bytes", F.coalesce("ends_sha256", empty).alias("ends_sha256"),
        )
    )
    single = [
        F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_bytes"), F.when(F.col("last"), own_digest()).otherwise(empty).alias("ends_sha256"),
    ]
    inner = alone.where("not top").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *single)
    outer = alone.where("top").join(parents, on="parent", how="left").select("conv_id", "depth", "parent_conv_id", *single)
    return grouped.union(inner).union(outer)
