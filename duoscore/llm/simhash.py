"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A 64-bit fingerprint is cut into ``max_bits + 2`` blocks. Two fingerprints that
differ in at most ``max_bits`` bits agree in two blocks or more, so they meet
under the key of some pair of blocks, where their distance is checked. Within a
key only a spanning forest of the links is kept: as many links as needed to
connect what is close, never all pairs. Equal fingerprints are one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.llm.storage import short_text_batches
from duoscore.operators.graph import connected_components
from duoscore.sources.paths import shared_scratch_root

#: Shingles whose bits are counted at once.
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text as a signed integer.

    ASCII letters are lower-cased; words are runs without ASCII white space. Each
    shingle of ``shingle_words`` words, repeats included, votes with the bits of
    its XXH64 (seed 42); a bit is set when more than half the shingles have it.
    Fewer words form one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words or None], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = b"".join([digest(joined[a:b], 42) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint long) for every row; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"]
            )

    short_text_batches(docs.sparkSession)
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def block_masks(max_bits: int) -> list[int]:
    """Signed 64-bit masks, one for each pair of the ``max_bits + 2`` blocks."""
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links (one, others) that connect whatever chains of close fingerprints connect.

    Walks from fingerprint to fingerprint and takes each reached one out of the
    search, so a dense group costs about one pass per member left unreached.
    """
    rest = prints
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                yield one, found


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) links between distinct fingerprints, enough to connect all close ones."""
    masks = block_masks(max_bits)
    keyed = prints.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("pair", "key"),
        "fingerprint",
    )
    dealt = keyed.repartition("pair", "key").sortWithinPartitions("pair", "key", "fingerprint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3  # the key still open at the end of a batch

        def links(columns: list[np.ndarray]) -> pa.RecordBatch:
            pair, key, value = columns
            cuts = np.flatnonzero((np.diff(pair) != 0) | (np.diff(key) != 0)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(key)]
            several = ends - starts > 1
            src, dst = [], []
            for a, b in zip(starts[several].tolist(), ends[several].tolist()):
                for one, others in spanning_links(value[a:b].view(np.uint64), max_bits):
                    src.append(np.full(len(others), one))
                    dst.append(others)
            flat = [np.concatenate([np.empty(0, np.uint64), *x]).view(np.int64) for x in (src, dst)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in flat], names=["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch[c].to_numpy(zero_copy_only=False) for c in ("pair", "key", "fingerprint")]
            rows = [np.concatenate(x) for x in zip(held, new)]
            open_key = (rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])
            last = int(open_key.argmax())
            held = [x[last:] for x in rows]
            if last:
                yield links([x[:last] for x in rows])
        if len(held[0]):
            yield links(held)

    return dealt.mapInArrow(run, "src long, dst long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints that
    differ in at most ``max_bits`` bits, itself included. ``fingerprint`` is 16
    lower-case hex digits. ``docs`` has ``doc_id`` (unique) and ``text``; other
    columns are ignored. NULL, empty and blank texts have fingerprint zero and
    link like any other. An empty table gives an empty result.
    """
    shared_scratch_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = close_links(nodes, max_bits).distinct().checkpoint()
    linked = links.select(F.col("src").alias("node")).union(links.select("dst"))
    roots = connected_components(linked, links).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, on="fingerprint", how="left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, on="root").select("fingerprint", "component_id")
    return prints.join(named, on="fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group of near-duplicates."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(dropped, on="doc_id", how="left_anti").select(docs.columns)
