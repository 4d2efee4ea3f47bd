"""Removal of passages that an earlier document already has, by seed and extend.

A passage is ``window`` consecutive words or more. Each window of a document has
an anchor, its run of a few words with the smallest hash (winnowing), so equal
windows have equal anchors at equal places, and most neighbouring windows share
theirs. Windows of one document with a common anchor are a *stretch*.

1. *Seed*: documents are joined on their anchors; anchors that only one document
   has leave, which are most.
2. *Extend*: what is left is extended both ways to the whole stretch. Stretches
   with the same words are one class, and all but those of its first document
   repeat as a whole.
3. Where an anchor has several classes, matches between them reach only part of
   the way. For the first document of each class, the anchor is extended both ways
   by every split of the window's remaining words.
4. Windows that an earlier document has are merged into maximal repeats.

Classes stand for all their copies, so a passage that many documents share costs
as many rows as it has copies, never pairs of them. Extended text is compared by
hashes, two of 64 bits together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duoscore.llm.storage import short_text_batches, stored

STRETCHES = "doc_id long, first int, last int, seed long, covered long"
#: Bytes hashed at once; keeps the arrays in the processor's cache.
BLOCK = 1 << 18
#: Windows whose anchors are found at once.
WINDOWS = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE, _OTHER = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F  # odd, so that they have inverses


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_BYTE_POWERS, _BYTE_INVERSES = _powers(_BASE, BLOCK), _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits."""
    hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(_OTHER)
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(_BASE)
    return hashes ^ hashes >> np.uint64(32)


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end; words are runs without ASCII white space."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word."""
    starts, ends = word_spans(text)
    out, done = np.empty(len(starts), np.uint64), 0
    while done < len(starts):  # blocks of whole words
        begin = int(starts[done])
        upto = max(int(np.searchsorted(ends, begin + BLOCK, "right")), done + 1)
        size = int(ends[upto - 1]) - begin
        if size > BLOCK:  # one very long word
            digest = hashlib.blake2b(text[begin : begin + size], digest_size=8).digest()
            out[done] = int.from_bytes(digest, "little")
        else:
            part = np.frombuffer(text, np.uint8, size, begin)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_RANDOM[part] * _BYTE_POWERS[:size], out=sums[1:])
            a, b = starts[done:upto] - begin, ends[done:upto] - begin
            out[done:upto] = (sums[b] - sums[a]) * _BYTE_INVERSES[a] + (b - a).astype(np.uint64)
        done = upto
    return _mixed(out)


class Sequences:
    """Hashes of any runs of words, from prefix sums over the hashes of the words."""

    def __init__(self, words: np.ndarray, base: int):
        self.inverses = _powers(pow(base, -1, 1 << 64), len(words))
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(base, len(words))[:-1], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverses[start])


def anchor_words(window: int) -> int:
    """Words in an anchor."""
    return max(1, window // 3)


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(anchor, seed) of each window: the place of its run of words with the smallest hash, and that hash."""
    size = anchor_words(window)
    choices = window - size + 1
    windows = len(words) - window + 1
    if windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    begins = np.arange(len(words) - size + 1)
    seeds = Sequences(words, _BASE).hashes(begins, begins + size)
    found = np.empty(windows, np.int64)
    for at in range(0, windows, WINDOWS):
        part = seeds[at : at + WINDOWS + choices - 1]
        # argmin takes the first of equal seeds, which depends on the window's words alone.
        found[at : at + WINDOWS] = np.lib.stride_tricks.sliding_window_view(part, choices).argmin(axis=1)
    found += np.arange(windows)
    return found, seeds[found]


def _batches(columns: list[list[np.ndarray]], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    flat = [np.concatenate([np.empty(0, np.int64), *x]) for x in columns]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(flat, types)], names=names)


def stretches(texts: DataFrame, window: int) -> DataFrame:
    """The stretches of every text as ``STRETCHES``; ``texts`` has ``doc_id`` and the binary ``text`` without NULLs."""
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    names = [f.split()[0] for f in STRETCHES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in names]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = word_hashes(text.as_py())
                anchor, seed = anchors(words, window)
                if not len(anchor):
                    continue
                first = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
                last = np.concatenate((first[1:] - 1, [len(anchor) - 1]))
                anchor, seed = anchor[first], seed[first]
                # The place of the anchor counts too: equal stretches have equal windows.
                place = (anchor - first).astype(np.uint64)
                covered = _mixed(Sequences(words, _OTHER).hashes(first, last + window) + place)
                row = np.full(len(first), doc_id), first, last, seed.view(np.int64), covered.view(np.int64)
                for column, x in zip(columns, row):
                    column.append(x)
            yield _batches(columns, names, types)

    return texts.mapInArrow(run, STRETCHES)


def single_windows(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, seed, first, words): every window of the stretches in the column ``open``, with the hash of its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(4)]
            for doc_id, text, found in zip(batch["doc_id"].to_pylist(), batch["text"], batch["open"]):
                places = found.values.flatten()  # first, last, seed
                first, last, seed = (x.to_numpy() for x in places)
                each = last.astype(np.int64) - first + 1
                starts = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - first, each)
                hashes = Sequences(word_hashes(text.as_py()), _OTHER).hashes(starts, starts + window)
                row = np.full(len(starts), doc_id), np.repeat(seed, each), starts, hashes.view(np.int64)
                for column, x in zip(columns, row):
                    column.append(x)
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield _batches(columns, ["doc_id", "seed", "first", "words"], types)

    return texts.mapInArrow(run, "doc_id long, seed long, first int, words long")


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """(doc_id, first, last): windows that start with the same words in a document with a smaller ``doc_id``.

    ``texts`` has ``doc_id`` and the binary column ``text`` without NULLs. Rows are runs of
    neighbouring windows by their first words.
    """
    found = stored(stretches(texts, window), "stretches")
    seeds = found.groupBy("seed").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    shared = stored(found.join(seeds.where("least < most").select("seed"), on="seed"), "shared-stretches")

    classes = shared.groupBy("seed", "covered").agg(F.min("doc_id").alias("holder"))
    several = classes.groupBy("seed").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1").select("seed", "classes")
    known = stored(
        shared.join(classes, on=["seed", "covered"]).join(several, on="seed", how="left").where(
            (F.col("doc_id") > F.col("holder")) | F.col("classes").isNotNull()
        ),
        "known-stretches",
    )
    whole = known.where(F.col("doc_id") > F.col("holder")).select("doc_id", "first", "last")

    unsure = known.where(F.col("doc_id") == F.col("holder")).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last", "seed")).alias("open")
    )
    singles = stored(single_windows(texts.join(unsure, on="doc_id"), window), "single-windows")
    holders = singles.groupBy("seed", "words").agg(F.min("doc_id").alias("holder"))
    parts = singles.join(holders, on=["seed", "words"]).where(F.col("doc_id") > F.col("holder"))
    return whole.union(parts.select("doc_id", "first", F.col("first").alias("last")))


def maximal(firsts: np.ndarray, lasts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of words (start, end) that windows cover together; those that overlap or touch are one."""
    if not len(firsts):
        return firsts, lasts
    order = np.argsort(firsts, kind="stable")
    firsts, reach = firsts[order], np.maximum.accumulate(lasts[order] + window)
    new = np.flatnonzero(np.concatenate(([True], firsts[1:] > reach[:-1])))
    return firsts[new], reach[np.concatenate((new[1:] - 1, [len(reach) - 1]))]


def remove_shared_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, repeats, kept), one row per row of ``docs``.

    A word goes when it lies in ``window`` consecutive words that also start in a
    document with a smaller ``doc_id``, so the first copy of a passage stays. Repeats
    within one document stay. ``repeats`` lists the removed runs as (start, end) in words;
    ``kept`` is the rest, joined by single spaces. Words are runs without ASCII white
    space, compared as they are. ``docs`` has ``doc_id`` (unique) and ``text``; other
    columns are ignored. A NULL text has no words, and one of fewer than ``window`` words
    stays whole. An empty table gives an empty result.
    """
    short_text_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    gone = repeated_windows(texts, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("gone"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, repeats, kept = [], [], [], []
            for text, found in zip(batch["text"], batch["gone"]):
                words = text.as_py().split()
                runs = []
                if found.is_valid:
                    firsts, lasts = (x.to_numpy().astype(np.int64) for x in found.values.flatten())
                    runs = [x.tolist() for x in maximal(firsts, lasts, window)]
                    runs = list(zip(*runs))
                counts.append(len(words))
                removed.append(sum(b - a for a, b in runs))
                repeats.append([{"start": a, "end": b} for a, b in runs])
                for a, b in reversed(runs):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            arrays = [pa.array(x, t) for x, t in zip((counts, removed, repeats, kept), (pa.int64(), pa.int64(), spans, pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=["doc_id", "n_words", "n_removed", "repeats", "kept"])

    return texts.join(gone, on="doc_id", how="left").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, repeats array<struct<start:int,end:int>>, kept string"
    )
