"""Removal of passages that occur more than once, by distributed prefix doubling.

A byte goes when some string of ``min_bytes`` bytes that covers it also starts at
another place. As in a suffix array built by prefix doubling, Spark sorts pairs
of (rank of a shorter string, rank of a longer one) with their positions, equal
neighbours in the sorted order are repeats, positions whose string is already
unique leave, and the rest are ranked again on strings that reach further, up to
``min_bytes``.

A row stands for a run of neighbouring start positions instead of one byte. The
string that starts at a position is anchored at its gram with the smallest hash,
which depends on its content alone, so equal strings have their anchor at the
same distance. Starts with one anchor form a run. ``near`` ranks the string all
starts of the run share, ``far`` the text that they cover together:

* ``near`` unique: no start of the run repeats, and the run leaves;
* ``far`` repeated: every start of the run repeats;
* otherwise the run is cut into shorter runs, whose shared strings are longer.

The last runs hold one start, whose string has the full ``min_bytes``. Ranks are
64-bit hashes; a repeat is accepted on two of them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duoscore.llm.storage import short_text_batches, stored

#: Starts handled at once; keeps the arrays in the processor's cache.
BLOCK = 1 << 16
#: Starts per run in the second round; the third has single starts.
SHORT_RUN = 16

RUNS = "doc_id long, anchor int, first int, last int, near long, far long"
_POSITION = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(2 * BLOCK, _BASE, np.uint64))
_INVERSES = np.cumprod(np.full(2 * BLOCK, pow(_BASE, -1, 1 << 64), np.uint64))
_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)


def run_length(min_bytes: int) -> int:
    """The most starts that can share an anchor; the gram gets the rest of ``min_bytes``."""
    return max(1, min_bytes * 16 // 25)


def anchored_runs(text: bytes, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first start, last start) of each run of starts; none in a shorter text.

    No two runs of a text have the same anchor.
    """
    longest = run_length(min_bytes)
    gram = min_bytes - longest + 1
    found = []
    for begin in range(0, len(text) - min_bytes + 1, BLOCK):
        part = np.frombuffer(text, np.uint8, min(BLOCK + min_bytes - 1, len(text) - begin), begin)
        starts = len(part) - min_bytes + 1
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * _POWERS[: len(part)], out=sums[1:])
        hashes = (sums[gram:] - sums[:-gram]) * _INVERSES[: len(part) - gram + 1]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(_BASE)
        # Hash first, then position: of equal grams the leftmost is the anchor.
        keys = np.full(-(-len(hashes) // longest) * longest, ~np.uint64(0))
        keys[: len(hashes)] = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        blocks = keys.reshape(-1, longest)
        onwards = np.minimum.accumulate(blocks, axis=1).ravel()
        back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(back[:starts], onwards[longest - 1 : longest - 1 + starts])
        anchor = (least & _POSITION).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1))
        last = np.concatenate((first[1:] - 1, [starts - 1]))
        found.append((anchor[first] + begin, first + begin, last + begin))
    if not found:
        return (np.empty(0, np.int64),) * 3
    anchor, first, last = (np.concatenate(x) for x in zip(*found))
    # A run across a block border was found in two parts, which share their anchor.
    new = np.concatenate(([True], anchor[1:] != anchor[:-1]))
    return anchor[new], first[new], last[np.append(new[1:], True)]


def _ranks(text: bytes, shared: list[tuple[int, int]], covered: list[tuple[int, int]]) -> list[np.ndarray]:
    """Hashes of the byte spans in ``shared`` (near) and ``covered`` (far)."""
    rank = xxhash.xxh3_64_intdigest
    near = np.fromiter([rank(text[a:b]) for a, b in shared], np.uint64, len(shared))
    far = np.fromiter([rank(text[a:b], 1) for a, b in covered], np.uint64, len(covered))
    return [near.view(np.int64), far.view(np.int64)]


def _batch(columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    flat = [np.concatenate([np.empty(0, np.int64), *x]) for x in columns]
    names = ["doc_id", "anchor", "first", "last", "near", "far"]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(flat, types)], names=names)


def first_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    """The anchored runs of every text with their ranks, as ``RUNS``."""
    gram = min_bytes - run_length(min_bytes) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(6)]
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py()
                anchor, first, last = anchored_runs(text, min_bytes)
                shared = zip(anchor.tolist(), (anchor + gram).tolist())
                covered = zip(first.tolist(), (last + min_bytes).tolist())
                ranks = _ranks(text, list(shared), list(covered))
                for column, x in zip(columns, [np.full(len(anchor), doc_id), anchor, first, last, *ranks]):
                    column.append(x)
            yield _batch(columns)

    return texts.mapInArrow(run, RUNS)


def shorter_runs(runs: DataFrame, min_bytes: int, length: int) -> DataFrame:
    """Runs cut into ones of at most ``length`` starts, ranked again on longer strings.

    ``runs`` has doc_id, anchor, first, last and ``covered``, the text from the
    start ``origin`` on. Cuts lie at fixed distances from the anchor, so equal
    strings fall into like runs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in range(6)]
            rows = zip(*(batch[c].to_pylist() for c in ("doc_id", "anchor", "first", "last", "origin", "covered")))
            for doc_id, anchor, first, last, origin, text in rows:
                cells = np.arange((anchor - last) // length, (anchor - first) // length + 1) * length
                starts = np.maximum(first, anchor - cells - length + 1)
                ends = np.minimum(last, anchor - cells)
                at = anchor - cells - origin
                shared = zip(at.tolist(), (at - length + 1 + min_bytes).tolist())
                covered = zip((starts - origin).tolist(), (ends - origin + min_bytes).tolist())
                ranks = _ranks(text, list(shared), list(covered))
                n = len(cells)
                for column, x in zip(columns, [np.full(n, doc_id), np.full(n, anchor), starts, ends, *ranks]):
                    column.append(x)
            yield _batch(columns)

    return runs.select("doc_id", "anchor", "first", "last", "origin", "covered").mapInArrow(run, RUNS)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows with marks from comparing neighbours.

    ``again``: one has the same near; ``whole``: one has the same near and far;
    ``open``: one has the same near and another far.

    Unique rows leave, but for the first and the last of the partition (``edge``),
    whose other neighbour is in another partition.
    """
    held: pa.RecordBatch | None = None
    before: tuple[int, int] | None = None
    for batch in chain((b for b in batches if b.num_rows), [None]):
        if held is not None:
            near, far = (held[c].to_numpy() for c in ("near", "far"))
            after = (batch["near"][0].as_py(), batch["far"][0].as_py()) if batch is not None else None
            nears, fars = (np.concatenate(([(before or (0, 0))[i]], x, [(after or (0, 0))[i]])) for i, x in enumerate((near, far)))
            again = nears[1:] == nears[:-1]
            again[0] &= before is not None
            again[-1] &= after is not None
            whole = again & (fars[1:] == fars[:-1])
            differs = again & ~whole
            again, whole, differs = (x[:-1] | x[1:] for x in (again, whole, differs))
            edge = np.zeros(len(near), bool)
            edge[0] |= before is None
            edge[-1] |= after is None
            marks = [pa.array(x) for x in (again, whole, differs, edge)]
            rows = pa.RecordBatch.from_arrays([*held.columns, *marks], names=[*held.schema.names, "again", "whole", "open", "edge"])
            yield rows.filter(pa.array(again | edge))
            before = (int(near[-1]), int(far[-1]))
        held = batch


def repeats(runs: DataFrame, label: str) -> DataFrame:
    """The runs whose ``near`` occurs again, marked ``whole`` and ``open``.

    ``whole`` runs have a repeated ``far``: all their starts repeat. ``open`` runs go
    to the next round: those that are not whole, and of equal whole ones one or two
    that the others can still match in part.

    Rows are range-sorted by ranks and position, so a string with a large share of
    all rows spreads over many partitions, and equal strings are neighbours.
    """
    order = ["near", "far", "doc_id", "first"]
    dealt = runs.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = stored(dealt.mapInArrow(_compared, f"{RUNS}, again boolean, whole boolean, open boolean, edge boolean"), label)
    # At most two rows per partition: equal ranks among them lie on both sides of a border.
    count = lambda *keys: F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1
    ends = marked.where("edge").withColumns(
        {"again": F.col("again") | count("near"), "whole": F.col("whole") | count("near", "far"), "open": F.lit(True)}
    )
    return marked.where(~F.col("edge")).unionByName(ends.where("again")).drop("again", "edge", "near", "far")


def repeated_starts(texts: DataFrame, min_bytes: int) -> DataFrame:
    """(doc_id, first, last): all starts of strings of ``min_bytes`` bytes that occur again.

    ``texts`` has ``doc_id`` and the binary column ``text`` without NULLs.
    """
    found = repeats(first_runs(texts, min_bytes), "runs")
    starts = found.where("whole").select("doc_id", "first", "last")
    open_runs = found.where("open").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "first", "last")).alias("runs")
    )
    # The stretch of text under each open run; later rounds need no other text.
    stretches = stored(
        texts.join(open_runs, on="doc_id")
        .select("doc_id", "text", F.explode("runs").alias("run"))
        .select(
            "doc_id",
            "run.*",
            F.col("run.first").alias("origin"),
            F.substring("text", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + min_bytes).alias("covered"),
        ),
        "stretches",
    )
    runs = stretches
    for length in [n for n in (SHORT_RUN, 1) if n < min_bytes]:
        found = repeats(shorter_runs(runs, min_bytes, length), f"runs-of-{length}")
        starts = starts.unionByName(found.where("whole").select("doc_id", "first", "last"))
        runs = found.where("open").join(stretches.select("doc_id", "anchor", "origin", "covered"), on=["doc_id", "anchor"])
    return starts


def _kept(text: bytes, spans: list[dict] | None, min_bytes: int) -> tuple[bytes, int]:
    """The bytes outside the strings that start in ``spans``, and the number of removed stretches."""
    kept, at, removed = [], 0, 0
    end = -1
    for first, last in sorted((s["first"], s["last"]) for s in spans or []):
        if first > end:
            kept.append(text[at:first])
            removed += 1
        end = max(end, last + min_bytes)
        at = end
    return b"".join([*kept, text[at:]]), removed


def remove_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept binary), one row per row of ``docs``.

    Every byte covered by a string of ``min_bytes`` bytes that also starts elsewhere
    in the table is removed, all copies alike; strings never cross documents.
    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. A NULL
    text counts as empty, and texts under ``min_bytes`` bytes stay whole. An empty
    table gives an empty result. Cuts are at bytes and can split a character.
    """
    return _cut(docs, min_bytes, whole_characters=False)


def _cut(docs: DataFrame, min_bytes: int, whole_characters: bool) -> DataFrame:
    """As ``remove_repeats``; with ``whole_characters`` without the half characters that cuts leave in ``kept``."""
    short_text_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_starts(texts, min_bytes).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("spans")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                kept, removed = _kept(text, found, min_bytes)
                n_removed = len(text) - len(kept)
                if whole_characters and removed:
                    kept = kept.decode("utf-8", "ignore").encode()
                out.append((len(text), n_removed, removed, kept))
            columns = list(zip(*out)) or [()] * 4
            arrays = [pa.array(x, t) for x, t in zip(columns, [pa.int64()] * 3 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, on="doc_id", how="left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def without_repeats(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; rows and other columns stay.

    Half characters left by a cut are dropped. ``n_chars``, where present, follows the text.

    They are dropped where the text is cut. A second Python step in the same tasks would
    start a second Python process per core, and later steps would use them all in turn,
    each with its own memory.
    """
    changed = _cut(docs, min_bytes, whole_characters=True).where(F.col("n_removed") > 0)
    cut = changed.select("doc_id", F.col("kept").cast("string").alias("_cut"))
    text = F.coalesce("_cut", "text")
    columns = {"text": text} | ({"n_chars": F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(F.length("_cut").cast("long"))} if "n_chars" in docs.columns else {})
    return docs.join(cut, on="doc_id", how="left").withColumns(columns).select(docs.columns)
