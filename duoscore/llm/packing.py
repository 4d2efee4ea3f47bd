"""Packing of documents into sequences of a fixed number of tokens, with little room left.

Lengths are whole numbers up to the sequence length, so what to pack is a table
of counts per length, however many documents there are. The packing is planned
on that table by a linear grouping scheme:

1. large lengths are sorted and cut into groups of equal size, and each group is
   rounded up to its largest length;
2. sequences are composed of these few sizes, the largest size first with the
   best filling of the rest, each composition as often as the counts allow;
3. the documents of each group take the places of its rounded length;
4. small lengths go where the least room is left that holds them.

Where treating every length as small, which is plain best-fit by descending
length, needs fewer sequences, that plan is taken instead. The plan says which ranks within a length go to which sequences. Spark numbers
the pieces of each length and looks their places up.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duoscore.llm.storage import short_text_batches, stored
from duoscore.llm.tokens import encoder

#: Rounded sizes of large lengths.
SIZE_GROUPS = 512
#: Lengths up to this share of a sequence are small.
SMALL_SHARE = 8
#: Pieces of one length that are numbered together, on average.
PART_ROWS = 1 << 17


class Placement(NamedTuple):
    """``items`` pieces of one length, from rank ``first``, put ``each`` to a sequence from ``sequence`` on."""

    length: int
    first: int
    items: int
    sequence: int
    each: int
    offset: int


def _best_filling(room: int, counts: dict[int, int]) -> list[int]:
    """Sizes out of ``counts`` whose sum comes closest to ``room``, larger ones preferred."""
    reached: dict[int, tuple[int, ...]] = {0: ()}
    for size in sorted((s for s, n in counts.items() if n and s <= room), reverse=True):
        for total, used in list(reached.items()):
            for _ in range(min(counts[size], (room - total) // size)):
                total, used = total + size, (*used, size)
                reached.setdefault(total, used)
        if room in reached:
            break
    return list(reached[max(reached)])


def _take(members: list[list[int]], items: int) -> list[tuple[int, int]]:
    """Takes ``items`` off the end of a list of (length, count), as such a list."""
    taken = []
    while items:
        length, count = members[-1]
        part = min(items, count)
        taken.append((length, part))
        members[-1][1] -= part
        items -= part
        if part == count:
            members.pop()
    return taken


def plan(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Places for ``counts`` pieces of each length in sequences of ``capacity``, as few as the better way needs.

    The number of placements depends on ``capacity``, not on the number of pieces.
    """
    ways = [_plan(counts, capacity, small) for small in (capacity // SMALL_SHARE, capacity - 1)]
    return min(ways, key=lambda placed: max((p.sequence + -(-p.items // p.each) for p in placed), default=0))


def _plan(counts: dict[int, int], capacity: int, small: int) -> list[Placement]:
    """Places by the grouping scheme; lengths up to ``small`` go by best fit alone."""
    taken = dict.fromkeys(counts, 0)
    placed: list[Placement] = []
    sequences = 0

    def put(length: int, items: int, sequence: int, each: int, offset: int) -> None:
        placed.append(Placement(length, taken[length], items, sequence, each, offset))
        taken[length] += items

    large = sorted((n for n in counts if n > small), reverse=True)
    share = max(1, -(-sum(counts[n] for n in large if n < capacity) // SIZE_GROUPS))
    groups: dict[int, list[list[int]]] = {}  # rounded length: [length, count] of its members
    top = room = 0
    for length in large:
        left = counts[length]
        if length == capacity:
            put(length, left, sequences, 1, 0)
            sequences, left = sequences + left, 0
        while left:
            if not room:
                top, room = length, share
            part = min(left, room)
            members = groups.setdefault(top, [])
            if members and members[-1][0] == length:
                members[-1][1] += part
            else:
                members.append([length, part])
            left, room = left - part, room - part

    sizes = {size: sum(n for _, n in members) for size, members in groups.items()}
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, sequences)
    for size in sorted(sizes, reverse=True):
        while sizes[size]:
            sizes[size] -= 1
            chosen = [size, *_best_filling(capacity - size, sizes)]
            sizes[size] += 1
            times = min(sizes[s] // chosen.count(s) for s in set(chosen))
            for s in chosen:
                sizes[s] -= times
            slots = [_take(groups[s], times) for s in chosen]
            while times:  # runs of sequences whose places hold the same lengths
                run, offset = min(slot[-1][1] for slot in slots), 0
                for slot in slots:
                    length, left = slot.pop()
                    put(length, run, sequences, 1, offset)
                    offset += length
                    if left > run:
                        slot.append((length, left - run))
                open_runs.setdefault(capacity - offset, []).append((sequences, run))
                sequences, times = sequences + run, times - run

    open_runs.pop(0, None)
    rooms = sorted(open_runs)
    for length in sorted((n for n in counts if n <= small), reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fresh = -(-left // (capacity // length))
                open_runs.setdefault(capacity, []).append((sequences, fresh))
                rooms.append(capacity)
                sequences += fresh
            room = rooms[at]
            start, run = open_runs[room].pop()
            each = min(room // length, left)
            used = min(run, left // each)
            put(length, used * each, start, each, capacity - room)
            left -= used * each
            if used < run:
                open_runs[room].append((start + used, run - used))
            if not open_runs[room]:
                del open_runs[room]
                rooms.pop(at)
            rest = room - each * length
            if rest:
                if rest not in open_runs:
                    bisect.insort(rooms, rest)
                open_runs.setdefault(rest, []).append((start, used))
    return placed


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every text with ``end_id`` at its end.

    Only texts over ``capacity`` tokens are cut; their first piece takes the rest.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        for batch in batches:
            rows = []
            encoded = words.encode_all(text.as_py() or "" for text in batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids += end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(memoryview(ids)[4 * start : 4 * stop])))
                    start, stop = stop, stop + capacity
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    short_text_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def ranked(rows: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``rows`` with ``rank``, numbering the rows of each length from 0; ``counts`` has how many there are.

    Each length is numbered in parts of bounded size that follow each other, so a length
    with a large share of the rows is no single task.
    """
    several = {n: -(-count // PART_ROWS) for n, count in counts.items() if count > PART_ROWS}
    parts = F.lit(1)
    if several:
        parts = F.coalesce(F.create_map(*[F.lit(x) for pair in several.items() for x in pair])[F.col("length")], parts)
    parted = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), parts))
    sizes = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("length", "part", F.coalesce(before, F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    return (
        parted.withColumn("within", within)
        .join(bases, on=["length", "part"])
        .withColumn("rank", F.col("base") + F.col("within"))
        .drop("part", "within", "base")
    )


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    Every text is encoded whole and closed by ``end_id``; a NULL text counts as
    empty, so it is a piece of one token. Pieces lie in their sequence without gaps
    from offset 0. ``docs`` has ``doc_id`` (unique) and ``text``; other columns are
    ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = stored(pieces(docs, tokenizer_path, end_id, capacity), "pieces")
    counts = {r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = "length long, first long, items long, sequence long, each long, base long"
    places = spark.createDataFrame([tuple(p) for p in plan(counts, capacity)], schema)
    item = F.col("rank") - F.col("first")
    return (
        ranked(rows, counts)
        .withColumnRenamed("length", "size")
        # The plan's size depends on the capacity alone.
        .join(F.broadcast(places), (F.col("size") == F.col("length")) & item.between(0, F.col("items") - 1))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("sequence") + F.floor(item / F.col("each"))).alias("sequence_id"),
            (F.col("base") + item % F.col("each") * F.col("length")).alias("offset"),
        )
    )
