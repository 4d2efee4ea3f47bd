"""Alignment of two tokenizers' tokens over the same texts, with corpus-wide counts of linked ids.

All tokens of both tokenizers are intervals of bytes. Sorted by start, with the
running maximum of their ends, they fall into groups: a new group begins where a
start reaches that maximum, which is where tokens of both sides end. Tokens of
different sides whose bytes overlap are linked.

Both tokenizers treat words apart from each other, so each distinct word is
aligned once per process, many in one pass, and looked up after that.

How many documents link a pair of ids needs the whole corpus. Tasks gather their
documents in blocks of bounded size, number the pairs in a block, and keep each
document as numbers. Spark then counts the pairs of all blocks and brings the
counts back to the blocks, so what is shuffled are pairs per block, not links.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duoscore.llm.storage import short_text_batches, stored

#: Words remembered per process, some 400 bytes each. Beyond that the older half goes.
HELD_WORDS = 600_000
#: Distinct links of documents in a block, 8 bytes each. One document is never split.
BLOCK_LINKS = 1 << 22
#: Single spaces and line ends between other characters, where both tokenizers start a new token.
_BORDER = re.compile(r"(?<=\S)(?=[ \n]\S)")


class Aligned(NamedTuple):
    """A text's tokens: ``groups`` as 'a1,a2|b1;' each, ``links`` as packed 64-bit pairs of ids."""

    links: bytes
    groups: str
    n_a: int
    n_b: int


#: Texts whose tokens don't give their bytes back, and those without tokens.
NONE = Aligned(b"", "", 0, 0)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    """The bytes of a piece: '▁' is a space, '<0xHH>' a byte."""
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Aligner:
    """Aligns a byte-level BPE file (A) with a sentencepiece model (B), both over a space and the text."""

    def __init__(self, a_path: str, b_path: str):
        self.a = Tokenizer.from_file(a_path)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=b_path)
        of = byte_characters()
        tokens = {i: bytes(of[c] for c in token if c in of) for token, i in self.a.get_vocab().items()}
        self.bytes_of = (
            [tokens.get(i, b"") for i in range(max(tokens) + 1)],
            [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())],
        )
        self.sizes = [np.array([len(t) for t in side]) for side in self.bytes_of]
        self.held: dict[str, Aligned | None] = {}
        self.held_pieces: dict[str, Aligned] = {}

    def ids(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of a text that starts with a space or a line end, on both sides."""
        a = self.a.encode(text, add_special_tokens=False).ids
        # The model puts a space before every text.
        return a, self.b.encode(text[1:]) if text[0] == " " else self.b.encode(text)[1:]

    def align(self, pieces: list[str]) -> list[Aligned]:
        """Aligns pieces of text in one pass; together they must have token borders between them."""
        text = "".join(pieces)
        ids = self.ids(text)
        if any(b"".join(map(of.__getitem__, side)) != text.encode() for of, side in zip(self.bytes_of, ids)):
            return [NONE] if len(pieces) == 1 else [self.align([piece])[0] for piece in pieces]
        a, b = (np.array(side, np.int64) for side in ids)
        a_end, b_end = (np.cumsum(sizes[side]) for sizes, side in zip(self.sizes, (a, b)))
        a_start, b_start = a_end - self.sizes[0][a], b_end - self.sizes[1][b]

        start, end = np.concatenate((a_start, b_start)), np.concatenate((a_end, b_end))
        order = np.lexsort((end, start))
        start, reached = start[order], np.maximum.accumulate(end[order])
        begins = start[np.concatenate(([True], start[1:] >= reached[:-1]))]

        lowest, beyond = np.searchsorted(b_end, a_start, "right"), np.searchsorted(b_start, a_end, "left")
        each = beyond - lowest
        one = np.repeat(np.arange(len(a)), each)
        other = np.arange(len(one)) - np.repeat(np.cumsum(each) - each - lowest, each)
        links = (a[one] << 32 | b[other]).astype("<i8").tobytes()

        names = [list(map(str, side)) for side in ids]
        cuts = [[*np.searchsorted(starts, begins).tolist(), len(starts)] for starts in (a_start, b_start)]
        groups = [
            f"{','.join(names[0][i:j])}|{','.join(names[1][k:m])};"
            for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])
        ]
        edges = np.cumsum([0, *[len(piece.encode()) for piece in pieces]])
        bounds = [np.searchsorted(x, edges).tolist() for x in (a_start[one], begins, a_start, b_start)]
        return [
            Aligned(links[8 * l0 : 8 * l1], "".join(groups[g0:g1]), a1 - a0, b1 - b0)
            for (l0, l1), (g0, g1), (a0, a1), (b0, b1) in zip(*(zip(x, x[1:]) for x in bounds))
        ]

    def _learn(self, words: list[str]) -> None:
        """Remembers words as they stand after a space or, with a line end before them, after that."""
        if len(self.held) > HELD_WORDS:
            self.held = dict(islice(self.held.items(), HELD_WORDS // 2, None))
        plain = []
        for word in dict.fromkeys(w for w in words if w not in self.held):
            inner = word[word[:1] == "\n" :]
            if not inner or inner[0].isspace() or inner[-1].isspace():
                self.held[word] = None  # part of a longer run of white space
            else:
                plain.append(word)
        if plain:
            self.held |= zip(plain, self.align([w if w[0] == "\n" else " " + w for w in plain]))

    def _words(self, text: str) -> list[Aligned] | None:
        """The alignments of all words, or ``None`` if the text has runs of white space."""
        words = text.replace("\n", " \n").split(" ")
        try:
            found = list(map(self.held.__getitem__, words))
        except KeyError:
            self._learn(words)
            found = list(map(self.held.__getitem__, words))
        return None if None in found else found

    def _pieces(self, text: str) -> list[Aligned]:
        pieces = _BORDER.split(" " + text)
        if len(self.held_pieces) > HELD_WORDS // 4:
            self.held_pieces.clear()
        held, plain = self.held_pieces, []
        for piece in dict.fromkeys(p for p in pieces if p not in held):
            if piece[1:2].isspace() or piece[-1].isspace():
                held[piece] = self.align([piece])[0]
            else:
                plain.append(piece)
        if plain:
            held |= zip(plain, self.align(plain))
        return [held[p] for p in pieces]

    def text(self, text: str | None) -> Aligned:
        """The alignment of a whole text; ``NONE`` if NULL, empty, or not given back by either side."""
        if not text:
            return NONE
        links, groups, n_a, n_b = zip(*(self._words(text) or self._pieces(text)))
        return NONE if 0 in n_a else Aligned(b"".join(links), "".join(groups), sum(n_a), sum(n_b))


@cache
def aligner(a_path: str, b_path: str) -> Aligner:
    """The aligner of two files, one per process."""
    return Aligner(a_path, b_path)


def aligned_groups(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """(doc_id, groups): each text's groups as 'a1,a2|b1;a3|b2,b3', ids of A before those of B.

    Texts that are NULL, empty or not given back by a tokenizer have an empty string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path).text
        for batch in batches:
            groups = pa.array([align(text.as_py()).groups[:-1] for text in batch["text"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], groups], names=["doc_id", "groups"])

    short_text_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, groups string")


# ---------------------------------------------------------------- corpus-wide counts

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: A row is a document of a block with its ``links``, or a pair of ids in a block with its ``slot`` and ``docs``.
BLOCKS = f"block long, {_DOCUMENT}, links binary, slot int, pair long, docs int"


def _packed(slots: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending numbers and how often each occurs, small after compression."""
    steps = np.diff(slots, prepend=0)
    planes = np.concatenate((steps, times)).astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    steps, times = np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64).reshape(2, -1)
    return np.cumsum(steps), times


def blocks(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Every document, and the pairs of ids linked in each block of documents, as ``BLOCKS``."""
    kinds = [f.split() for f in BLOCKS.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, types[kind]) for name, kind in kinds])

    def rows(columns: dict, n: int) -> pa.RecordBatch:
        arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    def closed(block: int, held: list[tuple], links: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        pairs, slots, docs_with = np.unique(np.concatenate([x for x, _ in links]), return_inverse=True, return_counts=True)
        ends = np.cumsum([len(x) for x, _ in links])[:-1]
        packed = [_packed(own, times) for own, (_, times) in zip(np.split(slots, ends), links)]
        names = [name for name, _ in kinds[1:7]]
        for at in range(0, len(held), 2000):
            part = held[at : at + 2000]
            yield rows({"block": [block] * len(part), "links": packed[at : at + 2000]} | dict(zip(names, zip(*part))), len(part))
        for at in range(0, len(pairs), 1 << 17):
            part = pairs[at : at + (1 << 17)]
            numbers = {"slot": np.arange(at, at + len(part)), "pair": part, "docs": docs_with[at : at + len(part)]}
            yield rows({"block": np.full(len(part), block)} | numbers, len(part))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(a_path, b_path).text
        block, size, held, links = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = align(text.as_py())
                digest = hashlib.sha256(found.groups[:-1].encode()).hexdigest() if found.groups else ""
                n_links = len(found.links) // 8
                held.append((doc_id, found.n_a, found.n_b, found.groups.count(";"), n_links, digest))
                links.append(np.unique(np.frombuffer(found.links, "<i8"), return_counts=True))
                size += len(links[-1][0])
                if size >= BLOCK_LINKS:
                    yield from closed(block, held, links)
                    block, size, held, links = block + 1, 0, [], []
        if held:
            yield from closed(block, held, links)

    short_text_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(run, BLOCKS)


def _scored(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over the links of each document of a block, from the counts of the block's pairs."""
    counts, best = np.zeros((2, pairs.num_rows), np.int64)
    slots = pairs["slot"].to_numpy()
    counts[slots], best[slots] = pairs["count"].to_numpy(), pairs["best"].to_numpy()
    sums = []
    for packed in documents["links"]:
        own, times = _unpacked(packed.as_py())
        sums.append((int(times @ best[own]), int(times @ counts[own])))
    n_best, count_sum = zip(*sums)
    kept = documents.select([f.split()[0] for f in _DOCUMENT.split(", ")])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))


def alignment_statistics(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum), one row per row of ``docs``.

    The count of a pair of ids is the number of documents that link it. ``count_sum``
    adds the counts of a document's links, repeated ones included; ``n_best`` counts the
    links whose pair has the highest count of its A id, ties included. ``groups_sha256``
    is the digest of what :func:`aligned_groups` gives. Texts without tokens have zeros
    and an empty string: those that are NULL or empty, or that a tokenizer doesn't give
    back byte by byte. ``docs`` has ``doc_id`` (unique) and ``text``; other columns are
    ignored. An empty table gives an empty result.
    """
    held = stored(blocks(docs, a_path, b_path), "alignments")
    pairs = held.where(F.col("pair").isNotNull()).select("block", "slot", "pair", "docs")
    counts = pairs.groupBy("pair").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = counts.join(highest, on="a").select("pair", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    scored = pairs.join(known, on="pair").select("block", "slot", "count", "best")
    documents = held.where(F.col("links").isNotNull()).select(
        F.col("block").alias("of_block"), *[f.split()[0] for f in _DOCUMENT.split(", ")], "links"
    )
    return documents.groupBy("of_block").cogroup(scored.groupBy("block")).applyInArrow(
        _scored, f"{_DOCUMENT}, n_best long, count_sum long"
    )
