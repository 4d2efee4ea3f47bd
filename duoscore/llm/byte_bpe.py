"""Byte-level BPE with a finite-state transducer, and a streaming decoder.

Merging pairs by rank gives the one sequence of tokens in which every two
neighbours would also be the encoding of their joined bytes. So a word can be read
from left to right: a hypothesis is the last finished token and the bytes read
since, and may finish a token only if it fits the one before. All hypotheses
together are one state of a transducer. What they agree on is emitted, which
happens after at most the longest token. States and their transitions are worked
out the first time they are met and looked up from then on.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import struct
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from duoscore.llm.storage import short_text_batches

#: Where texts are cut into words before encoding.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: States and words remembered per process.
HELD_STATES = 100_000
HELD_WORDS = 900_000
#: Ids decoded at once.
DECODED_IDS = 1 << 16
_SINGLE_SPACE = regex.compile(r"(?<=\S) (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


#: Finished tokens that are not certain yet, and the bytes read since.
Hypothesis = tuple[tuple[int, ...], bytes]
Merges = list[tuple[int, bytes, bytes]]
#: Above all ranks: the rank of a pair that is no token.
NEVER = 1 << 32


class Transducer:
    """Turns the bytes of one word into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.prefixes = {token[:n]: ranks.get(token[:n]) for token in ranks for n in range(1, len(token) + 1)}
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.built: dict[int | None, Merges | None] = {}
        # States are numbered as they are first met; once HELD_STATES are, others are worked out each time.
        self.states: list[tuple[Hypothesis, ...]] = [(((), b""),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def merges(self, token: int) -> Merges | None:
        """How merging builds a token from its bytes: joins the pair of lowest rank, leftmost first, until none is left.

        Each entry holds the rank of the next pair and the first and last part before
        it is joined; ``None`` if something else than the token is left.
        """
        word, entries = self.tokens[token], []
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            lowest = min(ranked)
            if lowest == NEVER:
                return None
            entries.append((lowest, parts[0], parts[-1]))
            at = ranked.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*entries, (NEVER, word, word)]

    def fits(self, before: int | None, token: int) -> bool:
        """Whether ``token`` can follow ``before``; at the start, whether merging makes it at all.

        Both tokens are built side by side. They fit unless the parts that meet between
        them are ever the next pair to join.
        """
        for one in (before, token):
            if one is not None and one not in self.built:
                self.built[one] = self.merges(one)
        left, right = self.built.get(before), self.built[token]
        known = right is not None
        if known and left is not None:
            i = j = 0
            while True:
                (left_rank, _, a), (right_rank, b, _) = left[i], right[j]
                between = self.ranks.get(a + b, NEVER)
                if between < left_rank and between <= right_rank and between != NEVER:
                    known = False
                    break
                if left_rank == right_rank == NEVER:
                    break
                if left_rank <= right_rank:
                    i += 1
                else:
                    j += 1
        self.pairs[before, token] = known
        return known

    def step(self, state: tuple[Hypothesis, ...], byte: bytes) -> tuple[tuple[Hypothesis, ...], tuple[int, ...]]:
        """The state after one more byte, and the tokens that have become certain."""
        after, pairs, prefixes = [], self.pairs, self.prefixes
        longest = 0
        for tokens, open_bytes in state:
            read = open_bytes + byte
            if read not in prefixes:
                continue
            after.append((tokens, read))
            token = prefixes[read]
            if token is not None:
                before = tokens[-1] if tokens else None
                fits = pairs.get((before, token))
                if self.fits(before, token) if fits is None else fits:
                    tokens = (*tokens, token)
                    after.append((tokens, b""))
            longest = max(longest, len(tokens))
        if longest < 2:
            return tuple(after), ()
        # All but the last common token is certain; the last one decides what may follow.
        # What the first and the last hypothesis in sorted order share, all share.
        first, last = min(after)[0], max(after)[0]
        common = 0
        for a, b in zip(first, last):
            if a != b:
                break
            common += 1
        if common < 2:
            return tuple(after), ()
        return tuple([(tokens[common - 1 :], read) for tokens, read in after]), first[: common - 1]

    def encode(self, word: bytes) -> list[int]:
        """The ids of one word; a word that is a token is that token."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        number: int | None = 0
        state, out = self.states[0], []
        for byte in word:
            move = None if number is None else self.moves.get(number << 8 | byte)
            if move:
                number, certain = move
                state = self.states[number]
            else:
                state, certain = self.step(state, bytes((byte,)))
                before, number = number, self.numbers.get(state)
                if number is None and len(self.states) < HELD_STATES:
                    number = self.numbers[state] = len(self.states)
                    self.states.append(state)
                if before is not None and number is not None:
                    self.moves[before << 8 | byte] = number, certain
            if certain:
                out += certain
        return out + list(next(tokens for tokens, read in state if not read))


class ByteBpe:
    """Encodes and decodes whole texts with the ranks of a file."""

    def __init__(self, path: str, split_pattern: str = SPLIT_PATTERN):
        self.transducer = Transducer(read_ranks(path))
        self.words = regex.compile(split_pattern).findall
        self.held: dict[str, bytes] = {}
        tokens = self.transducer.tokens
        self.bytes_of = [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    def _learn(self, chunk: str) -> bytes:
        """Ids of a word with what is attached to it; words are remembered on their own as well."""
        held = self.held
        if len(held) > HELD_WORDS:
            held.clear()
        for word in (words := self.words(chunk)):
            if word not in held:
                ids = self.transducer.encode(word.encode())
                held[word] = struct.pack(f"<{len(ids)}I", *ids)
        packed = b"".join([held[word] for word in words])
        if len(words) == 2:  # mostly a word and a punctuation mark, which come again
            held[chunk] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers. Single spaces between words always start a match."""
        first, *rest = _SINGLE_SPACE.split(text)
        held, learn = self.held, self._learn
        chunks = [first, *[" " + chunk for chunk in rest]]
        return b"".join([held.get(chunk) or learn(chunk) for chunk in chunks if chunk])

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes of some ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode_stream(self, parts: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text as far as it is complete after each part: a character cut between tokens waits for its rest."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for part in parts:
            yield decoder.decode(self.decode(part))
        yield decoder.decode(b"", final=True)


@cache
def byte_bpe(path: str) -> ByteBpe:
    """The encoder of a file, one per process."""
    return ByteBpe(path)


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256), one row per row of ``docs``.

    Each whole text is encoded without special tokens, and its ids are decoded as a
    stream; a NULL text counts as empty. The first digest is of the ids as
    little-endian unsigned 32-bit integers, the second of the decoded text in UTF-8.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. An empty table
    gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(ranks_path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                packed = bpe.encode(text.as_py() or "")
                ids = np.frombuffer(packed, "<u4")
                decoded = hashlib.sha256()
                for piece in bpe.decode_stream(ids[at : at + DECODED_IDS].tolist() for at in range(0, len(ids), DECODED_IDS)):
                    decoded.update(piece.encode())
                rows.append((len(ids), hashlib.sha256(packed).hexdigest(), decoded.hexdigest()))
            columns = list(zip(*rows)) or [()] * 3
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.string(), pa.string()])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    short_text_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
