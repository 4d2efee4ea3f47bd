"""Token ids of whole texts with a tokenizer file, word by word.

A tokenizer treats words apart from each other. Texts are split at single spaces
between other characters, where the tokenizers used here never join two words, and
each distinct word is looked up once for many texts. Words are put together from
pieces, such as a run of letters and the punctuation after it, and each distinct
piece is encoded once per process.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Pieces of words remembered per process, some 100 bytes each. Beyond that the older half goes.
HELD_WORDS = 1_000_000
#: Characters of texts encoded together; one longer text is encoded alone.
BLOCK_CHARS = 1 << 21
#: New pieces encoded in one call.
CALL_PIECES = 30
#: A character whose token ends each piece when many are encoded at once.
_MARK = "\x00"
_SINGLE_SPACE = re.compile(r" (?=\S)(?<=\S )")
_SPACES = re.compile(r"\s\s|\s\Z")
_LETTERS = "0-9A-Za-zÀ-ÖØ-öø-įı-ɏЀ-я"  # no İ: its lower case ends in a combining dot
_SIGNS = r"!-&(-/:-@\[-`{-~"  # no apostrophe: it can belong to the letters after it
#: Letters before an ASCII character, signs before letters or signs, else all that is left.
_PIECE = re.compile(rf" ?[{_LETTERS}]++(?![^\x00-\x7f])| ?[{_SIGNS}]++\n?(?= ?[{_LETTERS}{_SIGNS}]|\Z)|(?s:.+)")
#: Beginnings that no tokenizer used here joins to a mark before them.
_APART = re.compile(rf"[{_LETTERS}]| \S")


class WordEncoder:
    """Encodes texts as unsigned 32-bit little-endian ids, special tokens being plain text.

    ``path`` names a tokenizer file whose words carry their leading space or drop
    white space, as byte-level and word-end BPE vocabularies do.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.held: dict[str, bytes] = {}
        self.mark = self._ids(f" {_MARK}")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, pieces: list[str]) -> None:
        """Encodes new pieces, most of them many at a time with a mark after each."""
        plain = []
        for piece in pieces:
            if _APART.match(piece) and not piece[-1].isspace() and _MARK not in piece:
                plain.append(piece)
            else:
                self.held[piece] = self._ids(piece).tobytes()
        for at in range(0, len(plain), CALL_PIECES):
            together = plain[at : at + CALL_PIECES]
            ids = self._ids(f" {_MARK}".join([*together, ""]))
            packed = ids.tobytes()
            ends = (np.flatnonzero(ids == self.mark[-1]) + 1) * 4
            start = 0
            for piece, end in zip(together, ends.tolist()):
                self.held[piece] = packed[start : end - self.mark.nbytes]
                start = end

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, given with the space before it."""
        if len(self.held) > HELD_WORDS:
            self.held = dict(islice(self.held.items(), HELD_WORDS // 2, None))
        found = list(map(self.held.get, words))
        cut = [(i, _PIECE.findall(words[i])) for i, ids in enumerate(found) if ids is None]
        self._learn(list({piece for _, pieces in cut for piece in pieces if piece not in self.held}))
        for i, pieces in cut:
            found[i] = b"".join(map(self.held.__getitem__, pieces))
        return found

    def _block(self, texts: list[str]) -> Iterator[bytes]:
        words, counts = [], []
        for text in texts:
            first, *rest = _SINGLE_SPACE.split(text) if _SPACES.search(text) else text.split(" ")
            words += rest
            counts.append((first, len(rest)))
        distinct = pa.array(words, pa.string()).dictionary_encode()
        encoded = self._words([f" {w}" for w in distinct.dictionary.to_numpy(zero_copy_only=False)])
        firsts = self._words([first for first, _ in counts])
        places, at = distinct.indices.to_numpy(), 0
        for first, (_, n) in zip(firsts, counts):
            yield first + b"".join(map(encoded.__getitem__, places[at : at + n].tolist()))
            at += n

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each whole text, in the order of ``texts``."""
        block, size = [], 0
        for text in texts:
            if block and size + len(text) > BLOCK_CHARS:
                yield from self._block(block)
                block, size = [], 0
            block.append(text)
            size += len(text)
        yield from self._block(block)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return next(self.encode_all([text]))


@cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a file, one per process."""
    return WordEncoder(path)
