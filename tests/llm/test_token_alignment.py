"""Alignment of two tokenizers against a version that compares all tokens of a text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from test_documents import TEXTS
from tokenizers import Tokenizer

from duoscore.llm import token_alignment

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    at, found = 0, []
    for token in tokens:
        found.append((at, at := at + len(token)))
    return found


def by_brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    """(n_a, n_b, groups, linked pairs) of each text, every token of A held against every token of B."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    characters = token_alignment.byte_characters()
    found = {}
    for i, text in texts.items():
        found[i] = (0, 0, "", [])
        if not text:
            continue
        a = first.encode(" " + text, add_special_tokens=False)
        b = second.encode(text)
        tokens = [bytes(characters[c] for c in t) for t in a.tokens], [token_alignment.piece_bytes(second.id_to_piece(t)) for t in b]
        if any(b"".join(side) != f" {text}".encode() for side in tokens):
            continue
        a_spans, b_spans = map(spans, tokens)
        ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = []
        for start, end in zip([0, *ends], ends):
            inside = [[str(t) for t, (s, e) in zip(ids, of) if start <= s and e <= end] for ids, of in ((a.ids, a_spans), (b, b_spans))]
            groups.append("|".join(map(",".join, inside)))
        pairs = [(x, y) for x, (s, e) in zip(a.ids, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        found[i] = (len(a.ids), len(b), ";".join(groups), pairs)
    return found


def odd_texts() -> list[tuple[int, str | None]]:
    """Random mixes of white space, rare characters and parts of words, all made up."""
    rnd = random.Random(5)
    parts = ["th", "er", "ing", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "é", "é", "語", "😀", "'s", "12", "...", "\xa0", "　", "\x85", "\x1c", "<s>"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 30))) for _ in range(400)]
    return list(enumerate([*texts, "a ▁ b", "▁", "a▁b c", " ", "\n", " a", "\na", " \na", "a \nb", "a\n b", "<0x0A>"], 1000))


@pytest.mark.parametrize("held, links", [(token_alignment.HELD_WORDS, token_alignment.BLOCK_LINKS), (30, 500)])
def test_statistics_match_all_pairs_of_tokens(spark, monkeypatch, held, links):
    monkeypatch.setattr(token_alignment, "HELD_WORDS", held)
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", links)
    texts = dict([*((i, t) for i, t in TEXTS if len(t or "") < 3000), *odd_texts()])
    found = by_brute_force(texts)
    documents = Counter(pair for *_, pairs in found.values() for pair in set(pairs))
    highest = Counter()
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    want = set()
    for i, (n_a, n_b, groups, pairs) in found.items():
        counts = [documents[p] for p in pairs]
        n_best = sum(documents[p] == highest[p[0]] for p in pairs)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        want.add((i, n_a, n_b, len(groups.split(";")) if groups else 0, len(pairs), digest, n_best, sum(counts)))
    table = spark.createDataFrame([(i, t, "own", 1) for i, t in texts.items()], "doc_id long, text string, pair string, links int")
    got = token_alignment.alignment_statistics(table.repartition(3), *PATHS).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(texts)
    assert any(not w[1] and texts[w[0]] for w in want)
    groups = {r.doc_id: r.groups for r in token_alignment.aligned_groups(table, *PATHS).collect()}
    assert groups == {i: g for i, (_, _, g, _) in found.items()}
    assert token_alignment.alignment_statistics(table.limit(0), *PATHS).count() == 0
