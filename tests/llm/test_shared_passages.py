"""Removal of shared passages against a version that looks at every window of words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from test_documents import TEXTS

from duoscore.llm import shared_passages


def by_brute_force(texts: dict[int, str | None], window: int) -> set[tuple]:
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    want = set()
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - window + 1):
            if first[tuple(own[at : at + window])] < i:
                gone |= set(range(at, at + window))
        kept = b" ".join([w for at, w in enumerate(own) if at not in gone]).decode()
        starts = tuple(at for at in sorted(gone) if at - 1 not in gone)
        want.add((i, len(own), len(gone), starts, kept))
    return want


def made_up_passages(window: int) -> dict[int, str]:
    """Documents from few words that share passages in part, at borders, and with themselves; all invented."""
    rnd = random.Random(window)
    prose = lambda n, words="abcdefg": rnd.choices(words, k=n)
    common = [prose(rnd.randint(window - 1, 4 * window)) for _ in range(8)]
    texts = {}
    for i in range(150):
        parts = []
        for _ in range(rnd.randint(0, 5)):
            passage = rnd.choice(common)
            a, b = sorted(rnd.choices(range(len(passage) + 1), k=2))
            parts += prose(rnd.randint(0, 9), "uvwxyz") + rnd.choice([passage, passage[a:b]])
        texts[i * 7 % 1000] = rnd.choice([" ", "  ", "\n", "\t"]).join(parts)
    return texts


@pytest.mark.parametrize("window", [1, 2, 5, 13])
def test_matches_a_look_at_every_window(spark, window):
    texts = made_up_passages(window) | {2000 + i: t for i, t in TEXTS}
    table = spark.createDataFrame([(i, t, 1, "own") for i, t in texts.items()], "doc_id long, text string, first int, seed string")
    got = shared_passages.remove_shared_passages(table.repartition(4), window).collect()
    assert {(*r[:3], tuple(x.start for x in r.repeats), r.kept) for r in got} == by_brute_force(texts, window)
    assert len(got) == len(texts) and all(sum(x.end - x.start for x in r.repeats) == r.n_removed for r in got)
    assert shared_passages.remove_shared_passages(table.limit(0), window).count() == 0


def test_long_texts_across_block_borders(spark, monkeypatch):
    monkeypatch.setattr(shared_passages, "WINDOWS", 300)
    rnd = random.Random(1)
    prose = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 9))) for _ in range(n))
    passage, long_word = prose(40), "x" * (2 * shared_passages.BLOCK)
    texts = {
        1: prose(70_000), 2: f"{prose(60_000)} {passage} {prose(9)}", 3: f"{passage} {long_word} {passage}",
        4: f"{long_word} {prose(50)}", 5: f"{prose(3)} {long_word}y {passage[: len(passage) // 2]}",
    }
    got = shared_passages.remove_shared_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(*r[:3], tuple(x.start for x in r.repeats), r.kept) for r in got} == by_brute_force(texts, 13)
    assert {r.doc_id: r.n_removed for r in got if r.doc_id < 5} == {1: 0, 2: 0, 3: 80, 4: 0}


def test_word_hashes_depend_on_the_word_alone(monkeypatch):
    words = [f"{i % 50}é" for i in range(500)]
    text = " ".join(words).encode()
    whole = shared_passages.word_hashes(text)
    monkeypatch.setattr(shared_passages, "BLOCK", 40)
    assert np.array_equal(shared_passages.word_hashes(text), whole) and len(set(whole.tolist())) == 50
    assert len(shared_passages.word_hashes(b"")) == len(shared_passages.word_hashes(b" \t\n\x0b\x0c\r")) == 0
