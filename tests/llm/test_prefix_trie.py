"""The trie of conversations against one built from nested prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from duoscore.llm import prefix_trie


def by_brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for i in sorted(conversations):
        for depth in range(len(conversations[i]) + 1):
            members[tuple(conversations[i][:depth])].append(i)
    want = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(i) for i in own if len(conversations[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        want.add((own[0], len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return want


def made_up_conversations(n: int) -> dict[int, list[tuple[str, str]]]:
    """Invented chats that share their first turns, repeat others, or have no turns."""
    rnd = random.Random(n)
    turn = lambda: (rnd.choice(["user", "assistant", ""]), rnd.choice(["", "é", "hi", "hello there", "ok"]))
    chats: dict[int, list[tuple[str, str]]] = {}
    for i in rnd.sample(range(5000), n):
        start = rnd.choice(list(chats.values())) if chats and rnd.random() < 0.7 else []
        chats[i] = start[: rnd.randint(0, 12)] + [turn() for _ in range(rnd.randint(0, 6))]
    return chats


@pytest.mark.parametrize("n, cells, listed", [(1, 1 << 24, 9), (120, 1 << 24, 9), (120, 2, 1 << 16), (120, 256, 1)])
def test_nodes_match_those_of_all_prefixes(spark, monkeypatch, n, cells, listed):
    """Also where the sketch is so small that it proves little, and ids are listed in pieces."""
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    monkeypatch.setattr(prefix_trie, "LISTED", listed)
    chats = made_up_conversations(n)
    table = spark.createDataFrame([(i, t, 1, "own") for i, t in chats.items()], "conv_id long, turns array<struct<role:string,text:string>>, depth int, node string")
    got = prefix_trie.conversation_trie(table.repartition(3)).collect()
    want = by_brute_force(chats)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert prefix_trie.conversation_trie(table.limit(0)).count() == 0


def test_missing_values_count_as_empty(spark):
    kind = "conv_id long, turns array<struct<role:string,text:string>>"
    rows = [(1, [(None, None)]), (2, [("", "")]), (3, None), (4, [])]
    got = sorted(map(tuple, prefix_trie.conversation_trie(spark.createDataFrame(rows, kind)).collect()))
    assert got == sorted(by_brute_force({1: [("", "")], 2: [("", "")], 3: [], 4: []}))
