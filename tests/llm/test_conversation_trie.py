"""The prefix trie against a plain dictionary of prefixes, on conversations made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from spendlens.llm import conversation_trie

SAID = ["hi", "hello there", "what is  new\n today", "", "ü 漢字", "a b c d e f"]


def _plain(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    summed = {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
        below = [summed[c] for c in children[p]]
        summed[p] = (sum(x[0] for x in below) or 1, own + sum(x[1] for x in below))
    return {
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *summed[p],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items()
    }


def _conversations() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(SAID))
    out = {i: [turn() for _ in range(rng.randint(0, 5))] for i in range(0, 400, 2)}
    shared = [("user", "the same opening every time")] * 3
    out |= {i: shared + [turn() for _ in range(rng.randint(0, 2))] for i in range(1, 300, 2)}
    out |= {250_000 + i: out[1] for i in range(60)}
    return out | {301: [("user", str(i)) for i in range(900)], 303: [("user", str(i)) for i in range(901)], 305: []}


@pytest.mark.parametrize("limit", [1_000_000, 300])
def test_nodes_match_a_dictionary_of_prefixes(spark, monkeypatch, limit):
    monkeypatch.setattr(conversation_trie, "CONTAINER_TURNS", limit)
    monkeypatch.setattr(conversation_trie, "LEVELS", 6)
    convs = _conversations()
    rows = [(c, i if i else None, r or None, t or None, i) for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    out = conversation_trie.prefix_trie(turns, ids)
    got = [tuple(r) for r in out.collect()]
    assert out.columns == conversation_trie.NODE and len(got) == len(set(got)) and set(got) == _plain(convs)


def test_repeated_turns_and_no_rows(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = _plain({1: [("user", "a")] * 2, 2: [("user", "a")]})
    assert {tuple(r) for r in conversation_trie.prefix_trie(turns).collect()} == want
    assert conversation_trie.prefix_trie(turns.limit(0)).collect() == []
