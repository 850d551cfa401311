"""Packed token sequences against exact answers and round trips, on rows made up for these tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm import packing
from spendlens.llm.scratch import Scratch

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "It's   two\t words\n\n", "a<|endoftext|>b", "  漢字  x\r\n", " " * 1_000_000, "word " * 5000,
    "z" * 50_000, "same text", "same text", *[f"number {i} " * (i % 90) for i in range(300)],
]


def _fewest(sizes: list[int], capacity: int) -> int:
    """The smallest number of sequences, by trying every place for every piece."""
    best = len(sizes)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for k in {r: k for k, r in enumerate(rooms) if r >= sizes[i]}.values():
            place(i + 1, [r - sizes[i] if j == k else r for j, r in enumerate(rooms)])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def test_bound_and_best_fit_enclose_the_exact_answer():
    rng = random.Random(5)
    for _ in range(150):
        sizes = sorted((rng.randint(1, rng.choice([10, 15, 20])) for _ in range(rng.randint(1, 9))), reverse=True)
        exact = _fewest(sizes, 20)
        placed, used = packing.best_fit_decreasing(np.array(sizes), 20)
        assert packing.fewest_sequences(*np.unique(sizes, return_counts=True), 20) <= exact <= used
        assert sorted(set(placed.tolist())) == list(range(used)) and np.bincount(placed, sizes).max() <= 20


def test_best_fit_places_like_the_plain_rule():
    rng = random.Random(6)
    for _ in range(50):
        sizes = [rng.randint(1, 64) for _ in range(200)]
        rooms: list[int] = []
        for size in sorted(sizes, reverse=True):
            fits = [r for r in rooms if r >= size]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else 64) - size)
        assert packing.best_fit_decreasing(np.array(sizes), 64)[1] == len(rooms)


def _check(rows, want: dict[int, list[int]], capacity: int) -> int:
    """Every document's pieces join to its ids, every sequence is gapless; the number of sequences."""
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == want.keys()
    for i, ids in want.items():
        at = 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            raw = np.array(ids[at : at + r["length"]], "<u4").tobytes()
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, at, zlib.crc32(raw)) and (k == 0 or r["length"] == capacity)
            at += r["length"]
        assert at == len(ids)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
    return len(sequences)


def test_documents_are_packed_whole(spark):
    rows = [(i, t, 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(5)
    plain = Tokenizer.from_file(VOCABULARY)
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    used = _check(packing.pack_documents(docs, VOCABULARY).collect(), want, 1024)
    assert used == -(-sum(len(x) for x in want.values()) // 1024)


def test_rows_without_a_key_of_their_own(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c"), (1, "c"), (1, None)], "doc_id long, text string")
    out = packing.pack_documents(docs, VOCABULARY).collect()
    assert [r["length"] for r in sorted(out, key=lambda r: r["length"])] == [1, 2, 2, 3, 3]
    assert {r["sequence_id"] for r in out} == {0} and len({r["offset"] for r in out}) == 5
    assert packing.pack_documents(docs.limit(0), VOCABULARY).collect() == []


@pytest.mark.parametrize("lengths", [(1, 63), (17, 40), (33, 63)])
def test_groups_exchange_until_little_is_left_open(spark, monkeypatch, lengths):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    rng = random.Random(7)
    rows = [(i, 0, 0, rng.randint(*lengths), i) for i in range(1500)] + [(2000 + i, 0, 0, 64, i) for i in range(20)]
    scratch = Scratch(spark, "packing-test")
    pieces = scratch.save(spark.createDataFrame(rows, packing.PIECES), "pieces")
    out = packing.pack_pieces(pieces, 64, scratch).collect()
    assert sorted((r["doc_id"], r["length"]) for r in out) == sorted((r[0], r[3]) for r in rows)
    filled = defaultdict(int)
    for r in out:
        filled[r["sequence_id"]] += r["length"]
    alone = packing.best_fit_decreasing(np.array([r[3] for r in rows]), 64)[1]
    assert max(filled.values()) <= 64 and len(filled) <= alone + 15  # one for each of the first groups at most
