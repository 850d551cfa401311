"""Licence notices as people write them, and alignment against a plain version. All texts are made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

from spendlens.llm import licenses

SAID = {
    "Licensed under the terms of the MIT license": "MIT",
    "licensed under the terms of the GNU General Public License version 3": "GPL-3.0",
    "released under the terms of the Apache License 2.0": "Apache-2.0",
    "available under the Apache-2.0 license": "Apache-2.0",
    "This project is MIT licensed": "MIT",
    "released under the GNU GPL v3": "GPL-3.0",
    "\nMIT License\n": "MIT",
    "Licensed under the terms and conditions of the BSD 3-Clause License": "BSD-3-Clause",
    "licensed under the River License": None,
    "this house is river licensed": None,
    "the MIT river license": None,
    "unlike the MIT License it allows": None,
    "under the terms of the agreement": None,
}


def test_everyday_notices_are_found_and_near_misses_are_not(spark):
    rows = [(i, f"stone river {t} and the light") for i, t in enumerate(SAID)]
    rows += [(100, "MIT License"), (100, "MIT License"), (101, "word " * 100_000 + "\nMIT License")]
    found = defaultdict(list)
    for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["doc_id"]].append(r["license"])
    assert {t: found[i] for i, t in enumerate(SAID)} == {t: [x] if x else [] for t, x in SAID.items()}
    assert found[100] == ["MIT", "MIT"] and found[101] == ["MIT"]


def _longest_common(a: list[int], b: list[int]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def test_alignment_rises_and_is_longest_where_words_are_unique():
    rng = random.Random(1)
    for _ in range(300):
        unique = rng.random() < 0.5
        draw = lambda: rng.sample(range(12), rng.randint(0, 12)) if unique else [rng.randrange(6) for _ in range(rng.randint(0, 15))]
        a, b = draw(), draw()
        pairs = licenses.align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        if unique:
            assert len(pairs) == _longest_common(a, b)
