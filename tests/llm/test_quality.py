"""Quality statistics against a plain version, and documents that have no source of their own kind beside them.

All texts are made up for these tests; some are deliberately broken.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from spendlens.llm.quality import judge_quality, text_statistics
from spendlens.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, scale double, distance string, text_id string"


def _ordinary(rng: random.Random, n: int) -> str:
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def _counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_a_plain_version(spark):
    rng = random.Random(2)
    texts = [
        None, "", " \n", "a b", "a b c a b c a b", "x\n x\nx\n\n\nx", "ü|漢 #$ # \x0b z", "a a a a a a", "one # two\r\none # two\r",
        *[" ".join(rng.choice("abc") for _ in range(rng.randint(1, 40))) for _ in range(40)], "w " * 20_000, _ordinary(rng, 5000),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in text_statistics(docs).collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == _counts(texts[r["doc_id"]] or ""), r["doc_id"]


def test_junk_alone_in_its_source_is_rejected_and_columns_may_clash(spark):
    rng = random.Random(8)
    rows = [(i, _ordinary(rng, 120), "en", f"site {i % 2}") for i in range(260)]
    junk = " ".join(rng.choice(["#$%", "||", "<>", "ab"]) + str(i) for i in range(120))
    rows += [(1000, junk, "en", "alone"), (1001, _ordinary(rng, 120), "en", None), (1002, junk, None, None), (1002, junk, None, None)]
    docs = spark.createDataFrame([(*r, 1.5, "old", "t") for r in rows], SCHEMA)
    out = judge_quality(docs).collect()
    kept = {r["doc_id"]: r["kept"] for r in out}
    assert len(out) == len(rows) and {r["scale"] for r in out} == {1.5} and {r["text_id"] for r in out} == {"t"}
    assert [kept[i] for i in (1000, 1001, 1002)] == [False, True, False]
    assert sum(not kept[i] for i in range(260)) <= 2


@pytest.mark.parametrize("n", [0, 3])
def test_few_documents(spark, n):
    rng = random.Random(9)
    rows = [(i, _ordinary(rng, 80), "en", "s", 0.0, "", "") for i in range(n)]
    assert [r["kept"] for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()] == [True] * n


def test_each_document_meets_one_table_in_a_refit(spark, monkeypatch):
    rng = random.Random(10)
    rows = [(i, _ordinary(rng, 80), "en", f"s{i % 2}", 0.0, "", "") for i in range(240)]
    joins, save = [], Scratch.save

    def counted(self, df, name):
        if name == "model":
            joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join Inner"))
        return save(self, df, name)

    monkeypatch.setattr(Scratch, "save", counted)
    judge_quality(spark.createDataFrame(rows, SCHEMA))
    assert len(joins) > 2 and max(joins) == 1
