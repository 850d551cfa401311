"""Rearranged texts against a plain version of the rule, on rows made up for these tests."""

from __future__ import annotations

import hashlib

from spendlens.llm.fill_middle import fill_in_middle, original_text

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "a\nb\nc", "a\nb\nc\n", " $1 \\ tail\n<\n<S\nP>\n", "with <M> inside\nb", "\r\nü漢😀\x0b\n" * 3,
    "same\ntext\ntwice", "same\ntext\ntwice", "x" * 300_000 + "\n" + "y" * 200_000, "ab\n" * 60_000, "\n" * 50_000 + "end",
]


def _plain(i: int | None, text: str, share: int = 100) -> tuple:
    parts = text.split("\n")
    units = [p + "\n" for p in parts[:-1]] + ([parts[-1]] if parts[-1] else [])
    digest = hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= share:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_parts_are_cut_between_lines_and_come_back(spark):
    rows = [(i, t, "old") for i, t in enumerate(TEXTS * 3)] + [(None, "no\nid\nhere", "old"), (3, "other\ntext", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    for share in (100, 50):
        made = fill_in_middle(docs, rearranged_percent=share)
        out = made.withColumn("back", original_text("text", "form")).collect()
        assert made.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars"]
        got = sorted(map(repr, ((r["doc_id"], r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"]) for r in out)))
        assert got == sorted(repr((i, *_plain(i, t or "", share))) for i, t, _ in rows)
        assert sorted(r["back"] for r in out) == sorted(t or "" for _, t, _ in rows)


def test_other_units_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "one two  three four") for i in range(20)], "doc_id long, text string")
    out = fill_in_middle(docs, unit=r"\S++\s*+").withColumn("back", original_text("text", "form")).collect()
    assert {r["n_units"] for r in out} == {4} and {r["back"] for r in out} == {"one two  three four"}
    assert {r["prefix_chars"] for r in out} <= {0, 4, 9, 15, 19}
    assert fill_in_middle(docs.limit(0)).collect() == []
