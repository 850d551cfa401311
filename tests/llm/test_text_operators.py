"""Text operators against plain versions of their rules, on rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens.llm import (
    decontaminate, language_model, licenses, line_dedup, ngram_join, personal_data, quality, repeated_passages,
    sentence_pieces, token_files,
)
from spendlens.llm.scratch import Scratch

WORDS = "the of and river stone light under green paper window seven market quiet engine Über naïve 漢字".split()


def _prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


BASE = _prose(150, 1)
TEXTS = [
    None, "", " \n\t", "one two three", "one two three", BASE, BASE, BASE.replace("river", "lake", 1), BASE + " at the end",
    "Shared line of some length\nown line number one\nshort", "  shared LINE of some length \nshort\n\n", _prose(90, 2) + "\n" + BASE[:700],
    "é" * 900, "ab" * 500, _prose(3000, 3),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids from 1; ``row`` and ``n_lines`` clash with names that operators use."""
    rows = [(i, t, None if i % 5 == 0 else "en", f"s{i % 2}", i) for i, t in enumerate(TEXTS, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines int")


def _folded(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()]


def test_line_dedup(docs):
    key = lambda x: x.encode().strip(b" \t\n\x0b\f\r").lower().decode()
    holders = defaultdict(set)
    for i, t in enumerate(TEXTS, 1):
        for x in (t or "").split("\n"):
            holders[key(x)].add(i)
    out = line_dedup.drop_repeated_lines(docs).collect()
    assert len(out) == len(TEXTS)
    for r in out:
        lines = (TEXTS[r["doc_id"] - 1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r["doc_id"]]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_ngram_join_gives_the_components_of_all_links(docs):
    sets = []
    for t in TEXTS:
        w = _folded(t)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(1, len(TEXTS) + 1))
    for _ in label:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    for r in ngram_join.link_similar(docs).collect():
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"] - 1]), label[r["doc_id"] - 1])


def test_rows_with_one_id_keep_the_links_of_each_text(spark):
    a, b = _prose(150, 21), _prose(150, 22)
    rows = [(1, a), (1, b), (2, a + " end"), (3, b + " end"), (4, _prose(150, 23))]
    out = ngram_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in out) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_blocks_of_a_cluster_find_the_links_between_them():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 200).astype(np.uint64)
    sets = [np.unique(np.append(base[rng.random(200) < 0.97], rng.integers(0, 2**63, 3).astype(np.uint64))) for _ in range(80)]
    links = ngram_join.link_sets(sets, list(range(40)))
    assert links and all(a < 40 <= b for a, b in links)
    assert len({x for link in links for x in link}) == 80


def test_repeated_passages_removes_every_repeated_byte(docs, monkeypatch):
    raw = [(t or "").encode() for t in TEXTS]
    seen = Counter(b[i:i + 400] for b in raw for i in range(len(b) - 399))
    for frequent in (300, 1):  # compared by suffixes, then counted by hash
        monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
        for r in repeated_passages.remove_repeats(docs).collect():
            b = raw[r["doc_id"] - 1]
            gone = bytearray(len(b))
            for i in range(len(b) - 399):
                if seen[b[i:i + 400]] > 1:
                    gone[i:i + 400] = b"\1" * 400
            kept = bytes(c for c, g in zip(b, gone) if not g)
            assert (r["n_removed"], r["n_spans"], bytes(r["kept"])) == (sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)


def test_suffixes_are_ordered():
    rng = np.random.default_rng(1)
    for _ in range(100):
        text = np.append(rng.integers(0, 3, rng.integers(1, 50)), 0).astype(np.uint8)
        order = repeated_passages.suffix_order(text, np.ones(len(text), bool))
        assert [bytes(text[i:]) for i in order] == sorted(bytes(text[i:]) for i in range(len(text)))


def test_pieces_match_the_library(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["▁a ▁▁b", "a  b\n\n\tc", "<s> <0x41> 😀", "x" * 500 + " y", " "]
    texts = TEXTS + odd + ["".join(random.Random(i).choices("etaoin  \n.é漢", k=i)) for i in range(200)]
    coder = sentence_pieces.coder(path)
    ids, starts = coder.encode(pa.array(texts, pa.string()))
    for t, a, b, back in zip(texts, starts[:-1], starts[1:], coder.decode(ids, starts)):
        expected = library.encode(t or "")
        assert ids[a:b].tolist() == expected and back.decode() == library.decode(expected)
    assert sentence_pieces.encode_documents(docs.limit(0), path).count() == 0


def test_token_blocks_round_trip_and_files_match_the_library(spark, docs):
    from tokenizers import Tokenizer

    for values in ([7], [5, 5, 5], [0, 2**32 - 1, 3], list(range(5000)), [1] * 99 + [2**31]):
        ids = np.array(values, np.uint32)
        found = token_files.unpack_file(token_files.pack_file(np.array([3]), np.array([len(ids)]), ids))
        assert found[2].tolist() == values
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, scratch, before = Tokenizer.from_file(path), Scratch(spark, "test"), 0
    files = token_files.write_token_files(docs.select("doc_id", "text"), path, f"{scratch.root}/ids", 2, scratch)
    for r in sorted(token_files.read_token_files(files).collect()):
        ids = library.encode(TEXTS[r["doc_id"] - 1] or "", add_special_tokens=False).ids + [2]
        assert tuple(r)[1:] == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        before += len(ids)


def test_language_model_sums_to_one_and_beats_single_words(spark, docs):
    model = language_model.train(docs, Scratch(spark, "test"))
    opened = model.open()
    distinct = sorted({w for t in TEXTS for w in _folded(t)})
    texts = pa.array([f"the1 {w}" for w in [*distinct, "neverseen"]])
    hashes, starts = opened.tokens(texts)
    logs, _ = opened.log_probabilities(hashes, starts)
    end, _ = opened.log_probabilities(*opened.tokens(pa.array(["the1"])))
    assert (10 ** logs[starts[:-1] + 1]).sum() + 10 ** end[1] == pytest.approx(1, abs=1e-9)
    rows = language_model.score(docs, model).collect()
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
    assert all(r["n_tokens"] == len(_folded(TEXTS[r["doc_id"] - 1])) + 1 for r in rows)


def _plain_model(texts: list[str | None], order: int):
    """Probability of a word after others, straight from the definition of interpolated modified Kneser-Ney."""
    end = None
    counts = {order: Counter()}
    for t in texts:
        words = [end] * (order - 1) + _folded(t) + [end]
        counts[order].update(tuple(words[i:i + order]) for i in range(len(words) - order + 1))
    for k in range(order - 1, 0, -1):
        counts[k] = Counter()
        for gram, n in counts[k + 1].items():
            counts[k][gram[1:]] += n if k > 1 and gram[1] is end else 1
    discounts = {k: language_model.Discounts([sum(n == i for n in c.values()) for i in (1, 2, 3, 4)]).values for k, c in counts.items()}
    after = defaultdict(list)
    for c in counts.values():
        for gram, n in c.items():
            after[gram[:-1], len(gram)].append(n)

    def probability(context: tuple, word: str | None) -> float:
        k = len(context) + 1
        lower = probability(context[1:], word) if context else 1 / (len(counts[1]) + 1)
        ns, d = after.get((context, k)), discounts[k]
        if not ns:
            return lower
        n = counts[k][(*context, word)]
        return (max(n - d[min(n, 3)], 0) + sum(d[min(x, 3)] for x in ns) * lower) / sum(ns)

    return probability


@pytest.mark.parametrize("order, part_tokens, shard_bytes", [(2, 6_000_000, 1 << 25), (3, 6_000_000, 1 << 25), (3, 4, 5000), (4, 4, 5000)])
def test_language_model_uses_all_words_of_its_order(spark, docs, monkeypatch, order, part_tokens, shard_bytes):
    monkeypatch.setattr(language_model, "PART_TOKENS", part_tokens)
    monkeypatch.setattr(language_model, "SHARD_BYTES", shard_bytes)
    opened = language_model.train(docs, Scratch(spark, "test"), order=order).open()
    probability = _plain_model(TEXTS, order)
    texts = [TEXTS[5], TEXTS[9], "", "one two three", "one two neverseen three the1 two three"]
    logs, _ = opened.log_probabilities(*opened.tokens(pa.array(texts)))
    expected = []
    for t in texts:
        words = [None] * (order - 1) + _folded(t) + [None]
        expected += [np.log10(probability(tuple(words[i - order + 1:i]), words[i])) for i in range(order - 1, len(words))]
    assert logs == pytest.approx(expected, abs=1e-9)


def test_language_model_searches_a_repeated_sequence_once(spark, docs, monkeypatch):
    opened = language_model.train(docs, Scratch(spark, "test")).open()
    find, searched = language_model.Table.find, []
    monkeypatch.setattr(language_model.Table, "find", lambda table, wanted: searched.append(len(wanted)) or find(table, wanted))
    one, _ = opened.log_probabilities(*opened.tokens(pa.array([TEXTS[5]])))
    for_one = sum(searched)
    many, _ = opened.log_probabilities(*opened.tokens(pa.array([TEXTS[5]] * 20)))
    assert for_one > 0 and sum(searched) == 2 * for_one
    assert many.tolist() == one.tolist() * 20


def test_sequences_are_sorted_by_all_their_words():
    rng = np.random.default_rng(5)
    last, *more = rng.integers(0, 4, 300).astype(np.uint64) << np.uint64(60), *rng.integers(0, 2**32, (2, 300)).astype(np.uint32) // 2**30 * 2**30
    for columns in ([last], [last, more[0]], [last, *more], [last[:0], more[0][:0]]):
        order, plain = language_model._sorted_rows(*columns), np.lexsort(columns[::-1])
        assert all((x[order] == x[plain]).all() for x in columns)


def test_personal_data_spans(spark):
    # Addresses and numbers are invented; the card is a well-known test number.
    cases = {
        "a@b.c_d@e.f x@y@w.co": "email:0:5,email:5:11,email:14:20",
        "é 1.2.3.4.5.6.7.8 300.1.1.1": "ip:2:9,ip:10:17",
        "+1 (555) 123-4567 or 4111 1111 1111 1111": "phone:0:17,card:21:40",
        "4111 1111 1111 1112": "", "": "", None: "",
    }
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    for r in personal_data.find_personal_data(df).collect():
        assert ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in r["base"]) == list(cases.values())[r["id"]]


def test_phones_without_plus_are_added(spark):
    # All numbers are invented for this test.
    rng = random.Random(5)
    plain = lambda n, seed: re.sub("[0-9]", "", _prose(n, seed))
    texts = [f"{plain(5, i)} +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} {plain(4, i)}" for i in range(150)]
    texts += [f"{plain(5, i)} 20{i % 20 + 10}-0{i % 9 + 1}-1{i % 10} and {rng.randrange(10**7, 10**8)} {plain(4, i)}" for i in range(150)]
    texts += ["the river (212) 555-0147 under", "the river 212-555-0147 under", "the river 2024-05-01 12:30 under"]
    out = {r["id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    spans = {i: [(s["kind"], texts[i][s["start"]:s["end"]]) for s in r["spans"]] for i, r in out.items()}
    assert spans[300] == [("phone", "(212) 555-0147")] and spans[301] == [("phone", "212-555-0147")] and not out[300]["base"]
    assert all(len(spans[i]) == 1 for i in range(150)) and not any(spans[i] for i in [*range(150, 300), 302])


def test_trees_learn_from_every_example(spark, monkeypatch):
    # Made-up addresses, and numbers too short for a phone.
    text = " ".join(f"user{i % 7}@mail{i % 5}.example 1234567{i % 10}" for i in range(500))
    learned, fit = [], personal_data.GBTClassifier.fit

    def counted(self, df):
        learned.append(df.agg(F.sum("weight") if "weight" in df.columns else F.count("*")).first()[0])
        return fit(self, df)

    monkeypatch.setattr(personal_data.GBTClassifier, "fit", counted)
    personal_data.find_personal_data(spark.range(60).select(F.col("id").alias("doc_id"), F.lit(text).alias("text")))
    assert learned[0] > 0.6 * 60 * 1000  # all but the third that sets the thresholds


def test_items_are_found_with_edits_and_clean_texts_are_not(spark):
    item = _prose(40, 9)
    texts = [f"before {item.upper() if item.isascii() else item} after", item.replace("the", "tha", 2).replace(" ", "\n", 3), _prose(40, 10), None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, " ")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(df, items).collect()} == {(0, 1), (1, 1)}


def test_repetitive_items_are_found_with_edited_beginnings():
    # Made-up text: a recurring phrase stands before the item's edited copy, so pieces hit too early first.
    item = "cdac a c aydyc a c acdac a c acdac ya c acxac a c ac"
    copy = "cdac a c acdac a c acdacdac a wawdyc a cw acdac a c acdac ya c acxac a c ac"
    assert decontaminate.ItemSearch([(1, item)]).find(f"okkm nnlolnk {copy} tail") == {1: 4}


def test_license_notices(spark):
    texts = ["x y\nLicensed under CC BY-NC 4.0.", "é licensed under the apache license version 2.0!", "the license of the river under the stone", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"], texts[r["doc_id"]][r["start"]:r["end"]]) for r in licenses.find_licenses(df).collect()}
    assert found == {(0, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"), (1, "Apache-2.0", "licensed under the apache license version 2.0")}


def test_license_names_and_versions_tell_notices_apart(spark):
    cases = {
        "Licensed under the BSD License": "BSD", "Licensed under the Apache License": "Apache",
        "licensed under the GNU General Public License": "GPL", "Licensed under CC BY 3.0": "CC-BY-3.0",
        "licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1", "Released under the MIT License": "MIT",
        "Distributed under the Apache License, ver. 2.0": "Apache-2.0", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "licensed under the GNU General Public License, version 3": "GPL-3.0", "Licensed under the River License": None,
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991": "GPL-2.0", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
    }
    df = spark.createDataFrame([(i, f"stone river {t} and the light") for i, t in enumerate(cases)], "doc_id long, text string")
    found = defaultdict(list)
    for x in licenses.find_licenses(df).collect():
        found[x["doc_id"]].append(x["license"])
    assert {t: found[i] for i, t in enumerate(cases)} == {t: [x] if x else [] for t, x in cases.items()}
    whole = [(i, t) for i, (_, t) in enumerate(licenses.NOTICES)]
    for x in licenses.find_licenses(spark.createDataFrame(whole, "doc_id long, text string")).collect():
        assert x["license"] == licenses.NOTICES[x["doc_id"]][0]


def test_quality_rejects_the_outlier_and_keeps_ordinary_texts(spark):
    rows = [(i, _prose(80 + i % 50, 100 + i), "en", "a") for i in range(150)]
    rows += [(900, " ".join(w + "###$$$" for w in _prose(90, 7).split()), "en", "a"), (901, None, None, None), (902, "again and again " * 40, "en", "a")]
    out = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert len(out) == len(rows) and {i for i, r in out.items() if not r["kept"]} == {900, 901, 902}
    assert not out[900]["base_failed"] and out[902]["n_repeat_words"] == 120


def test_quality_rejects_mild_symbol_junk_where_the_norm_is_none(spark):
    # Made-up junk: one word in five carries a symbol; a single symbol is no reason to reject.
    rows = [(i, _prose(200 + i % 50, 100 + i), "en", "a") for i in range(150)]
    junk = " ".join(w + "#" * (i % 5 == 0) for i, w in enumerate(_prose(200, 7).split()))
    rows += [(900, junk, "en", "a"), (901, _prose(200, 8) + " #", "en", "a")]
    out = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in out.where("not kept").collect()] == [900]


def test_sorted_keys_tell_neighbours_apart():
    rng = np.random.default_rng(3)
    # keys that differ only in the bits below the first 32, and keys at both ends of the range
    keys = np.unique(np.concatenate([
        rng.integers(0, 2**63, 500, np.uint64), (np.uint64(77) << np.uint64(32)) + (np.arange(9, dtype=np.uint64) << np.uint64(16)),
        np.array([0, 2**64 - 1], np.uint64),
    ]))
    stored, missing = keys[::2], keys[1::2]
    kept = language_model.SortedKeys.split(stored)
    hit, at = kept.find(language_model.SortedKeys.split(np.concatenate([missing, stored])))
    assert hit.tolist() == list(range(len(missing), len(keys))) and at.tolist() == list(range(len(stored)))
    empty = language_model.SortedKeys.split(keys[:0])
    assert len(empty.find(kept)[0]) == len(kept.find(empty)[0]) == 0


def test_language_model_table_round_trip():
    keys = np.arange(1, 8, dtype=np.uint64) << np.uint64(40)
    values = np.array([[1, 1, 0, 0], [5, 0, 1, 1], [1, 1, 0, 0], [2, 2, 0, 0], [9, 0, 0, 1], [1, 1, 0, 0], [1, 1, 0, 0]], np.uint64)
    for n in range(8):
        raw = b"".join(language_model.Table.pack(language_model.ONE_FOLLOWER, keys[:n], values[:n]))
        table, rest = language_model.Table.unpack(language_model.ONE_FOLLOWER, np.frombuffer(raw + bytes(8), np.uint64))
        assert len(rest) == 1
        want = np.where(np.arange(7)[:, None] < n, values, 0)
        assert (table.find(keys).T == want).all()
