"""All stages of the corpus pipeline on documents made up for this test."""

from __future__ import annotations

import os
import random

import sentencepiece

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    item = prose(40)
    texts = {i: prose(150) for i in range(200)}
    near = texts[3].split(" ")
    near[70] = "changed"
    shared = "a line that two documents have"
    special = {
        300: " ".join("#$% <>|" for _ in range(80)), 301: "too short", 302: texts[3], 303: " ".join(near),
        304: f"{prose(80)}\n{item}\n{prose(40)}", 305: f"{prose(90)}\n{shared}", 306: f"{prose(90)}\n{shared}\n{prose(20)}",
    }
    texts |= special
    rows = [(i, t, "en", "made up", len(t)) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, (307, None, None, None, None)], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {300, 301, 303, 304, 307} & out.keys() == set() and {3, 305, 306} <= out.keys() and len(out) >= 200
    assert out[302]["text"] == ""  # an exact copy loses all its lines
    assert shared in out[305]["text"] and shared not in out[306]["text"] and out[306]["text"].count("\n") == 1
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert all(r["piece_ids"] == model.encode(r["text"]) and r["restored"] for r in out.values())
