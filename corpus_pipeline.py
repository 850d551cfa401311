"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, source_dir) and returns the documents that it
keeps, with the same columns; the last one adds their token ids. ``run`` writes
every stage's result to the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.decontaminate import find_items
from spendlens.llm.line_dedup import drop_repeated_lines
from spendlens.llm.ngram_join import link_similar
from spendlens.llm.quality import judge_quality
from spendlens.llm.scratch import Scratch
from spendlens.llm.sentence_pieces import encode_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Rows with one id are judged each by its own text."""
    judged = judge_quality(docs.select("doc_id", "text", "lang", "source", F.xxhash64("text").alias("version")))
    rejected = judged.where("not kept").select(F.col("doc_id").alias("id"), "version").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("version"))
    return docs.join(rejected, same, "left_anti")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the lines that a document with a smaller id has too."""
    kept = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id. Rows without an id stay."""
    groups = link_similar(docs.select("doc_id", "text"))
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    found = find_items(docs.select("doc_id", "text"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents with ``piece_ids``, and ``restored``: whether decoding them gives the text back.

    Only texts that hold the vocabulary's own space mark don't come back as they were.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(docs, model, decoded=True)
    return encoded.withColumn("restored", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that pass all stages, with their token ids."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, source_dir), f"stage{number}")
    return docs
