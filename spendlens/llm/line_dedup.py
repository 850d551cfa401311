"""Line deduplication across documents, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.columns import BLANKS, fold_case, lines_of, text_of


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, min_docs: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop lines that occur in several documents, except in the document with the smallest id.

    A line's key is the line without blanks at its ends and with A-Z in lower
    case. Keys of at least ``min_chars`` characters found in at least
    ``min_docs`` documents lose all their lines outside the smallest id that
    holds them. The other lines stay in order, joined by line feeds.

    Returns the rows of ``docs`` with their text replaced, plus ``n_lines``
    (before dropping) and ``n_dropped``; columns of these names in ``docs`` are
    replaced. NULL or empty text is one empty line and comes back as empty
    text. Rows without an id keep every line and don't count as documents. An
    id on several rows counts as one document.

    Lines travel as two 64-bit hashes with their position; only the final join
    moves texts. Counting is two-staged, so a line that most documents share
    is summed before it meets in one task, and the join on line hashes is an
    ordinary one that adaptive execution can split.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    lines = rows.where("id is not null").select("id", "version", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
    keys = lines.withColumn("key", F.btrim("line", F.lit(BLANKS))).where(F.length("key") >= min_chars)
    keys = keys.withColumn("key", fold_case(F.col("key"))).select(
        "id", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")
    )
    shared = (
        keys.groupBy("h1", "h2")
        .agg(F.count_distinct("id").alias("n_docs"), F.min("id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    dropped = (
        keys.join(shared, ["h1", "h2"])
        .where("id <> keeper")
        .groupBy("id", "version")
        .agg(F.array_sort(F.collect_set("at")).alias("gone"))
    )
    joined = rows.join(dropped, ["id", "version"], "left").withColumn("lines", lines_of(F.col("text")))
    # The kept lines are the runs between dropped positions.
    edges = joined.withColumn(
        "edges", F.when(F.col("gone").isNotNull(), F.concat(F.array(F.lit(-1)), "gone", F.array(F.size("lines"))))
    )
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size("edges") - 2),
            lambda k: F.slice("lines", F.get("edges", k) + 2, F.get("edges", k + 1) - F.get("edges", k) - 1),
        )
    )
    n_dropped = F.coalesce(F.size("gone"), F.lit(0))
    return edges.select(
        "row",
        F.when(F.col("edges").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("kept"),
        F.size("lines").cast("long").alias("lines_before"),
        F.when(F.col("gone").isNull(), 0).otherwise(n_dropped).cast("long").alias("lines_gone"),
    ).select("row.*", "kept", "lines_before", "lines_gone").transform(
        lambda df: _named(df, docs.columns, text_col)
    )


def _named(df: DataFrame, columns: list[str], text_col: str) -> DataFrame:
    """Columns of the input in their order, the text replaced and the counts added last."""
    flat = df.toDF(*[f"c{i}" for i in range(len(columns))], "kept", "lines_before", "lines_gone")
    out = [
        F.col("kept" if name == text_col else f"c{i}").alias(name)
        for i, name in enumerate(columns)
        if name not in ("n_lines", "n_dropped")
    ]
    return flat.select(*out, F.col("lines_before").alias("n_lines"), F.col("lines_gone").alias("n_dropped"))


def line_dedup_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of what is kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
