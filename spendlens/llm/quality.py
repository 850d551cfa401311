"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Every statistic comes from DataFrame functions over the whole text. A
minimum-covariance-determinant estimate per language and source describes what
ordinary documents there look like; documents far from it are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.columns import BLANK_CLASS, lines_of, text_of, words_of
from spendlens.llm.scratch import Scratch

#: Statistic name: (how it is made from the counts, its resolution at the document's length).
#: The resolution is one more symbol or repeated line, the chance error of a mean over so many
#: words (lengths vary by about half their mean), and that of a count of repeated windows of six
#: words. It is added to the estimated spread, so that a statistic that is constant among
#: ordinary documents doesn't reject a single odd word.
FEATURES = {
    "x_word_length": ("ln(word_chars / n_words)", "0.5 / sqrt(n_words)"),
    "x_symbols": ("ln(1 + 20 * n_symbols / n_words)", "ln(1 + 20 / n_words)"),
    "x_dup_lines": ("ln(1 + 5 * n_dup_lines / n_lines)", "ln(1 + 5 / n_lines)"),
    "x_repeats": ("ln(1 + 5 * n_repeat_words / n_words)", "30 * sqrt(1 + n_repeat_words / 6) / (n_words + 5 * n_repeat_words)"),
}
#: Share of documents that an estimate rests on.
CORE_SHARE = 0.75
#: Concentration steps end when no group's determinant falls by this share any more, or after so many.
LEAST_FALL, STEPS = 0.01, 8
#: Squared distance up to which a document is kept: with four statistics, ordinary
#: documents exceed it about twice in a hundred thousand.
LIMIT = 27.0
#: Median of the squared distance of ordinary documents with four statistics.
MEDIAN_DISTANCE = 3.357
#: A document of a group with fewer is held against all documents of its language, or against all there are.
MIN_GROUP = 100


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs plus n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    n_repeat_words counts the words inside three-word windows that occur at
    least twice in the text. Windows are compared by a 64-bit hash. NULL text
    counts as empty. Existing columns of these names are replaced.
    """
    text = text_of(text_col)
    with_words = docs.select(F.struct("*").alias("row"), text.alias("text"), words_of(text).alias("words"))
    windows = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(lines_of(F.col("text")), lambda x: x.rlike(f"[^{BLANK_CLASS[1:]}"))
    counted = with_words.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        lines.alias("lines"),
        windows.alias("windows"),
    )
    repeats = F.when(
        F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0)
    ).otherwise(_covered_by_repeats("windows"))
    counted = counted.select(
        "row", "n_words", "word_chars", "n_symbols", "n_lines",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeats.cast("long").alias("n_repeat_words"),
    )
    new = [c for c in counted.columns if c != "row"]
    return counted.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *new)


def _covered_by_repeats(windows: str) -> Column:
    """Words under windows whose hash occurs again: sort (hash, start), keep equal neighbours, add up new words."""
    order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    starts = lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, k: F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
                 | F.when(k > 0, F.get(s, k - 1)["h"] == x["h"]).otherwise(False)),
        lambda x: x["at"],
    ))
    added = lambda done, at: F.struct(
        (done["n"] + F.least(F.lit(3), at - done["last"])).alias("n"), at.alias("last")
    )
    first = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    # A one-element array binds the sorted windows to a name, so they are sorted once.
    return F.transform(F.array(order), lambda s: F.aggregate(starts(s), first, added, lambda done: done["n"]))[0]


def robust_outliers(rows: DataFrame, names: list[str], groups: list[str], scratch: Scratch) -> DataFrame:
    """rows plus ``distance``: the squared Mahalanobis distance to the core of the row's group.

    ``names`` are the statistics; column r_NAME is a statistic's resolution in
    the row, whose square is added to the variance there. ``groups`` goes from
    coarse to fine: a row belongs to the finest group of at least ``MIN_GROUP``
    rows, and every group is estimated from all of its rows. The estimate starts
    from medians and repeatedly refits mean and covariance to the nearest
    ``CORE_SHARE``, which lowers the covariance determinant at every step, until
    it stops falling. Only one row of sums per group leaves a step. Rows with
    a NULL statistic get a NULL distance.
    """
    rows = scratch.save(rows, "statistics")
    complete = reduce(lambda a, b: a & b, [F.col(x).isNotNull() for x in names])
    cells = _cells(groups)
    spread = rows.where(complete).select(F.explode(F.array(*cells)).alias("cell"), *names, *[f"r_{x}" for x in names])
    whole = F.to_json(F.array().cast("array<string>"))
    large = scratch.save(spread.groupBy("cell").count().where((F.col("count") >= MIN_GROUP) | (F.col("cell") == whole)).select("cell"), "cells")
    own = rows.select("*", *[c.alias(f"cell{n}") for n, c in enumerate(cells)])
    for n in range(1, len(cells)):
        own = own.join(large.select(F.col("cell").alias(f"large{n}")), F.col(f"cell{n}") == F.col(f"large{n}"), "left")
    finest = F.coalesce(*[F.col(f"large{n}") for n in range(len(cells) - 1, 0, -1)], F.col("cell0"))
    own = own.select(*rows.columns, finest.alias("cell"))
    usable = spread.join(scratch.save(own.where(complete).select("cell").distinct(), "cells"), "cell", "left_semi")

    model = usable.groupBy("cell").agg(*[F.percentile_approx(x, 0.5, 10000).alias(f"m_{x}") for x in names])
    model = scratch.save(model, "model")
    model = usable.join(model, "cell").groupBy("cell").agg(
        *[F.first(f"m_{x}").alias(f"m_{x}") for x in names],
        *[F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{x}")), 0.5, 10000).alias(f"s_{x}") for x in names],
    ).select("cell", *[f"m_{x}" for x in names], *[
        (F.pow(1.4826 * F.col(f"s_{x}"), 2) if x == y else F.lit(0.0)).alias(f"c_{x}_{y}")
        for i, x in enumerate(names) for y in names[: i + 1]
    ])
    before = None
    for _ in range(STEPS):
        model = scratch.save(_with_determinant(model, names), "model")
        if before is not None:
            fall = model.join(before, "cell").agg(F.max(F.col("before") - F.col("determinant"))).first()[0]
            if fall is None or fall < LEAST_FALL:
                break
        before = model.select("cell", F.col("determinant").alias("before"))
        edge = _with_distance(usable.join(model, "cell"), names).groupBy("cell").agg(
            F.percentile_approx("distance", CORE_SHARE, 10000).alias("edge")
        )
        # The edge joins the model, one row per group, so that each row meets a single table.
        near = _with_distance(usable.join(scratch.save(model.join(edge, "cell"), "edge"), "cell"), names)
        # A filter would repeat the whole distance for each use; values beyond the edge become NULL instead.
        inside = near.withColumn("inside", F.col("distance") <= F.col("edge"))
        core = inside.select("cell", *[F.when(F.col("inside"), F.col(x)).alias(x) for x in names])
        model = core.groupBy("cell").agg(
            *[F.avg(x).alias(f"m_{x}") for x in names],
            *[F.covar_pop(x, y).alias(f"c_{x}_{y}") for i, x in enumerate(names) for y in names[: i + 1]],
        )
    else:
        model = scratch.save(model, "model")
    # The core is narrower than the whole group; its distances are scaled back, never up.
    scale = _with_distance(usable.join(model, "cell"), names).groupBy("cell").agg(
        F.greatest(F.lit(1.0), F.percentile_approx("distance", 0.5, 10000) / MEDIAN_DISTANCE).alias("scale")
    )
    model = model.join(scratch.save(scale, "scale"), "cell")
    scored = _with_distance(own.join(model, "cell", "left"), names)
    # Stored, so that a caller's filter on the distance reads it instead of repeating it.
    return scratch.save(scored.select(*rows.columns, (F.col("distance") / F.col("scale")).alias("distance")), "scored")


def _cells(groups: list[str]) -> list[Column]:
    """The row's group at each level, as text: everything, then ever finer ones. NULL is a value of its own."""
    values = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in groups]
    return [F.to_json(F.array(*values[:n]).cast("array<string>")) for n in range(len(groups) + 1)]


def _with_factor(df: DataFrame, names: list[str]) -> DataFrame:
    """df plus the Cholesky factor l_I_J of each row's covariance, one column after the other.

    Every value is a column of its own, so that no expression repeats another.
    """
    for i, x in enumerate(names):
        for j in range(i + 1):
            rest = F.col(f"c_{x}_{names[j]}") + (F.pow(F.col(f"r_{x}"), 2) if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            df = df.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return df


def _with_distance(df: DataFrame, names: list[str]) -> DataFrame:
    """df plus ``distance``: the squared Mahalanobis distance, by forward substitution."""
    out = _with_factor(df, names)
    for i, x in enumerate(names):
        gap = F.col(x) - F.col(f"m_{x}")
        for j in range(i):
            gap = gap - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        out = out.withColumn(f"z_{i}", gap / F.col(f"l_{i}_{i}"))
    return out.select(*df.columns, reduce(lambda a, b: a + b, [F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))]).alias("distance"))


def _with_determinant(model: DataFrame, names: list[str]) -> DataFrame:
    """model plus the logarithm of each covariance's determinant; a constant statistic counts as nearly so."""
    out = _with_factor(model.withColumns({f"r_{x}": F.lit(1e-3) for x in names}), names)
    determinant = reduce(lambda a, b: a + b, [2 * F.ln(f"l_{i}_{i}") for i in range(len(names))])
    return out.select(*[c for c in model.columns if c != "determinant"], determinant.alias("determinant"))


JUDGED = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"]


def judge_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """docs without the text, plus its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words inside
    repeated three-word windows. Such documents, and those without words, are
    rejected; they also take no part in the estimates. Of the others, those
    farther than ``LIMIT`` from their group's core are rejected. NULL language
    or source is a group of its own. Repeated rows are judged alike, each in
    its own row. Existing columns of the new names are replaced.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    carried = [c for c in docs.columns if c != text_col and c not in JUDGED]
    rows = docs.select(
        F.struct(*[F.col(c) for c in carried], F.lit(True).alias("_")).alias("carried"), F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"), F.col(text_col).alias("text"),
    )
    stats = text_statistics(rows).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    made = {name: F.expr(value) for name, (value, _) in FEATURES.items()} | {f"r_{name}": F.expr(step) for name, (_, step) in FEATURES.items()}
    stats = stats.withColumn("base_failed", failed).withColumns({k: F.when(~F.col("base_failed"), v) for k, v in made.items()})
    scored = robust_outliers(stats, list(FEATURES), ["lang", "source"], scratch)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)
    return scored.withColumn("kept", kept).select(*[F.col("carried")[c].alias(c) for c in carried], *JUDGED)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its counts, whether it fails the fixed limits, and whether it is kept."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
