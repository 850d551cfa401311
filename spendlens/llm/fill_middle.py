"""Fill-in-the-middle examples: a text cut into prefix, middle and suffix and put in another order.

A text is a row of units, by default its lines. One regular expression per row,
with the numbers of units as counted quantifiers, captures the three parts in
a single match; possessive quantifiers keep it from ever stepping back, so a
text of any length takes one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A line with its line feed, or the last line without one.
LINE = r"[^\n]*+\n|[^\n]++"
#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Form name: (new order of the parts as a replacement, pattern that finds them again).
#: Groups 1, 2 and 3 are prefix, middle and suffix when cutting.
FORMS = {
    "psm": (f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", rf"(?s)\A{PREFIX}(?<p>.*?){SUFFIX}(?<s>.*?){MIDDLE}(?<m>.*)\z"),
    "spm": (f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2", rf"(?s)\A{SUFFIX}(?<s>.*?){PREFIX}(?<p>.*?){MIDDLE}(?<m>.*)\z"),
}
ADDED = ["n_units", "form", "prefix_chars", "middle_chars"]


def _draws(key: Column, seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers from the SHA-256 of ``seed:key``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, seed: int = 7, rearranged_percent: int = 100, spm_percent: int = 50, unit: str = LINE,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """docs with each text rearranged, plus ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    Both cuts fall between units (``unit`` is a pattern whose successive
    matches cover the text); they, and the form, are drawn from a hash of the
    seed and the row's id, so a rerun gives the same examples. ``form`` is
    'psm' (prefix, suffix, middle), 'spm' (suffix, prefix, middle) or 'plain':
    texts that are NULL, empty or contain one of the marks, and those beyond
    ``rearranged_percent``, stay as they are (NULL becomes empty) with NULL
    lengths. Rows without an id share one draw; repeated ids get the same
    draws. Columns of the four new names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    h1, h2, h3, h4 = _draws(F.col(id_col), seed)
    rows = docs.select(
        F.struct("*").alias("row"), text.alias("text"), F.regexp_count(text, F.lit(unit)).cast("long").alias("n"),
        h1.alias("h1"), h2.alias("h2"), h3.alias("h3"), h4.alias("h4"),
    )
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= rearranged_percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm")
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    cut = rows.select("row", "text", "n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    pattern = F.format_string(
        rf"(?s)\A((?:{unit}){{%d}}+)((?:{unit}){{%d}}+)(.*)\z", F.col("a"), F.col("b") - F.col("a")
    )
    order = F.when(F.col("form") == "spm", FORMS["spm"][0]).otherwise(FORMS["psm"][0])
    made = cut.select(
        "row", "n", "form",
        F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order)).alias("made"),
    )
    # No part contains a mark, so the first of each kind is the one put there.
    at = {mark: F.instr("made", mark) for mark in (PREFIX, SUFFIX, MIDDLE)}
    after_prefix = F.when(F.col("form") == "spm", at[MIDDLE]).otherwise(at[SUFFIX])
    return made.select(
        *[(F.col("made") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c not in ADDED],
        F.col("n").alias("n_units"),
        "form",
        F.when(F.col("form") != "plain", after_prefix - at[PREFIX] - 3).cast("long").alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.length("made") - at[MIDDLE] - 2).cast("long").alias("middle_chars"),
    )


def original_text(made: str | Column, form: str | Column) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its result and form."""
    made, form = (F.col(c) if isinstance(c, str) else c for c in (made, form))
    back = lambda name: F.regexp_replace(made, FORMS[name][1], "${p}${m}${s}")
    return F.when(form == "psm", back("psm")).when(form == "spm", back("spm")).otherwise(made)


def fill_in_middle_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its form and cuts, and the SHA-256 of the rearranged text and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(docs).withColumn("restored", original_text("text", "form"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
